"""Reading operational extracts, the raw layer, the warehouse folder and the run log."""
