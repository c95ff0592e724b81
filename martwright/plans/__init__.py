"""The retail sales mart composed from the operators, and the jobs that run it."""
