"""Reusable DataFrame operators of the mart."""
