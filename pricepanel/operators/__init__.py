"""Reusable DataFrame transformations that perform no storage I/O."""
