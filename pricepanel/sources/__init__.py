"""Readers for the input tables and files, and the tables that jobs write."""
