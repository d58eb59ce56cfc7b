"""Reusable column expressions with no dependency on tables or files."""
