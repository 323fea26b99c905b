"""Readers that load downloads, cube stores, JSON responses and CSV exports into DataFrames."""
