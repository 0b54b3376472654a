"""Readers and writers for input tables, raw API pages, CSV files, exports and keyed tables."""
