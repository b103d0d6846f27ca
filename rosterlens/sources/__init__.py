"""Readers and writers for tables, landing folders, CSV files and workbooks."""
