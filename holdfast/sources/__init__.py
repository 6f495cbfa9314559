"""Readers and writers for input tables, order CSV files, reports and output tables."""
