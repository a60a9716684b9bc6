"""Readers and writers for bars, uploaded CSV files, reports and the run log."""
