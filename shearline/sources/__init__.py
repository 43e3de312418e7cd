"""Readers for the sheet tables and parsers for raw CSV exports."""
