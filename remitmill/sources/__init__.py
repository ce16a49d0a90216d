"""Readers for stored tables and for folders of text, PDF, workbook, email and JSON files."""
