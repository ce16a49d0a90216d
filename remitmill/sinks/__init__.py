"""Output sinks: run folders, incremental tables, and CSV and JSON exports."""
