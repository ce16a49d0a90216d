"""Spark ML models for cases that keyword rules and known headings don't cover."""
