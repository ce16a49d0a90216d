"""Structured Streaming jobs.

Each job function returns a ``DataStreamWriter`` with its checkpoint location set, for the caller to start with a
trigger of their choice. No job uses a watermark, so rows that arrive days late are still processed.
"""
