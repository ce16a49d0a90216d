"""Jobs for rule-based parsing of pages, texts and sheets."""
