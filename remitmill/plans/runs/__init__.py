"""End-to-end pipelines, from input files to the final table."""
