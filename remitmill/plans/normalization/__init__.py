"""Jobs that process saved extraction results and the normalized items derived from them."""
