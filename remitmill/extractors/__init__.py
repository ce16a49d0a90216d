"""Model calls: request building, pluggable extractors, the reply cache and retries."""
