"""Jobs that process the ledger of settled entries."""
