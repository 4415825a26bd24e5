"""Machine learning models trained on ledger data."""
