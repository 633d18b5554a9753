"""Models trained on ledger and trip data."""
