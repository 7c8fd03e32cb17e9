"""Lightweight models trained on the audit ledger and change feed, for planning and monitoring loads."""
