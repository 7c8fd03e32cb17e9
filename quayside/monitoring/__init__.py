"""Read-only monitoring reports for the ledger, log, change feed and targets."""
