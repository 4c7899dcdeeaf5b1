"""Composite jobs: member base, mailing extracts, the daily mailing run and its ledger."""
