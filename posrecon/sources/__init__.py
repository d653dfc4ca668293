"""Readers: ledger tables, custodian feed lines and landing directories of raw files."""
