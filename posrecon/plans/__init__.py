"""Composed jobs: the shared inputs of a reconciliation, the daily run, backfills and reports."""
