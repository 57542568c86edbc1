"""Accounting logic: refilings, the account tree, year-to-date balances and reversals."""
