"""Risk reports on the loan book."""
