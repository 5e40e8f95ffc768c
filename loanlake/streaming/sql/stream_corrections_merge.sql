${loan_corrections_merge}
