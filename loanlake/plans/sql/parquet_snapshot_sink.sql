${landed_loans}
