${silver_loans}
