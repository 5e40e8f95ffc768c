SELECT * FROM (${silver_loans}) WHERE mob = 6
