${silver_financials}
