-- One flag per kind of loan, from a list named pieces.
list_contains(pieces, 'Auto Loan')::INT AS loan_type_Auto_Loan,
list_contains(pieces, 'Payday Loan')::INT AS loan_type_Payday_Loan,
list_contains(pieces, 'Credit-Builder Loan')::INT AS loan_type_Credit_Builder_Loan,
list_contains(pieces, 'Home Equity Loan')::INT AS loan_type_Home_Equity_Loan,
list_contains(pieces, 'Student Loan')::INT AS loan_type_Student_Loan,
list_contains(pieces, 'Mortgage Loan')::INT AS loan_type_Mortgage_Loan,
list_contains(pieces, 'Unknown')::INT AS loan_type_Unknown
