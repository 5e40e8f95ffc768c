-- The uploads take the place of the four source tables.
WITH records AS MATERIALIZED (${upload_records}),
loan_daily AS (
    SELECT * EXCLUDE (file_id, line_no, unreadable) FROM (${csv_loans_conform})
), customer_clickstream AS (
    SELECT cell['customer_id'].text AS customer_id, cell['snapshot_date'].date AS snapshot_date,
        features['fe_1'] AS fe_1, features['fe_2'] AS fe_2, features['fe_3'] AS fe_3,
        features['fe_4'] AS fe_4, features['fe_5'] AS fe_5, features['fe_6'] AS fe_6,
        features['fe_7'] AS fe_7, features['fe_8'] AS fe_8, features['fe_9'] AS fe_9,
        features['fe_10'] AS fe_10, features['fe_11'] AS fe_11, features['fe_12'] AS fe_12,
        features['fe_13'] AS fe_13, features['fe_14'] AS fe_14, features['fe_15'] AS fe_15,
        features['fe_16'] AS fe_16, features['fe_17'] AS fe_17, features['fe_18'] AS fe_18,
        features['fe_19'] AS fe_19, features['fe_20'] AS fe_20, features['fe_21'] AS fe_21,
        features['fe_22'] AS fe_22
    FROM records
    WHERE feed = 'clickstream'
), customer_attributes AS (
    SELECT cell['customer_id'].text AS customer_id, cell['age'].text AS age, cell['occupation'].text AS occupation,
        cell['snapshot_date'].date AS snapshot_date
    FROM records
    WHERE feed = 'attributes'
), customer_financials AS (
    SELECT cell['customer_id'].text AS customer_id,
        cell['type_of_loan'].text AS type_of_loan,
        cell['annual_income'].text AS annual_income,
        cell['monthly_inhand_salary'].float AS monthly_inhand_salary,
        cell['num_bank_accounts'].int AS num_bank_accounts,
        cell['num_credit_card'].int AS num_credit_card,
        cell['interest_rate'].float AS interest_rate,
        cell['num_of_loan'].text AS num_of_loan,
        cell['delay_from_due_date'].float AS delay_from_due_date,
        cell['payment_behaviour'].text AS payment_behaviour,
        cell['monthly_balance'].text AS monthly_balance,
        cell['other_debt'].text AS other_debt,
        cell['snapshot_date'].date AS snapshot_date
    FROM records
    WHERE feed = 'financials'
)
SELECT * FROM (${training_set})
