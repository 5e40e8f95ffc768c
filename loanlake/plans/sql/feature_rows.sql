-- The feature store as it is stored, with one column per clickstream feature and per product.
WITH listed AS (
    SELECT *, string_split(replace(type_of_loan, ' and ', ','), ',') AS pieces FROM (${feature_projection})
), measured AS (
    SELECT * EXCLUDE pieces, ${loan_type_flags}, ${age_flags},
        paid_amt::DOUBLE / greatest(due_amt::DOUBLE, 1) AS pay_ratio,
        balance::DOUBLE / greatest(loan_amt::DOUBLE, 1) AS bal_ratio,
        overdue_amt::DOUBLE / greatest(due_amt::DOUBLE, 1) AS ovd_ratio,
        installment_num::FLOAT * due_amt AS cum_paid,
        dpd::DOUBLE / greatest(installments_missed, 1) AS late_per_miss
    FROM listed
)
SELECT *,
    pay_ratio * COLUMNS('^(.*_ratio|cum_paid|late_per_miss)$') AS "pay_ratio_x_\1",
    bal_ratio * COLUMNS('^(.*_ratio|cum_paid|late_per_miss)$') AS "bal_ratio_x_\1",
    ovd_ratio * COLUMNS('^(.*_ratio|cum_paid|late_per_miss)$') AS "ovd_ratio_x_\1",
    cum_paid * COLUMNS('^(.*_ratio|cum_paid|late_per_miss)$') AS "cum_paid_x_\1",
    late_per_miss * COLUMNS('^(.*_ratio|cum_paid|late_per_miss)$') AS "late_per_miss_x_\1"
FROM measured
