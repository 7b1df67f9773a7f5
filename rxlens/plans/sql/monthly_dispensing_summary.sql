-- Fills, prescriptions, revenue and quantity per dispensing month and transaction type, with totals.
WITH fact AS ({fact_prescription}),
billed AS (
    SELECT date_trunc('month', dispense_date)::DATE AS month, * FROM fact
    WHERE fill_number >= 0 AND dispense_date IS NOT NULL)
SELECT month, transaction_type, count(*) AS nbr_fills, count(DISTINCT rxno) AS nbr_prescriptions,
       CAST(sum(amount) AS DECIMAL(38, 4)) AS amount, CAST(sum(qty) AS DECIMAL(38, 4)) AS qty
FROM billed GROUP BY month, transaction_type
UNION ALL
SELECT month, NULL, count(*), count(DISTINCT rxno), CAST(sum(amount) AS DECIMAL(38, 4)),
       CAST(sum(qty) AS DECIMAL(38, 4))
FROM billed GROUP BY month
UNION ALL
SELECT NULL, NULL, count(*), count(DISTINCT rxno), CAST(sum(amount) AS DECIMAL(38, 4)),
       CAST(sum(qty) AS DECIMAL(38, 4))
FROM billed
