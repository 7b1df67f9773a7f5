-- Owners first served in a month: how many come back in each later month of 2019 to 2023.
WITH fact AS ({fact_prescription}),
rows AS (
    SELECT account_id, CAST(date_trunc('month', dispense_date) AS DATE) AS month, amount FROM fact
    WHERE transaction_type = 'Prescription' AND account_id IS NOT NULL AND dispense_date < DATE '2024-01-01'),
firsts AS (SELECT account_id, min(month) AS cohort_month FROM rows GROUP BY account_id),
cohorts AS (SELECT cohort_month, count(*) AS owners FROM firsts GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
visits AS (SELECT DISTINCT account_id, month FROM rows)
SELECT c.cohort_month, m.month, c.owners,
       (SELECT count(*) FROM visits v JOIN firsts f ON f.account_id = v.account_id
        WHERE f.cohort_month = c.cohort_month AND v.month = m.month) AS active,
       (SELECT count(*) FROM visits v JOIN firsts f ON f.account_id = v.account_id
          JOIN visits b ON b.account_id = v.account_id AND b.month = v.month - INTERVAL 1 MONTH
        WHERE f.cohort_month = c.cohort_month AND v.month = m.month) AS retained,
       coalesce((SELECT sum(r.amount) FROM rows r JOIN firsts f ON f.account_id = r.account_id
        WHERE f.cohort_month = c.cohort_month AND r.month = m.month), 0) AS amount
FROM cohorts c JOIN months m ON m.month >= c.cohort_month
