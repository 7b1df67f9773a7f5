-- Office-2 prescriptions whose validity overlaps the next one for the same pet and drug.
SELECT 'renewal_overlaps' AS check_name, count(*) AS failures
FROM (
    SELECT start_date, rx_expire_date,
           lead(start_date) OVER (PARTITION BY patient_id, drug_id ORDER BY start_date, tran_id) AS next_lower
    FROM prescription WHERE office_id = 2)
WHERE start_date IS NULL OR rx_expire_date IS NULL OR start_date >= rx_expire_date
   OR (next_lower IS NOT NULL AND NOT coalesce(rx_expire_date <= next_lower, false))
