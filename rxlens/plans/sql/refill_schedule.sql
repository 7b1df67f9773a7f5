-- Scheduled refills at start + k * supply for k = 1..remaining, the last one without a number.
WITH fact AS ({fact_prescription}), measures AS ({refill_measures}),
first_fills AS (
    SELECT f.*, m.remaining_refills AS r, m.prescription_avg_price
    FROM fact f JOIN measures m ON m.rxno = f.rxno
    WHERE f.fill_number = 0 AND f.transaction_type = 'Prescription' AND f.days_supply <> 0
      AND m.remaining_refills <> 0)
SELECT rxno, drug_id, patient_id, CAST(CASE WHEN k < r THEN k END AS INTEGER) AS fill_number,
       CAST(start_date + CAST(k * days_supply AS INTEGER) AS DATE) AS refill_date,
       prescription_avg_price AS amount, qty, 'scheduled' AS scenario
FROM first_fills, range(1, r + 1) t(k)
