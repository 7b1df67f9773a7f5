-- Each pet's current doctor: most recently changed prescription, placeholder doctor -1 last.
SELECT patient_id, doctor_id, changed_date
FROM (
    SELECT patient_id, doctor_id, changed_date,
           row_number() OVER (PARTITION BY patient_id
               ORDER BY CASE WHEN doctor_id = -1 THEN 1 ELSE 0 END,
                        changed_date DESC NULLS FIRST, tran_id DESC) AS rn
    FROM prescription)
WHERE rn = 1
