-- One status event per fill date of each prescription, plus an expiry event for Expired ones.
WITH fact AS ({fact_prescription}),
status AS ({refill_status}),
rx AS (SELECT * FROM fact WHERE transaction_type = 'Prescription'),
ev AS (
    SELECT rxno, CASE WHEN fill_number = 0 THEN start_date ELSE dispense_date END AS status_date,
           fill_number, no_of_refill, days_supply, rx_expire_date, start_date, amount,
           patient_id, doctor_id, drug_id, bill_tran_id, 0 AS expiry
    FROM rx
    UNION ALL
    SELECT rxno, rx_expire_date, fill_number, no_of_refill, days_supply, rx_expire_date, start_date, amount,
           patient_id, doctor_id, drug_id, bill_tran_id, 1
    FROM (
        SELECT *, row_number() OVER (PARTITION BY rxno
            ORDER BY fill_number DESC NULLS LAST, dispense_date DESC NULLS LAST,
                     bill_tran_id DESC NULLS LAST) AS rn
        FROM rx
        WHERE rxno IN (SELECT rxno FROM status WHERE refill_status = 'Expired'))
    WHERE rn = 1)
SELECT rxno, status_date, fill_number, no_of_refill, days_supply, rx_expire_date, start_date, amount,
       patient_id, doctor_id, drug_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY rxno, status_date
        ORDER BY fill_number DESC NULLS LAST, bill_tran_id DESC NULLS LAST, expiry) AS rn
    FROM ev)
WHERE rn = 1
