-- Refill status per prescription number as of 2024-01-01 00:00.
WITH fact AS ({fact_prescription}),
rx AS (SELECT * FROM fact WHERE transaction_type = 'Prescription' AND drug_id IN (SELECT drug_id FROM drug_master)),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rxno
            ORDER BY fill_number DESC NULLS LAST, dispense_date DESC NULLS LAST,
                     bill_tran_id DESC NULLS LAST) AS rn
        FROM rx)
    WHERE rn = 1),
firsts AS (SELECT rxno, min(dispense_date) AS first_fill_date FROM rx GROUP BY rxno),
pets AS (
    SELECT pm.id AS patient_id, pm.deceased_date AS dod, coalesce(pm.active = 'Y', false) AS active
    FROM patient_master pm
    WHERE pm.office_id = 2 AND EXISTS (SELECT 1 FROM prescription p WHERE p.patient_id = pm.id)),
chains AS ({renewal_chains}),
base AS (
    SELECT l.*, f.first_fill_date, pt.dod, pt.active AS pet_active, c.next_rxno,
           l.no_of_refill > l.fill_number AND TIMESTAMP '2024-01-01 00:00:00' >= l.rx_expire_date AS expired,
           l.days_supply <> 0
             AND round_even((DATE '2024-01-01' - f.first_fill_date) / nullif(l.days_supply, 0), 0)
                 - l.fill_number > 3
             AND l.dispense_date < TIMESTAMP '2023-11-01 00:00:00' AS lapsed
    FROM last l
    JOIN firsts f ON f.rxno = l.rxno
    LEFT JOIN pets pt ON pt.patient_id = l.patient_id
    LEFT JOIN chains c ON c.rxno = l.rxno),
status AS (
    SELECT *,
        CASE WHEN dod IS NOT NULL THEN 'Deceased'
             WHEN fill_number = -1 AND hold_date IS NOT NULL THEN 'OnHold'
             WHEN fill_number = -1 THEN 'InProgress'
             WHEN no_of_refill <= fill_number THEN 'Complete'
             WHEN expired THEN 'Expired'
             WHEN lapsed THEN 'Lost'
             ELSE 'Open' END AS refill_status
    FROM base)
SELECT rxno, patient_id, drug_id, account_id, doctor_id, fill_number, no_of_refill, days_supply,
       rx_expire_date, dispense_date AS last_dispense_date, first_fill_date, refill_status,
       CASE WHEN pet_active = false THEN 'Lost' WHEN dod IS NOT NULL THEN 'Lost' ELSE refill_status END
           AS opportunity_stage,
       CASE WHEN next_rxno IS NOT NULL THEN 'Renewed' ELSE 'Unrenewed' END AS renewal_status
FROM status
