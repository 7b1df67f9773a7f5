-- Sales score per prescription number as of 2024-01-01 00:00.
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
    SELECT pm.id AS patient_id, pm.deceased_date AS dod
    FROM patient_master pm
    WHERE pm.office_id = 2 AND EXISTS (SELECT 1 FROM prescription p WHERE p.patient_id = pm.id)),
chains AS ({renewal_chains}),
base AS (
    SELECT l.rxno, l.fill_number AS f, l.no_of_refill AS n, pt.dod, c.rxno AS chain_rxno,
           c.next_rxno, c.prescription_renewal AS renewal,
           l.no_of_refill > l.fill_number AND TIMESTAMP '2024-01-01 00:00:00' >= l.rx_expire_date AS expired,
           l.no_of_refill > l.fill_number AND l.rx_expire_date >= TIMESTAMP '2024-01-01 00:00:00'
               AND l.rx_expire_date <= TIMESTAMP '2024-03-01 00:00:00' AS expiring,
           l.days_supply <> 0
             AND round_even((DATE '2024-01-01' - f.first_fill_date) / nullif(l.days_supply, 0), 0)
                 - l.fill_number > 3
             AND l.dispense_date < TIMESTAMP '2023-11-01 00:00:00' AS lapsed
    FROM last l
    JOIN firsts f ON f.rxno = l.rxno
    LEFT JOIN pets pt ON pt.patient_id = l.patient_id
    LEFT JOIN chains c ON c.rxno = l.rxno)
SELECT rxno,
    CAST(CASE WHEN dod IS NOT NULL THEN 0
         WHEN f = -1 THEN 1
         WHEN expired THEN CASE WHEN renewal THEN 29 ELSE 20 END
         WHEN n <= f AND next_rxno IS NOT NULL THEN 1
         WHEN n <= f AND renewal THEN 99
         WHEN n <= f AND chain_rxno IS NULL THEN 90
         WHEN expiring THEN CASE WHEN renewal THEN 69 ELSE 60 END
         WHEN lapsed THEN CASE WHEN renewal THEN 59 ELSE 50 END
         ELSE 0 END AS INTEGER) AS opportunity_ranking
FROM base
