-- Renewal chains: office-2 prescriptions not numbered 'otc...' grouped by pet and drug.
SELECT rxno, tran_id, patient_id, drug_id, last_tran_id, rx_renewal_sequence, nbr_renewals,
       CASE WHEN nbr_renewals = 1 THEN last_tran_rxno ELSE first_rxno END AS master_rxno,
       master_rx_start_date, previous_rxno, previous_rx_date, next_rxno, next_rx_date,
       nbr_renewals > 1 AS product_renewal,
       (nbr_renewals > 1 AND rx_renewal_sequence <> 1) OR coalesce(last_tran_id, 0) <> 0 AS prescription_renewal
FROM (
    SELECT p.rx_id AS rxno, p.tran_id, p.patient_id, p.drug_id, p.last_tran_id,
           CAST(row_number() OVER w AS INTEGER) AS rx_renewal_sequence,
           count(*) OVER (PARTITION BY p.patient_id, p.drug_id) AS nbr_renewals,
           first_value(p.rx_id) OVER w AS first_rxno,
           first_value(p.created_date) OVER w AS master_rx_start_date,
           lag(p.rx_id) OVER w AS previous_rxno, lag(p.start_date) OVER w AS previous_rx_date,
           lead(p.rx_id) OVER w AS next_rxno, lead(p.start_date) OVER w AS next_rx_date,
           t.rx_id AS last_tran_rxno
    FROM prescription p
    LEFT JOIN prescription t ON t.tran_id = p.last_tran_id
    WHERE p.office_id = 2 AND NOT starts_with(p.rx_id, 'otc')
    WINDOW w AS (PARTITION BY p.patient_id, p.drug_id ORDER BY p.created_date, p.tran_id)
)
WHERE nbr_renewals > 1 OR coalesce(last_tran_id, 0) <> 0
