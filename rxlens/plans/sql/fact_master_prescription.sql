-- Per renewal chain: first and last prescription dates, prescriptions and fills.
WITH fact AS ({fact_prescription}), status AS ({refill_status}), chains AS ({renewal_chains})
SELECT c.master_rxno, min(f.start_date) AS first_rx_date, max(f.start_date) AS last_rx_date,
       count(DISTINCT f.rxno) AS nbr_prescriptions,
       count(DISTINCT CASE WHEN f.fill_number >= 0 THEN f.refill_id END) AS nbr_fills
FROM status s
JOIN chains c ON c.rxno = s.rxno
JOIN fact f ON f.rxno = s.rxno
WHERE c.master_rxno IS NOT NULL
GROUP BY c.master_rxno
