-- Latest active shipping or sample line per prescription number (office 2).
SELECT rx_id AS rxno, tran_id, patient_id, account_id, created_date, drug,
       coalesce(drug ILIKE '%pri%over%', false) AS is_priority,
       CASE charge_to_account WHEN 'Y' THEN 'Shipping' WHEN 'N' THEN 'Samples' END AS shipping_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY rx_id
        ORDER BY created_date DESC NULLS LAST, tran_id DESC NULLS LAST) AS rn
    FROM prescription
    WHERE office_id = 2 AND active = 'Y' AND rx_id ILIKE '%otc%')
WHERE rn = 1
