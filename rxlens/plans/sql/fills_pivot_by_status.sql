-- One fill-count column per refill status for each drug.
WITH fact AS ({fact_prescription}), status AS ({refill_status})
SELECT f.drug_id,
       sum(CASE WHEN s.refill_status = 'Deceased' THEN 1 ELSE 0 END) AS fills_deceased,
       sum(CASE WHEN s.refill_status = 'OnHold' THEN 1 ELSE 0 END) AS fills_onhold,
       sum(CASE WHEN s.refill_status = 'InProgress' THEN 1 ELSE 0 END) AS fills_inprogress,
       sum(CASE WHEN s.refill_status = 'Complete' THEN 1 ELSE 0 END) AS fills_complete,
       sum(CASE WHEN s.refill_status = 'Expired' THEN 1 ELSE 0 END) AS fills_expired,
       sum(CASE WHEN s.refill_status = 'Lost' THEN 1 ELSE 0 END) AS fills_lost,
       sum(CASE WHEN s.refill_status = 'Open' THEN 1 ELSE 0 END) AS fills_open
FROM fact f JOIN status s ON s.rxno = f.rxno
GROUP BY f.drug_id
