-- A hashed key per fill row from prescription number, fill number and bill id.
WITH fact AS ({fact_prescription})
SELECT refill_id, bill_tran_id,
       md5(coalesce(rxno, '') || '-' || coalesce(CAST(fill_number AS VARCHAR), '') || '-'
           || coalesce(CAST(bill_tran_id AS VARCHAR), '')) AS fill_key
FROM fact
