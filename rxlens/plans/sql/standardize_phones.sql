-- Digit-only phones for pharmacy owners and current shop orders.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1),
ph AS (
    SELECT 'pharmacy' AS source, CAST(srno AS VARCHAR) AS id,
           nullif(trim(phone11 || phone12 || phone13), '') AS phone1,
           nullif(trim(phone21 || phone22 || phone23), '') AS phone2,
           nullif(trim(fax1 || fax2 || fax3), '') AS fax
    FROM responsible_party_master)
SELECT source, id, phone1, phone2, fax, coalesce(phone1, phone2) AS best_phone FROM ph
UNION ALL
SELECT 'shop', order_id, nullif(translate(b_phone, ' .-()', ''), ''), NULL,
       nullif(translate(fax, ' .-()', ''), ''), nullif(translate(b_phone, ' .-()', ''), '')
FROM cur
