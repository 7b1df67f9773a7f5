-- Host, path and named parameters of clinic web addresses on current orders.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1 AND doctor_data__url IS NOT NULL),
s AS (SELECT order_id, doctor_data__url AS url,
             replace(replace(doctor_data__url, 'http://', ''), 'https://', '') AS s FROM cur),
p AS (SELECT *, CASE WHEN strpos(s, '/') > 0 THEN strpos(s, '/') ELSE strpos(s, '?') - 1 END AS pos FROM s)
SELECT order_id, url,
       split_part(split_part(s, '/', 1), '?', 1) AS host,
       split_part(CASE WHEN pos < 0 THEN s ELSE substr(s, pos + 1) END, '?', 1) AS path,
       nullif(split_part(split_part(url, 'clinic_id=', 2), '&', 1), '') AS clinic_id,
       nullif(split_part(split_part(url, 'uid=', 2), '&', 1), '') AS uid
FROM p
