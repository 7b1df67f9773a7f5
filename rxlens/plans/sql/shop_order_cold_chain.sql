-- Whether any catalogued line of an order needs cold shipping: rank 1 if so, else 2.
WITH lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _sdc_source_key_order_id, _sdc_level_0_id) AS rn
        FROM shop_order_lines)
    WHERE rn = 1),
products AS (
    SELECT product_id, product ILIKE '%CHEW%' AS cold_shipping FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
            ORDER BY try_cast(trim(updated_timestamp) AS DECIMAL(38, 0)) DESC NULLS LAST,
                     price DESC NULLS LAST) AS rn
        FROM shop_products)
    WHERE rn = 1)
SELECT l._sdc_source_key_order_id AS order_id, coalesce(bool_or(p.cold_shipping), false) AS cold_shipping,
       CASE WHEN coalesce(bool_or(p.cold_shipping), false) THEN 1 ELSE 2 END AS rank
FROM lines l JOIN products p ON p.product_id = l.product_id
GROUP BY 1
