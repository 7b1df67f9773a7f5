-- Typed views of the shop's text numbers and epoch times; text that does not parse gives NULL.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1),
opts AS (
    SELECT _sdc_source_key_order_id AS src, _sdc_level_0_id AS line,
           generate_subscripts(product_options, 1) AS pos, unnest(product_options) AS e
    FROM shop_order_lines)
SELECT 'order' AS kind, order_id AS id,
       to_timestamp(try_cast(trim(timestamp) AS BIGINT))::TIMESTAMP AS order_time,
       try_cast(trim(shipping[1].rate) AS DECIMAL(18, 4)) AS shipping_rate,
       CAST(NULL AS DECIMAL(18, 4)) AS modifier_value
FROM cur
UNION ALL
SELECT 'option', src || ':' || CAST(line AS VARCHAR) || ':' || CAST(pos AS VARCHAR), NULL, NULL,
       try_cast(trim(e.modifier) AS DECIMAL(18, 4))
FROM opts
