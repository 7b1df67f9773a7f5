-- Per shop product: first and last order, quantity, revenue, orders and customers.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1),
lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY _sdc_source_key_order_id, _sdc_level_0_id) AS rn
        FROM shop_order_lines)
    WHERE rn = 1)
SELECT l.product_id,
       min(to_timestamp(try_cast(trim(o.timestamp) AS BIGINT))::TIMESTAMP) AS first_order_date,
       max(to_timestamp(try_cast(trim(o.timestamp) AS BIGINT))::TIMESTAMP) AS last_order_date,
       CAST(sum(l.amount) AS DECIMAL(38, 4)) AS ltv_qty,
       CAST(sum(l.subtotal) AS DECIMAL(38, 4)) AS ltv_amount,
       count(DISTINCT o.order_id) AS nbr_orders,
       count(DISTINCT o.user_id) AS nbr_customers
FROM lines l JOIN cur o ON o.order_id = l._sdc_source_key_order_id
GROUP BY l.product_id
