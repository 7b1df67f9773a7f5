-- First and last order time and order count per vet named on current orders.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1)
SELECT coalesce(nullif(vet_data__id, ''), 'U' || order_id) AS doctor_id,
       min(to_timestamp(try_cast(trim(timestamp) AS BIGINT))::TIMESTAMP) AS first_order_date,
       max(to_timestamp(try_cast(trim(timestamp) AS BIGINT))::TIMESTAMP) AS last_order_date,
       count(DISTINCT order_id) AS nbr_orders
FROM cur
WHERE trim(coalesce(vet_data__firstname, '') || coalesce(vet_data__lastname, '')) <> ''
GROUP BY 1
