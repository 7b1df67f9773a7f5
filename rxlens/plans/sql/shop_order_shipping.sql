-- One row per shipment of each current order, with method, rate, class and carrier.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1),
s AS (SELECT order_id, unnest(shipping) AS e FROM cur)
SELECT order_id,
       nullif(trim(regexp_replace(e.shipping, 'Discount|\(.*\)$', '', 'g')), '') AS shipping_method,
       try_cast(trim(e.rate) AS DECIMAL(18, 4)) AS rate,
       CASE WHEN e.shipping ILIKE '%pickup%' THEN 'Pickup' WHEN e.shipping ILIKE '%free%' THEN 'Free'
            WHEN e.shipping ILIKE '%expedited%' OR e.shipping ILIKE '%overnight%' THEN 'Overnight'
            ELSE 'Standard' END AS shipping_class,
       CASE WHEN e.shipping ILIKE '%fedex%' THEN 'FEDEX' WHEN e.shipping ILIKE '%ups%' THEN 'UPS'
            WHEN e.shipping ILIKE '%usps%' THEN 'USPS' WHEN e.shipping ILIKE '%dhl%' THEN 'DHL' END
           AS shipping_carrier,
       nullif(e.delivery_time, '') AS delivery_time
FROM s
