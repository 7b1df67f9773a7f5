-- Each feed has a row at or after 2024-01-01 minus its interval.
SELECT 'fills_recent' AS check_name,
       CASE WHEN count(*) FILTER (WHERE dispense_date >= DATE '2023-12-25') = 0 THEN 1 ELSE 0 END AS failures
FROM bill_header
UNION ALL SELECT 'claims_recent',
       CASE WHEN count(*) FILTER (WHERE created_date >= TIMESTAMP '2023-12-25 00:00:00') = 0 THEN 1 ELSE 0 END
FROM bill_detail
UNION ALL SELECT 'orders_recent',
       CASE WHEN count(*) FILTER (WHERE to_timestamp(try_cast(trim(timestamp) AS BIGINT))::TIMESTAMP
                                        >= TIMESTAMP '2023-12-31 00:00:00') = 0 THEN 1 ELSE 0 END
FROM shop_orders
