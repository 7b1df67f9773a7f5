-- Repeated source keys and missing expiry dates in scope.
SELECT 'unique_prescription_tran_id' AS check_name, count(*) AS failures FROM (
    SELECT tran_id FROM prescription WHERE tran_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'unique_bill_tran_id', count(*) FROM (
    SELECT tran_id FROM bill_header WHERE tran_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'unique_order_version', count(*) FROM (
    SELECT order_id, _sdc_batched_at FROM shop_orders GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'unique_order_line', count(*) FROM (
    SELECT _sdc_source_key_order_id, _sdc_level_0_id FROM shop_order_lines GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'expiry_not_null_in_scope', count(*) FROM prescription
    WHERE office_id = 2 AND rx_expire_date IS NULL
