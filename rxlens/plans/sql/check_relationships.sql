-- Child rows whose non-null reference has no parent row, per check.
SELECT 'bill_to_prescription' AS check_name, count(*) AS failures FROM bill_header c
    WHERE c.rx_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM prescription p WHERE p.tran_id = c.rx_id)
UNION ALL SELECT 'detail_to_bill', count(*) FROM bill_detail c
    WHERE c.tran_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bill_header p WHERE p.tran_id = c.tran_id)
UNION ALL SELECT 'delivery_to_bill', count(*) FROM delivery c
    WHERE c.fillcheck_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bill_header p WHERE p.walkin_tran_id = c.fillcheck_id)
UNION ALL SELECT 'rx_to_patient', count(*) FROM prescription c
    WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_master p WHERE p.id = c.patient_id)
UNION ALL SELECT 'rx_to_doctor', count(*) FROM prescription c
    WHERE c.doctor_id IS NOT NULL AND c.doctor_id <> -1
      AND NOT EXISTS (SELECT 1 FROM doctor_master p WHERE p.srno = c.doctor_id)
UNION ALL SELECT 'rx_to_drug', count(*) FROM prescription c
    WHERE c.drug_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drug_master p WHERE p.drug_id = c.drug_id)
UNION ALL SELECT 'line_to_product', count(*) FROM shop_order_lines c
    WHERE c.product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
