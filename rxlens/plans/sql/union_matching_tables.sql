-- The bill tables unioned with a source column; columns in order of first appearance.
SELECT 'bill_detail' AS _source_relation, tran_id, created_date, fill_status, check_status, response_message,
       delay_reason_code, CAST(NULL AS BIGINT) AS rx_id, CAST(NULL AS BIGINT) AS patient_id,
       CAST(NULL AS BIGINT) AS drug_id, CAST(NULL AS BIGINT) AS account_id, CAST(NULL AS BIGINT) AS walkin_tran_id,
       CAST(NULL AS INTEGER) AS fill_number, CAST(NULL AS DATE) AS dispense_date,
       CAST(NULL AS DECIMAL(18, 4)) AS patient_pay, CAST(NULL AS DECIMAL(18, 4)) AS sales_tax_amount,
       CAST(NULL AS DECIMAL(18, 4)) AS acquisition_cost, CAST(NULL AS DECIMAL(18, 4)) AS bill_amount,
       CAST(NULL AS VARCHAR) AS dispense_flag
FROM bill_detail
UNION ALL
SELECT 'bill_header', tran_id, NULL, NULL, NULL, NULL, NULL, rx_id, patient_id, drug_id, account_id,
       walkin_tran_id, fill_number, dispense_date, patient_pay, sales_tax_amount, acquisition_cost, bill_amount,
       dispense_flag
FROM bill_header
