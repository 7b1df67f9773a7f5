-- A column has some value, a column is not constant, and pay covers tax on dispensed bills.
SELECT 'hold_date_at_least_one' AS check_name,
       CASE WHEN count(hold_date) = 0 THEN 1 ELSE 0 END AS failures FROM prescription
UNION ALL SELECT 'office_not_constant', CASE WHEN count(DISTINCT office_id) = 1 THEN 1 ELSE 0 END FROM prescription
UNION ALL SELECT 'pay_covers_tax', count(*) FROM bill_header
    WHERE dispense_flag = 'Y' AND (patient_pay >= sales_tax_amount) = false
