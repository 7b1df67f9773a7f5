-- Future refills of Open prescriptions from the next fill on, up to expiry.
WITH fact AS ({fact_prescription}),
status AS ({refill_status}), measures AS ({refill_measures}),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rxno
            ORDER BY fill_number DESC NULLS LAST, dispense_date DESC NULLS LAST,
                     bill_tran_id DESC NULLS LAST) AS rn
        FROM fact WHERE transaction_type = 'Prescription')
    WHERE rn = 1),
open_rx AS (
    SELECT l.rxno, l.fill_number AS f, l.days_supply AS d, l.rx_expire_date AS x, l.start_date,
           m.remaining_refills AS r, m.prescription_avg_price
    FROM last l JOIN status s ON s.rxno = l.rxno JOIN measures m ON m.rxno = l.rxno
    WHERE s.refill_status = 'Open' AND l.days_supply <> 0 AND m.remaining_refills <> 0)
SELECT rxno, CAST(f + k AS INTEGER) AS fill_number,
       CAST(start_date + CAST(k * d AS INTEGER) AS DATE) AS forecast_date,
       prescription_avg_price AS amount, 'forecast' AS scenario
FROM open_rx, range(1, r + 1) t(k)
WHERE start_date + CAST(k * d AS INTEGER) <= x
