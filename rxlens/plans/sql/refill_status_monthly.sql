-- Monthly snapshot stated as a correlated as-of lookup: for each month start and
-- prescription, its latest event at or before it when that event is Open, plus every
-- closing event placed at the last month start on or before it.
WITH h AS ({refill_status_history}),
cal AS (SELECT CAST(d AS DATE) AS date
        FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) t(d)),
open_rows AS (
    SELECT c.date AS status_date, h.rxno, h.refill_status, h.start_date, h.rx_expire_date, h.doctor_id,
           h.patient_id, h.drug_id, h.days_supply, year(h.start_date) = year(c.date) AS current_calendar
    FROM cal c
    JOIN h ON h.status_date = (SELECT max(h2.status_date) FROM h h2
                               WHERE h2.rxno = h.rxno AND h2.status_date <= c.date)
    WHERE h.refill_status = 'Open'),
closing AS (
    SELECT (SELECT max(c.date) FROM cal c WHERE c.date <= h.status_date) AS status_date, h.rxno,
           h.refill_status, h.start_date, h.rx_expire_date, h.doctor_id, h.patient_id, h.drug_id,
           h.days_supply
    FROM h
    WHERE h.refill_status IN ('Expired', 'Complete', 'Lost') AND h.status_date >= DATE '2019-01-01')
SELECT * FROM open_rows
UNION ALL
SELECT status_date, rxno, refill_status, start_date, rx_expire_date, doctor_id, patient_id, drug_id,
       days_supply, year(start_date) = year(status_date) FROM closing
