-- Scheduled and actual fills in one table, with the age tier of each.
WITH fact AS ({fact_prescription}), sched AS ({refill_schedule}),
starts AS (SELECT DISTINCT rxno, start_date FROM fact WHERE fill_number = 0),
both_ AS (
    SELECT s.rxno, s.fill_number, s.refill_date AS date, s.amount, s.scenario, st.start_date
    FROM sched s JOIN (SELECT rxno, min(start_date) AS start_date FROM starts GROUP BY rxno) st ON st.rxno = s.rxno
    UNION ALL
    SELECT rxno, fill_number, dispense_date, CAST(amount AS DOUBLE), 'actuals', start_date
    FROM fact WHERE transaction_type = 'Prescription' AND fill_number >= 0)
SELECT rxno, CASE WHEN fill_number IS NULL THEN NULL ELSE rxno || ':' || CAST(fill_number AS VARCHAR) END
           AS refill_id,
       CAST(fill_number AS INTEGER) AS fill_number, date, amount, scenario,
       CAST(date - start_date AS INTEGER) AS days_since_start,
       CASE WHEN date IS NULL THEN '0'
            WHEN date - start_date <= 15 THEN '15' WHEN date - start_date <= 30 THEN '30'
            WHEN date - start_date <= 60 THEN '60' WHEN date - start_date <= 90 THEN '90'
            WHEN date - start_date <= 120 THEN '120' WHEN date - start_date <= 150 THEN '150'
            WHEN date - start_date <= 180 THEN '180' WHEN date - start_date <= 210 THEN '210'
            WHEN date - start_date <= 240 THEN '240' WHEN date - start_date <= 270 THEN '270'
            WHEN date - start_date <= 300 THEN '300' WHEN date - start_date <= 330 THEN '330'
            WHEN date - start_date <= 360 THEN '360' ELSE '360+' END AS tier
FROM both_
