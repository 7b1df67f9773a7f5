-- Calendar boundaries crossed from each prescription's start to each fill's dispense date.
WITH fact AS ({fact_prescription})
SELECT refill_id, bill_tran_id,
       CAST(dispense_date - start_date AS INTEGER) AS days,
       CAST(floor((dispense_date - DATE '1970-01-04') / 7) - floor((start_date - DATE '1970-01-04') / 7)
            AS INTEGER) AS weeks,
       CAST((year(dispense_date) - year(start_date)) * 12 + month(dispense_date) - month(start_date) AS INTEGER)
           AS months,
       CAST((year(dispense_date) - year(start_date)) * 4 + quarter(dispense_date) - quarter(start_date) AS INTEGER)
           AS quarters,
       CAST(year(dispense_date) - year(start_date) AS INTEGER) AS years,
       CAST(date_trunc('month', dispense_date) AS DATE) AS period_start,
       last_day(dispense_date) AS period_end
FROM fact
WHERE fill_number >= 0 AND start_date IS NOT NULL AND dispense_date IS NOT NULL
