-- Forecast refills and actual fills together.
WITH fact AS ({fact_prescription}), fc AS ({refill_forecast}),
both_ AS (
    SELECT rxno, fill_number, forecast_date AS date, amount, scenario FROM fc
    UNION ALL
    SELECT rxno, fill_number, dispense_date, CAST(amount AS DOUBLE), 'actuals'
    FROM fact WHERE transaction_type = 'Prescription' AND fill_number >= 0)
SELECT rxno, CASE WHEN fill_number IS NULL THEN NULL ELSE rxno || ':' || CAST(fill_number AS VARCHAR) END
           AS refill_id, fill_number, date, amount, scenario
FROM both_
