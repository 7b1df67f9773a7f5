-- Supply tier, days-since-start tier, origin, flavour and position flags of each fill row.
WITH fact AS ({fact_prescription}),
j AS (
    SELECT f.refill_id, f.bill_tran_id, f.fill_number, f.no_of_refill, f.dispense_date, f.start_date,
           p.days_supply AS raw_supply, p.receive_through,
           split_part(split_part(p.sig, '(', 2), ')', 1) AS bracket
    FROM fact f JOIN prescription p ON p.tran_id = f.tran_id)
SELECT refill_id, bill_tran_id,
       CASE WHEN raw_supply IS NULL OR raw_supply <= 15 THEN '15' WHEN raw_supply <= 30 THEN '30'
            WHEN raw_supply <= 60 THEN '60' WHEN raw_supply <= 90 THEN '90' WHEN raw_supply <= 120 THEN '120'
            WHEN raw_supply <= 150 THEN '150' ELSE '180' END AS schedule_type,
       CAST(CASE WHEN fill_number >= 0 THEN dispense_date - start_date ELSE 0 END AS INTEGER)
           AS days_since_first_fill,
       CASE WHEN fill_number < 0 OR dispense_date IS NULL THEN '0'
            WHEN dispense_date - start_date <= 15 THEN '15' WHEN dispense_date - start_date <= 30 THEN '30'
            WHEN dispense_date - start_date <= 60 THEN '60' WHEN dispense_date - start_date <= 90 THEN '90'
            WHEN dispense_date - start_date <= 120 THEN '120' WHEN dispense_date - start_date <= 150 THEN '150'
            WHEN dispense_date - start_date <= 180 THEN '180' WHEN dispense_date - start_date <= 210 THEN '210'
            WHEN dispense_date - start_date <= 240 THEN '240' WHEN dispense_date - start_date <= 270 THEN '270'
            WHEN dispense_date - start_date <= 300 THEN '300' WHEN dispense_date - start_date <= 330 THEN '330'
            WHEN dispense_date - start_date <= 360 THEN '360' ELSE '360+' END AS days_since_first_fill_tier,
       CASE receive_through WHEN '1' THEN 'Paper' WHEN '2' THEN 'Phone' WHEN '3' THEN 'Electronic'
            WHEN '4' THEN 'Fax' WHEN '5' THEN 'Transfer' END AS origin,
       CASE WHEN fill_number >= 0 THEN no_of_refill = fill_number ELSE false END AS is_last_fill,
       CAST(CASE WHEN fill_number < 0 THEN 0 WHEN no_of_refill = fill_number THEN NULL ELSE fill_number + 1 END
            AS INTEGER) AS next_fill_number,
       CASE WHEN lower(bracket) LIKE '%flavor%'
            THEN trim(replace(regexp_replace(bracket, 'flavored|flavors|flavor', '', 'g'), '  ', ' ')) END
           AS flavor
FROM j
