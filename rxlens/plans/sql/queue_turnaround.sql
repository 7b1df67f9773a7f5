-- Minutes from check-in to each later stage, per month of check-in.
WITH merged AS (
    SELECT try_cast(checkin_date || ' ' || trim(checkin_time) AS TIMESTAMP) AS start,
           try_cast(print_date || ' ' || trim(print_time) AS TIMESTAMP) AS printed,
           try_cast(fill_date || ' ' || trim(fill_time) AS TIMESTAMP) AS filled,
           try_cast(checkout_date || ' ' || trim(checkout_time) AS TIMESTAMP) AS checkout,
           try_cast(pickup_date || ' ' || trim(pickup_time) AS TIMESTAMP) AS pickup
    FROM walkin_header WHERE office_id = 2),
stages AS (
    SELECT start, 'printed' AS stage, printed AS reached FROM merged UNION ALL SELECT start, 'fill', filled FROM merged
    UNION ALL SELECT start, 'checkout', checkout FROM merged UNION ALL SELECT start, 'pickup', pickup FROM merged)
SELECT CAST(date_trunc('month', start) AS DATE) AS month, stage, count(*) AS queued, count(reached) AS reached,
       count(*) FILTER (WHERE reached < start) AS backwards,
       quantile_disc(date_diff('second', start, reached), 0.5) FILTER (WHERE reached >= start) / 60.0 AS median_minutes,
       quantile_disc(date_diff('second', start, reached), 0.9) FILTER (WHERE reached >= start) / 60.0 AS p90_minutes
FROM stages WHERE start IS NOT NULL GROUP BY 1, 2
