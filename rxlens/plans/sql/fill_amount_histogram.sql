-- Equal-width histogram of fill amounts over [0, 500) in 10 buckets, with under- and overflow.
WITH fact AS ({fact_prescription}),
b AS (
    SELECT CASE WHEN amount < 0 THEN 0 WHEN amount >= 500 THEN 11
                ELSE 1 + CAST(floor(amount * 10 / 500) AS INTEGER) END AS bucket
    FROM fact WHERE amount IS NOT NULL),
buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(0, 12))
SELECT k.bucket,
       CASE WHEN k.bucket BETWEEN 1 AND 10 THEN 0 + (k.bucket - 1) * 50.0 END AS lower_bound,
       CASE WHEN k.bucket BETWEEN 1 AND 10 THEN 0 + (k.bucket - 1) * 50.0 + 50.0 END AS upper_bound,
       count(b.bucket) AS nbr_fills
FROM buckets k LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
