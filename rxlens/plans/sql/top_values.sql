-- Order statuses by falling frequency, NULL included, with their rank.
SELECT CAST(status AS VARCHAR) AS value, count(*) AS nbr_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status ASC NULLS LAST) AS INTEGER) AS rank
FROM shop_orders GROUP BY status
