-- Latest delivery per fill of an active, in-scope prescription (office 2).
SELECT rxno, refill_id, fill_number, delivery_date, tracking_number
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY rxno, fill_number
        ORDER BY delivery_date DESC NULLS LAST, delivery_tran_id DESC NULLS LAST,
                 tracking_number DESC NULLS LAST) AS rn
    FROM (
        SELECT p.rx_id AS rxno,
               p.rx_id || ':' || CAST(bh.fill_number AS VARCHAR) AS refill_id,
               bh.fill_number,
               try_strptime(strftime(d.delivery_date, '%Y-%m-%d') || ' ' || trim(d.delivery_time),
                            '%Y-%m-%d %H:%M:%S') AS delivery_date,
               d.tran_id AS delivery_tran_id,
               d.tracking_number
        FROM prescription p
        JOIN bill_header bh ON bh.rx_id = p.tran_id
        JOIN delivery d ON d.fillcheck_id = bh.walkin_tran_id
        WHERE p.office_id = 2 AND p.active = 'Y' AND NOT starts_with(p.rx_id, 'otc')
    )
)
WHERE rn = 1
