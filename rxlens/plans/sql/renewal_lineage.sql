-- Each prescription's walk along renewal pointers to its original prescription, by recursion.
WITH RECURSIVE valid AS (
    SELECT p.tran_id, CASE WHEN p.last_tran_id IS NOT NULL AND p.last_tran_id <> 0
                            AND EXISTS (SELECT 1 FROM prescription q WHERE q.tran_id = p.last_tran_id)
                           THEN p.last_tran_id END AS parent
    FROM prescription p),
walk(start_id, cur, depth, seen, cycle) AS (
    SELECT tran_id, tran_id, 0, [tran_id], false FROM valid
    UNION ALL
    SELECT w.start_id, v.parent, w.depth + 1, list_append(w.seen, v.parent), list_contains(w.seen, v.parent)
    FROM walk w JOIN valid v ON v.tran_id = w.cur
    WHERE v.parent IS NOT NULL AND NOT w.cycle),
ends AS (
    SELECT start_id, cur, depth, cycle,
           row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) AS rn
    FROM walk)
SELECT e.start_id AS tran_id,
       CASE WHEN e.cycle THEN NULL ELSE e.cur END AS root_tran_id,
       CASE WHEN e.cycle THEN NULL ELSE r.rx_id END AS root_rxno,
       CASE WHEN e.cycle THEN NULL ELSE e.depth END AS depth
FROM ends e LEFT JOIN prescription r ON r.tran_id = e.cur
WHERE e.rn = 1
