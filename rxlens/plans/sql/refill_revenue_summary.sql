-- Prescriptions and remaining scheduled refill revenue per refill status.
WITH status AS ({refill_status}), measures AS ({refill_measures})
SELECT s.refill_status, count(s.rxno) AS nbr_prescriptions,
       sum(m.prescribed_refill_scheduled_amount) AS scheduled_refill_amount,
       CAST(sum(m.dispensed_total_amount) AS DECIMAL(38, 6)) AS dispensed_total_amount
FROM status s JOIN measures m ON m.rxno = s.rxno
GROUP BY s.refill_status
