-- Status of each prescription at each of its events, the event date acting as the clock.
WITH ev AS ({refill_events}),
st AS (SELECT rxno AS s_rxno, first_fill_date, last_dispense_date FROM ({refill_status})),
classified AS (
    SELECT ev.*,
        CASE WHEN no_of_refill <= fill_number THEN 'Complete'
             WHEN no_of_refill > fill_number AND status_date >= rx_expire_date THEN 'Expired'
             WHEN days_supply <> 0
                  AND round_even((status_date - first_fill_date) / nullif(days_supply, 0), 0) - fill_number > 3
                  AND last_dispense_date < TIMESTAMP '2023-11-01 00:00:00' THEN 'Lost'
             ELSE 'Open' END AS refill_status
    FROM ev JOIN st ON st.s_rxno = ev.rxno)
SELECT rxno, status_date, fill_number, no_of_refill, days_supply, rx_expire_date, start_date, amount,
       patient_id, doctor_id, drug_id, refill_status,
       CASE refill_status WHEN 'Complete' THEN 1 WHEN 'Open' THEN 2 WHEN 'Expired' THEN 3 ELSE 4 END AS priority,
       CASE WHEN refill_status = 'Open' THEN NULL ELSE status_date END AS end_date
FROM classified
