-- First and last order, order count and greatest order id per shop pet of the order fact.
WITH fact AS ({shop_orders_fact})
SELECT patient_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS nbr_orders, max(order_id) AS last_order_id
FROM fact GROUP BY patient_id
