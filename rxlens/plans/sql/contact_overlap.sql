-- Cleaned emails known to the shop, the pharmacy or both.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1),
acct AS (
    SELECT *, coalesce(nullif(pet_data__user_id, '0'), nullif(user_id, '0'), 'U' || order_id) AS account_id
    FROM cur),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id
            ORDER BY timestamp DESC NULLS LAST, order_id DESC NULLS LAST) AS rn2
        FROM acct)
    WHERE rn2 = 1),
shop AS (
    SELECT DISTINCT lower(trim(email)) AS email FROM latest
    WHERE email IS NOT NULL AND NOT (email ILIKE '%ggvcp%' OR email ILIKE '%ggcvp%')
      AND regexp_matches(lower(trim(email)), '@.*\.')),
pharmacy AS (
    SELECT DISTINCT lower(trim(o.email)) AS email FROM responsible_party_master o
    WHERE EXISTS (SELECT 1 FROM prescription p WHERE p.account_id = o.srno AND p.office_id = 2)
      AND o.email IS NOT NULL AND NOT (o.email ILIKE '%ggvcp%' OR o.email ILIKE '%ggcvp%')
      AND regexp_matches(lower(trim(o.email)), '@.*\.'))
SELECT coalesce(s.email, p.email) AS email, s.email IS NOT NULL AS in_shop, p.email IS NOT NULL AS in_pharmacy
FROM shop s FULL OUTER JOIN pharmacy p ON p.email = s.email
