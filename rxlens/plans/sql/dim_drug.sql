-- One cleaned row per drug with item type, flags, unit cost and unit price (no ingredient lookup).
-- Unit figures are rounded half-up to 4 places in exact integer arithmetic on ten-thousandths.
WITH d AS (
    SELECT *, CAST(coalesce(acquisition_cost, wac_price) * 10000 AS HUGEINT) AS cost_n,
              CAST((awp + coalesce(acquisition_cost, 0)) * 10000 AS HUGEINT) AS price_n,
              CAST(qty * 10000 AS HUGEINT) AS qty_n
    FROM drug_master)
SELECT drug_id,
       trim(coalesce(drug, '') || ' ' || coalesce(strength_value, '') || ' ' || coalesce(strength, '')) AS drug_name,
       CASE WHEN drug ILIKE '%fedex%' OR drug ILIKE '%usps%' THEN 'shipping'
            WHEN compound_flag = 'Y' THEN 'compound-drug' ELSE 'drug' END AS item_type,
       compound_flag = 'Y' AS is_compound,
       contains(drug, '/') AS is_complex,
       'Unclassified' AS api_category,
       CAST(CAST((cost_n * 20000 + qty_n) // (2 * nullif(qty_n, 0)) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4))
           AS unit_cost,
       CAST(CAST((price_n * 20000 + qty_n) // (2 * nullif(qty_n, 0)) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(18, 4))
           AS unit_price
FROM d
