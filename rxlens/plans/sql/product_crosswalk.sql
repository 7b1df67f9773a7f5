-- The pharmacy drug of each shop product, comparing every product with every drug.
WITH newest AS (
    SELECT product_id, lower(product) AS name, lower(product_code) AS product_code
    FROM shop_products
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY try_cast(trim(updated_timestamp) AS DECIMAL(38, 0)) DESC NULLS LAST, price DESC NULLS LAST) = 1),
products AS (
    SELECT product_id, product_code,
           nullif(translate(replace(replace(replace(regexp_replace(name, 's$', ''), 'micro', ''), 'otic', ''), 'oral', ''), ',-()/ %', ''), '') AS key1,
           nullif(translate(replace(replace(replace(regexp_replace(regexp_replace(name, '\(.*\)$', ''), 's$', ''), 'micro', ''), 'otic', ''), 'oral', ''), ',-()/ %', ''), '') AS key2,
           translate(replace(replace(replace(CASE WHEN name LIKE '%topi%click%' THEN split_part(name, 'topi', 1) || 'topiclick'
                WHEN name LIKE '%transdermal%gel%' THEN split_part(name, 'transdermal', 1) || 'ointment' END,
                'micro', ''), 'otic', ''), 'oral', ''), ',-()/ %', '') AS topical
    FROM newest),
named AS (
    SELECT *, regexp_replace(lower(drug), 's$', '') AS whole,
           replace(replace(regexp_replace(regexp_replace(lower(drug), '\(.*\)$', ''), 's$', ''), 'otic', ''), 'oral', '') AS bare
    FROM drug_master),
drugs AS (
    SELECT drug_id, active = 'Y' AS active, m_price_template_id IS NOT NULL AS price_plan, coalesce(compound_flag = 'Y', false) AS compound,
           lower(quick_code) AS quick_code, translate(replace(replace(whole, 'otic', ''), 'oral', ''), ',-()/ %', '') AS d1,
           translate(bare, ',-()/ %', '') AS d2, translate(replace(replace(bare, 'sulfate', ''), 'hcl', ''), ',-()/ %', '') AS d3,
           replace(translate(replace(replace(replace(bare, 'sulfate', ''), 'hcl', ''), 'maleate', ''), ',-()/ %', ''), 'solution', 'suspension') AS d4,
           translate(replace(replace(replace(CASE WHEN drug ILIKE '%topi%click%' THEN whole
                WHEN drug ILIKE '%plo%' OR drug_form ILIKE '%oint%' THEN split_part(lower(drug), 'plo', 1) || 'ointment' END,
                'micro', ''), 'otic', ''), 'oral', ''), ',-()/ %', '') AS topical
    FROM named),
pairs AS (
    SELECT *, CASE WHEN d1 = key1 THEN 1 WHEN d2 = key1 THEN 2 WHEN d3 = key1 THEN 3 WHEN d1 = key2 THEN 4 WHEN d2 = key2 THEN 5
                   WHEN d3 = key2 THEN 6 WHEN d4 = key1 THEN 7 WHEN d4 = key2 THEN 8 WHEN drugs.topical = products.topical THEN 9
                   WHEN quick_code = product_code THEN 77 END AS rule
    FROM products, drugs),
best AS (
    SELECT product_id, drug_id, CASE WHEN NOT active THEN 99 ELSE rule END AS rank
    FROM pairs WHERE rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY price_plan, compound DESC, rank DESC, drug_id) = 1)
SELECT product_id, drug_id, coalesce(rank, 88)::INT AS rank
FROM products LEFT JOIN best USING (product_id)
