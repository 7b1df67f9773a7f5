-- Progressively looser drug match keys; removals are case-sensitive and precede lower-casing.
WITH named AS (
    SELECT *, concat(drug, strength_value, strength, drug_form) AS name FROM drug_master),
shortened AS (
    SELECT *, regexp_replace(name, 's$', '') AS whole,
           regexp_replace(regexp_replace(name, '\(.*\)$', ''), 's$', '') AS bare
    FROM named),
keyed AS (
    SELECT *, translate(replace(replace(whole, 'otic', ''), 'oral', ''), ',-()/ %', '') AS k1,
           replace(replace(bare, 'otic', ''), 'oral', '') AS k2
    FROM shortened)
SELECT drug_id, lower(k1) AS drug_key1, lower(translate(k2, ',-()/ %', '')) AS drug_key2,
       lower(translate(replace(replace(k2, 'SULFATE', ''), 'HCL', ''), ',-()/ %', '')) AS drug_key3,
       replace(lower(translate(replace(replace(replace(k2, 'SULFATE', ''), 'HCL', ''), 'MALEATE', ''), ',-()/ %', '')),
               'solution', 'suspension') AS drug_key4,
       lower(quick_code) AS quick_code, active = 'Y' AS active, m_price_template_id IS NOT NULL AS price_plan,
       compound_flag = 'Y' AS is_compound
FROM keyed
