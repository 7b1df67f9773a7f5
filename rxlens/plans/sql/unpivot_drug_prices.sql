-- The drug master's price columns as long (drug, field, value) rows.
SELECT drug_id, 'acquisition_cost' AS field_name, CAST(acquisition_cost AS DECIMAL(18, 4)) AS value FROM drug_master
UNION ALL SELECT drug_id, 'awp', CAST(awp AS DECIMAL(18, 4)) FROM drug_master
UNION ALL SELECT drug_id, 'swp_price', CAST(swp_price AS DECIMAL(18, 4)) FROM drug_master
UNION ALL SELECT drug_id, 'wac_price', CAST(wac_price AS DECIMAL(18, 4)) FROM drug_master
