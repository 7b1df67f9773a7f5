-- What each bill was charged against the price that its drug's plan gives.
WITH bands AS (
    SELECT tran_id AS plan_id, minimum_price, unnest(bands) AS b, generate_subscripts(bands, 1) AS place FROM price_template),
priced AS (
    SELECT h.tran_id, b.b.sr_id AS line_id,
           round(h.acquisition_cost * coalesce(b.b.markup_factor, 1) + coalesce(b.b.add_fee, 0), 4) AS price, b.minimum_price,
           row_number() OVER (PARTITION BY h.tran_id ORDER BY b.b.amount_from DESC, b.place) AS choice
    FROM bill_header h JOIN drug_master d ON d.drug_id = h.drug_id JOIN bands b ON b.plan_id = d.m_price_template_id
    WHERE b.b.amount_from <= h.acquisition_cost AND (b.b.amount_to IS NULL OR h.acquisition_cost < b.b.amount_to))
SELECT h.tran_id, h.drug_id, d.m_price_template_id AS price_plan_id, p.line_id,
       greatest(p.price, p.minimum_price) AS plan_price, h.patient_pay - h.sales_tax_amount AS charged,
       h.patient_pay - h.sales_tax_amount - greatest(p.price, p.minimum_price) AS difference
FROM bill_header h LEFT JOIN drug_master d ON d.drug_id = h.drug_id LEFT JOIN priced p ON p.tran_id = h.tran_id AND p.choice = 1
