-- Species group and sex from the free text of each current order.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _sdc_batched_at DESC NULLS LAST) AS rn
        FROM shop_orders)
    WHERE rn = 1)
SELECT order_id, pet_data__species AS species_text,
    CASE WHEN s ILIKE '%dog%' OR s ILIKE '%k%9%' OR s ILIKE '%king%' OR s ILIKE '%terrier%' OR s ILIKE '%poodle%'
              OR s ILIKE 'cani%' OR s ILIKE '%hound%' OR s ILIKE '%malte%' OR s ILIKE '%pi%cher%'
              OR s ILIKE '%doodle%' OR s ILIKE '%spaniel%' OR s ILIKE '%c%nine%' OR s ILIKE '%ch%hua%' THEN 'dog'
         WHEN s ILIKE '%bird%' OR s ILIKE '%parrot%' OR s ILIKE '%macaw%' OR s ILIKE '%chicken%'
              OR s ILIKE '%pigeon%' THEN 'bird'
         WHEN s ILIKE '%rabbit%' OR s ILIKE '%bunny%' THEN 'rabbit'
         WHEN s ILIKE '%rat%' OR s ILIKE '%mouse%' OR s ILIKE '%rodent%' THEN 'rat'
         WHEN s ILIKE '%reptile%' OR s ILIKE '%lizard%' OR s ILIKE '%frog%' OR s ILIKE '%snake%'
              OR s ILIKE '%dragon%' OR s ILIKE '%chameleon%' THEN 'reptile'
         WHEN s ILIKE '%horse%' THEN 'horse'
         WHEN s ILIKE '%ferret%' THEN 'ferret'
         WHEN s ILIKE '%gerbil%' OR s ILIKE '%hamster%' THEN 'gerbil'
         WHEN s ILIKE '%cat%' OR s ILIKE '%siam%' OR s ILIKE '%tabby%' OR s ILIKE '%fe%ne%' THEN 'cat'
         WHEN s ILIKE '%primate%' OR s ILIKE '%monke%' THEN 'primate'
         WHEN s ILIKE '%g%pig%' OR s ILIKE '%inea%pig%' THEN 'guinea pig' END AS species_group,
    CASE WHEN x ILIKE '%female%' THEN 'Female' WHEN x ILIKE '%male%' THEN 'Male' WHEN x ILIKE '%other%' THEN 'Other'
         WHEN x ILIKE 'F%' THEN 'Female' WHEN x ILIKE 'M%' THEN 'Male' WHEN x ILIKE 'O%' THEN 'Other' END AS sex
FROM (SELECT *, pet_data__species AS s, pet_data__sex AS x FROM cur)
