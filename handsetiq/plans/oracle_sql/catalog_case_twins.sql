WITH k AS (SELECT DISTINCT brand, model FROM handset_catalog)
SELECT a.brand AS brand_a, a.model AS model_a, b.brand AS brand_b, b.model AS model_b
FROM k a JOIN k b ON lower(a.brand) = lower(b.brand) AND lower(a.model) = lower(b.model)
WHERE a.brand < b.brand OR (a.brand = b.brand AND a.model < b.model)
