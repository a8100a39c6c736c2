WITH keyed AS (
    SELECT 'dim_customer' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, customer_key AS k, 'c' AS side
    FROM dim_customer
    UNION ALL
    SELECT 'dim_products', upper(rtrim(product_number, ' ')), product_key, 'p'
    FROM dim_products
),
dups AS (
    SELECT dimension, natural_key, count(*) AS rows FROM keyed GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT
    d.dimension,
    d.natural_key,
    d.rows,
    (SELECT count(*) FROM fact_sales f JOIN keyed k
        ON k.dimension = d.dimension AND k.natural_key = d.natural_key
       AND ((k.side = 'c' AND f.customer_key = k.k) OR (k.side = 'p' AND f.product_key = k.k))) AS fact_rows
FROM dups d
