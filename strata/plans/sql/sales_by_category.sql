SELECT
    p.category,
    p.subcategory,
    CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
    CAST(sum(f.quantity) AS BIGINT) AS units,
    count(*) AS lines,
    count(DISTINCT f.product_key) AS products
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY 1, 2
