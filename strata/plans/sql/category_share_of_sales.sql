SELECT
    category,
    revenue,
    CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS share
FROM (
    SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    GROUP BY 1
)
