SELECT
    CAST(row_number() OVER (ORDER BY t.revenue DESC NULLS LAST, t.product_key) AS INTEGER) AS rank,
    t.product_key, p.product_number, p.product_name, p.category, t.revenue, t.units
FROM (
    SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM fact_sales
    WHERE product_key IS NOT NULL
    GROUP BY 1
) t
LEFT JOIN dim_products p ON p.product_key = t.product_key
ORDER BY t.revenue DESC NULLS LAST, t.product_key
LIMIT 10
