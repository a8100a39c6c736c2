SELECT
    category,
    country,
    order_year,
    CAST(grouping(category, country, order_year) AS INTEGER) AS level,
    CAST(sum(sales_amount) AS BIGINT) AS revenue,
    count(*) AS lines
FROM (
    SELECT p.category, c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
)
GROUP BY CUBE (category, country, order_year)
