SELECT
    c.country,
    CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
    count(DISTINCT f.customer_key) AS customers,
    count(DISTINCT f.order_number) AS orders,
    CAST(sum(f.sales_amount) AS DOUBLE) / nullif(count(DISTINCT f.order_number), 0) AS avg_order_value
FROM fact_sales f
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY 1
