SELECT
    a.product_key,
    p.product_name,
    p.category,
    p.subcategory,
    p.cost,
    a.last_sale_date,
    CAST((2025 * 12 + 1) - (year(a.last_sale_date) * 12 + month(a.last_sale_date)) AS INTEGER) AS recency,
    CASE WHEN a.total_sales > 50000 THEN 'High-Performer' WHEN a.total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS segment,
    a.lifespan,
    a.total_orders,
    a.total_sales,
    a.total_quantity,
    a.total_customers,
    a.avg_selling_price,
    CAST(a.total_sales AS DOUBLE) / nullif(a.total_orders, 0) AS avg_order_revenue,
    CASE WHEN a.lifespan = 0 THEN CAST(a.total_sales AS DOUBLE) ELSE CAST(a.total_sales AS DOUBLE) / a.lifespan END AS avg_monthly_revenue
FROM (
    SELECT
        product_key,
        max(order_date) AS last_sale_date,
        CAST((year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) AS INTEGER) AS lifespan,
        count(DISTINCT order_number) AS total_orders,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        count(DISTINCT customer_key) AS total_customers,
        avg(CASE WHEN quantity <> 0 AND sales_amount IS NOT NULL THEN CAST(sales_amount AS DOUBLE) / quantity END) AS avg_selling_price
    FROM fact_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1
) a
LEFT JOIN dim_products p ON p.product_key = a.product_key
