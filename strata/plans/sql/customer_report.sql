SELECT
    a.customer_key,
    c.customer_number,
    c.firstname || ' ' || c.lastname AS customer_name,
    CAST(2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END AS INTEGER) AS age,
    CASE
        WHEN c.birthdate IS NULL THEN NULL
        WHEN 2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END < 20 THEN 'under 20'
        WHEN 2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END < 30 THEN '20-29'
        WHEN 2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END < 40 THEN '30-39'
        WHEN 2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END < 50 THEN '40-49'
        ELSE '50 and above'
    END AS age_group,
    CASE WHEN a.lifespan >= 12 AND a.total_sales > 5000 THEN 'VIP' WHEN a.lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment,
    a.last_order_date,
    CAST((2025 * 12 + 1) - (year(a.last_order_date) * 12 + month(a.last_order_date)) AS INTEGER) AS recency,
    a.total_orders,
    a.total_sales,
    a.total_quantity,
    a.total_products,
    a.lifespan,
    CAST(a.total_sales AS DOUBLE) / nullif(a.total_orders, 0) AS avg_order_value,
    CASE WHEN a.lifespan = 0 THEN CAST(a.total_sales AS DOUBLE) ELSE CAST(a.total_sales AS DOUBLE) / a.lifespan END AS avg_monthly_spend
FROM (
    SELECT
        customer_key,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        count(DISTINCT order_number) AS total_orders,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        count(DISTINCT product_key) AS total_products,
        max(order_date) AS last_order_date,
        CAST((year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) AS INTEGER) AS lifespan
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1
) a
LEFT JOIN dim_customer c ON c.customer_key = a.customer_key
