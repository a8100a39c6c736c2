SELECT
    order_year,
    product_name,
    revenue,
    avg_revenue,
    revenue - avg_revenue AS diff_from_avg,
    CASE WHEN revenue - avg_revenue > 0 THEN 'Above Avg' WHEN revenue - avg_revenue < 0 THEN 'Below Avg' ELSE 'Avg' END AS vs_avg,
    prev_revenue,
    revenue - prev_revenue AS yoy_change,
    CASE WHEN prev_revenue IS NULL THEN NULL
         WHEN revenue - prev_revenue > 0 THEN 'Increase'
         WHEN revenue - prev_revenue < 0 THEN 'Decrease'
         ELSE 'No Change' END AS direction
FROM (
    SELECT
        y.*,
        avg(y.revenue) OVER (PARTITION BY y.product_name) AS avg_revenue,
        prev.revenue AS prev_revenue
    FROM (
        SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
        FROM fact_sales f
        LEFT JOIN dim_products p ON p.product_key = f.product_key
        WHERE f.order_date IS NOT NULL AND f.product_key IS NOT NULL
        GROUP BY 1, 2
    ) y
    LEFT JOIN (
        SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
        FROM fact_sales f
        LEFT JOIN dim_products p ON p.product_key = f.product_key
        WHERE f.order_date IS NOT NULL AND f.product_key IS NOT NULL
        GROUP BY 1, 2
    ) prev ON prev.product_name IS NOT DISTINCT FROM y.product_name AND prev.order_year = y.order_year - 1
)
