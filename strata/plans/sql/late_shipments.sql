SELECT
    order_month,
    lines,
    late_lines,
    late_lines / lines AS late_share,
    late_revenue
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS lines,
        count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
        CAST(coalesce(sum(sales_amount) FILTER (WHERE shipping_date > due_date), 0) AS BIGINT) AS late_revenue
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
