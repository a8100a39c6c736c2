SELECT
    order_month,
    count(*) FILTER (WHERE order_month = first_month) AS new_customers,
    count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
    CAST(coalesce(sum(revenue) FILTER (WHERE order_month = first_month), 0) AS BIGINT) AS new_revenue,
    CAST(coalesce(sum(revenue) FILTER (WHERE order_month > first_month), 0) AS BIGINT) AS returning_revenue
FROM (
    SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS first_month
    FROM (
        SELECT customer_key, date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount) AS revenue
        FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1, 2
    )
)
GROUP BY 1
