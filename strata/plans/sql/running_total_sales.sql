SELECT
    order_month,
    revenue,
    CAST(sum(revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS year_to_date,
    CAST(sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(sum(sales_amount) AS BIGINT) AS revenue
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
