SELECT
    order_month,
    avg_price,
    avg(avg_price) OVER (ORDER BY year(order_month) * 12 + month(order_month) RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, avg(price) AS avg_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
