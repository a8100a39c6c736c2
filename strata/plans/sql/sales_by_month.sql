SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    CAST(sum(sales_amount) AS BIGINT) AS revenue,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT order_number) AS orders,
    CAST(sum(quantity) AS BIGINT) AS units,
    count(*) AS lines
FROM fact_sales
GROUP BY 1
