SELECT
    CAST(row_number() OVER (ORDER BY t.revenue DESC NULLS LAST, t.customer_key) AS INTEGER) AS rank,
    t.customer_key, c.customer_number, c.firstname, c.lastname, t.revenue, t.orders
FROM (
    SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(DISTINCT order_number) AS orders
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY 1
) t
LEFT JOIN dim_customer c ON c.customer_key = t.customer_key
ORDER BY t.revenue DESC NULLS LAST, t.customer_key
LIMIT 10
