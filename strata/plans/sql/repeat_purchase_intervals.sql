SELECT customer_key, count(*) AS order_days, avg(gap) AS avg_gap_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (
    SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL)
)
GROUP BY 1
HAVING count(*) >= 2
