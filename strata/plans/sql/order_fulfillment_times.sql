SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS lines,
    avg(shipping_date - order_date) AS avg_days,
    CAST(max(shipping_date - order_date) AS INTEGER) AS max_days,
    CAST(min(shipping_date - order_date) AS INTEGER) AS min_days,
    avg(CASE WHEN shipping_date - order_date BETWEEN 0 AND 7 THEN 1 ELSE 0 END) AS within_7_days
FROM fact_sales
WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1
