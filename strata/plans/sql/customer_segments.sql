SELECT segment, count(*) AS customers, CAST(sum(spend) AS BIGINT) AS revenue
FROM (
    SELECT
        customer_key,
        sum(sales_amount) AS spend,
        CASE
            WHEN (year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) >= 12
                 AND sum(sales_amount) > 5000 THEN 'VIP'
            WHEN (year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) >= 12 THEN 'Regular'
            ELSE 'New'
        END AS segment
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1
)
GROUP BY 1
