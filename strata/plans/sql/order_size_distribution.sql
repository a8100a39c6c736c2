SELECT
    n AS lines_per_order,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER () AS share,
    avg(rev) AS avg_order_revenue,
    avg(units) AS avg_units
FROM (
    SELECT order_number, count(*) AS n, sum(sales_amount) AS rev, sum(quantity) AS units
    FROM fact_sales
    WHERE order_number IS NOT NULL
    GROUP BY 1
)
GROUP BY 1
