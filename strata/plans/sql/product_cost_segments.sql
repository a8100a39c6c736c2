SELECT
    CASE WHEN cost IS NULL THEN 'unknown' WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
         WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
    count(*) AS products
FROM dim_products
GROUP BY 1
