SELECT
    gender,
    status,
    age_band,
    count(DISTINCT customer_key) AS customers,
    CAST(sum(sales_amount) AS BIGINT) AS revenue,
    CAST(sum(sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0) AS revenue_per_customer
FROM (
    SELECT
        f.customer_key,
        f.sales_amount,
        c.gender,
        c.status,
        CASE
            WHEN age IS NULL THEN 'unknown'
            WHEN age < 25 THEN 'under 25'
            WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64'
            ELSE '65+'
        END AS age_band
    FROM fact_sales f
    LEFT JOIN (
        SELECT *, 2025 - year(birthdate) - CASE WHEN month(birthdate) > 1 OR day(birthdate) > 1 THEN 1 ELSE 0 END AS age
        FROM dim_customer
    ) c ON c.customer_key = f.customer_key
)
GROUP BY 1, 2, 3
