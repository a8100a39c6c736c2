WITH cm AS (
    SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS order_month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT customer_key, min(order_month) AS cohort_month FROM cm GROUP BY 1
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT
    c.cohort_month,
    CAST((year(cm.order_month) * 12 + month(cm.order_month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
    count(DISTINCT cm.customer_key) AS active_customers,
    s.cohort_size,
    count(DISTINCT cm.customer_key) / s.cohort_size AS retention
FROM cm
JOIN cohorts c ON c.customer_key = cm.customer_key
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
