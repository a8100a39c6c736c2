SELECT
    customer_key, recency_days, frequency, monetary, r_score, f_score, m_score,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (
    SELECT
        *,
        CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_key) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_key) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_key) AS INTEGER) AS m_score
    FROM (
        SELECT
            customer_key,
            CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
            count(DISTINCT order_number) AS frequency,
            CAST(sum(sales_amount) AS BIGINT) AS monetary
        FROM fact_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1
    )
)
