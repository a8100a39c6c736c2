SELECT column_name, issue, count(*) AS rows, CAST(min(value) AS INTEGER) AS example
FROM (
    SELECT column_name, value,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN value = 0 THEN 'zero'
            WHEN length(CAST(value AS VARCHAR)) <> 8 THEN 'not_8_digits'
            WHEN try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date'
            WHEN CAST(try_strptime(CAST(value AS VARCHAR), '%Y%m%d') AS DATE) < DATE '1900-01-01'
              OR CAST(try_strptime(CAST(value AS VARCHAR), '%Y%m%d') AS DATE) > DATE '2050-12-31' THEN 'out_of_range'
        END AS issue
    FROM (
        SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
        UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
        UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
    )
)
WHERE issue IS NOT NULL
GROUP BY 1, 2
