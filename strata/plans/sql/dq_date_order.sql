SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
        CASE
            WHEN sls_order_dt > sls_ship_dt AND sls_order_dt > sls_due_dt THEN 'after_both'
            WHEN sls_order_dt > sls_ship_dt THEN 'after_ship'
            WHEN sls_order_dt > sls_due_dt THEN 'after_due'
        END AS issue
    FROM s_sales
)
WHERE issue IS NOT NULL
