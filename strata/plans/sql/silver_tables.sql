-- Silver tables over the raw extracts (DuckDB), load time 2025-01-01 12:00:00.
s_cust_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
                 cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
),
s_cust AS (
    SELECT
        cst_id,
        cst_key,
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'single' ELSE 'n/a' END AS cst_marital_status,
        CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
        cst_create_date,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM s_cust_ranked
    WHERE rn = 1
),
s_prd AS (
    SELECT
        prd_id,
        replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
        substring(prd_key, 7) AS prd_key,
        prd_nm,
        coalesce(prd_cost, 0) AS prd_cost,
        CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
        CAST(prd_start_dt AS DATE) AS prd_start_dt,
        CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key, ' '))
            ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST
        ) AS DATE) - 1 AS prd_end_dt,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM crm_prd_info
),
s_prd_history AS (
    SELECT
        prd_id,
        replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
        substring(prd_key, 7) AS prd_key,
        prd_nm,
        coalesce(prd_cost, 0) AS prd_cost,
        CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
        CAST(prd_start_dt AS DATE) AS prd_start_dt,
        CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key, ' '))
            ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST
        ) AS DATE) - 1 AS prd_end_dt,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM crm_prd_info
),
s_sales AS (
    SELECT
        sls_ord_num,
        sls_prd_key,
        sls_cust_id,
        CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
        CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
        CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
        sls_quantity,
        CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM crm_sales_details
),
s_az12 AS (
    SELECT
        CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
        CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
        CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
             WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM erp_cust_az12
),
s_loc AS (
    SELECT
        replace(cid, '-', '') AS cid,
        CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
             WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
             WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
             ELSE cntry END AS cntry,
        TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM erp_loc_a101
),
s_cat AS (
    SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 12:00:00' AS dwh_create_date
    FROM erp_px_cat_g1v2
)
