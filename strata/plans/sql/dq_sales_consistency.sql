SELECT *,
    CASE WHEN repaired_sales IS NOT NULL AND sls_quantity IS NOT NULL AND repaired_price IS NOT NULL
         THEN repaired_sales <> sls_quantity * repaired_price END AS still_inconsistent
FROM (
    SELECT
        sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS repaired_sales,
        CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS repaired_price
    FROM crm_sales_details
    WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
       OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
       OR sls_sales <> sls_quantity * sls_price
)
