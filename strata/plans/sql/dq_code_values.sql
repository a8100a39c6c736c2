SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS rows,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'single' ELSE 'n/a' END AS standard_value
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*),
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line, count(*),
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
           WHEN 'T' THEN 'Touring' ELSE 'n/a' END
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, count(*),
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'n/a' END
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry, count(*),
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany' WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a' ELSE cntry END
FROM erp_loc_a101 GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, count(*), maintenance
FROM erp_px_cat_g1v2 GROUP BY maintenance
