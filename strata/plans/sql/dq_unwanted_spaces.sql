SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name,
       count(*) FILTER (WHERE cst_key <> trim(cst_key, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS blank_values
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name,
       count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS blank_values
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name,
       count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS blank_values
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
       count(*) FILTER (WHERE cst_marital_status <> trim(cst_marital_status, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS blank_values
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name,
       count(*) FILTER (WHERE cst_gndr <> trim(cst_gndr, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS blank_values
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name,
       count(*) FILTER (WHERE prd_key <> trim(prd_key, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS blank_values
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name,
       count(*) FILTER (WHERE prd_nm <> trim(prd_nm, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS blank_values
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name,
       count(*) FILTER (WHERE prd_line <> trim(prd_line, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS blank_values
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name,
       count(*) FILTER (WHERE sls_ord_num <> trim(sls_ord_num, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS blank_values
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name,
       count(*) FILTER (WHERE sls_prd_key <> trim(sls_prd_key, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS blank_values
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name,
       count(*) FILTER (WHERE cid <> trim(cid, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blank_values
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name,
       count(*) FILTER (WHERE gen <> trim(gen, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(gen, ' ') = '') AS blank_values
FROM erp_cust_az12
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name,
       count(*) FILTER (WHERE id <> trim(id, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(id, ' ') = '') AS blank_values
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name,
       count(*) FILTER (WHERE cat <> trim(cat, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cat, ' ') = '') AS blank_values
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name,
       count(*) FILTER (WHERE subcat <> trim(subcat, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(subcat, ' ') = '') AS blank_values
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name,
       count(*) FILTER (WHERE maintenance <> trim(maintenance, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS blank_values
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name,
       count(*) FILTER (WHERE cid <> trim(cid, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cid, ' ') = '') AS blank_values
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name,
       count(*) FILTER (WHERE cntry <> trim(cntry, ' ')) AS rows_affected,
       count(*) FILTER (WHERE trim(cntry, ' ') = '') AS blank_values
FROM erp_loc_a101
