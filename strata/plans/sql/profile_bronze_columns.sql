SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) - count(cst_id) AS nulls,
       count(DISTINCT cst_id) AS distinct_values, CAST(min(cst_id) AS VARCHAR) AS min_value, CAST(max(cst_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) - count(cst_key) AS nulls,
       count(DISTINCT cst_key) AS distinct_values, CAST(min(cst_key) AS VARCHAR) AS min_value, CAST(max(cst_key) AS VARCHAR) AS max_value, CAST(max(length(cst_key)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) - count(cst_firstname) AS nulls,
       count(DISTINCT cst_firstname) AS distinct_values, CAST(min(cst_firstname) AS VARCHAR) AS min_value, CAST(max(cst_firstname) AS VARCHAR) AS max_value, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) - count(cst_lastname) AS nulls,
       count(DISTINCT cst_lastname) AS distinct_values, CAST(min(cst_lastname) AS VARCHAR) AS min_value, CAST(max(cst_lastname) AS VARCHAR) AS max_value, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows, count(*) - count(cst_marital_status) AS nulls,
       count(DISTINCT cst_marital_status) AS distinct_values, CAST(min(cst_marital_status) AS VARCHAR) AS min_value, CAST(max(cst_marital_status) AS VARCHAR) AS max_value, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) - count(cst_gndr) AS nulls,
       count(DISTINCT cst_gndr) AS distinct_values, CAST(min(cst_gndr) AS VARCHAR) AS min_value, CAST(max(cst_gndr) AS VARCHAR) AS max_value, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) - count(cst_create_date) AS nulls,
       count(DISTINCT cst_create_date) AS distinct_values, strftime(min(cst_create_date), '%Y-%m-%d') AS min_value, strftime(max(cst_create_date), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) - count(prd_id) AS nulls,
       count(DISTINCT prd_id) AS distinct_values, CAST(min(prd_id) AS VARCHAR) AS min_value, CAST(max(prd_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) - count(prd_key) AS nulls,
       count(DISTINCT prd_key) AS distinct_values, CAST(min(prd_key) AS VARCHAR) AS min_value, CAST(max(prd_key) AS VARCHAR) AS max_value, CAST(max(length(prd_key)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(*) - count(prd_nm) AS nulls,
       count(DISTINCT prd_nm) AS distinct_values, CAST(min(prd_nm) AS VARCHAR) AS min_value, CAST(max(prd_nm) AS VARCHAR) AS max_value, CAST(max(length(prd_nm)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) - count(prd_cost) AS nulls,
       count(DISTINCT prd_cost) AS distinct_values, CAST(min(prd_cost) AS VARCHAR) AS min_value, CAST(max(prd_cost) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) - count(prd_line) AS nulls,
       count(DISTINCT prd_line) AS distinct_values, CAST(min(prd_line) AS VARCHAR) AS min_value, CAST(max(prd_line) AS VARCHAR) AS max_value, CAST(max(length(prd_line)) AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) - count(prd_start_dt) AS nulls,
       count(DISTINCT prd_start_dt) AS distinct_values, strftime(min(prd_start_dt), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(prd_start_dt), '%Y-%m-%d %H:%M:%S') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) - count(prd_end_dt) AS nulls,
       count(DISTINCT prd_end_dt) AS distinct_values, strftime(min(prd_end_dt), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(prd_end_dt), '%Y-%m-%d %H:%M:%S') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) - count(sls_ord_num) AS nulls,
       count(DISTINCT sls_ord_num) AS distinct_values, CAST(min(sls_ord_num) AS VARCHAR) AS min_value, CAST(max(sls_ord_num) AS VARCHAR) AS max_value, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) - count(sls_prd_key) AS nulls,
       count(DISTINCT sls_prd_key) AS distinct_values, CAST(min(sls_prd_key) AS VARCHAR) AS min_value, CAST(max(sls_prd_key) AS VARCHAR) AS max_value, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) - count(sls_cust_id) AS nulls,
       count(DISTINCT sls_cust_id) AS distinct_values, CAST(min(sls_cust_id) AS VARCHAR) AS min_value, CAST(max(sls_cust_id) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) - count(sls_order_dt) AS nulls,
       count(DISTINCT sls_order_dt) AS distinct_values, CAST(min(sls_order_dt) AS VARCHAR) AS min_value, CAST(max(sls_order_dt) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) - count(sls_ship_dt) AS nulls,
       count(DISTINCT sls_ship_dt) AS distinct_values, CAST(min(sls_ship_dt) AS VARCHAR) AS min_value, CAST(max(sls_ship_dt) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) - count(sls_due_dt) AS nulls,
       count(DISTINCT sls_due_dt) AS distinct_values, CAST(min(sls_due_dt) AS VARCHAR) AS min_value, CAST(max(sls_due_dt) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) - count(sls_sales) AS nulls,
       count(DISTINCT sls_sales) AS distinct_values, CAST(min(sls_sales) AS VARCHAR) AS min_value, CAST(max(sls_sales) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) - count(sls_quantity) AS nulls,
       count(DISTINCT sls_quantity) AS distinct_values, CAST(min(sls_quantity) AS VARCHAR) AS min_value, CAST(max(sls_quantity) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) - count(sls_price) AS nulls,
       count(DISTINCT sls_price) AS distinct_values, CAST(min(sls_price) AS VARCHAR) AS min_value, CAST(max(sls_price) AS VARCHAR) AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls,
       count(DISTINCT cid) AS distinct_values, CAST(min(cid) AS VARCHAR) AS min_value, CAST(max(cid) AS VARCHAR) AS max_value, CAST(max(length(cid)) AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(*) - count(bdate) AS nulls,
       count(DISTINCT bdate) AS distinct_values, strftime(min(bdate), '%Y-%m-%d') AS min_value, strftime(max(bdate), '%Y-%m-%d') AS max_value, CAST(NULL AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(*) - count(gen) AS nulls,
       count(DISTINCT gen) AS distinct_values, CAST(min(gen) AS VARCHAR) AS min_value, CAST(max(gen) AS VARCHAR) AS max_value, CAST(max(length(gen)) AS INTEGER) AS max_length
FROM erp_cust_az12
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls,
       count(DISTINCT id) AS distinct_values, CAST(min(id) AS VARCHAR) AS min_value, CAST(max(id) AS VARCHAR) AS max_value, CAST(max(length(id)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(*) - count(cat) AS nulls,
       count(DISTINCT cat) AS distinct_values, CAST(min(cat) AS VARCHAR) AS min_value, CAST(max(cat) AS VARCHAR) AS max_value, CAST(max(length(cat)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(*) - count(subcat) AS nulls,
       count(DISTINCT subcat) AS distinct_values, CAST(min(subcat) AS VARCHAR) AS min_value, CAST(max(subcat) AS VARCHAR) AS max_value, CAST(max(length(subcat)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows, count(*) - count(maintenance) AS nulls,
       count(DISTINCT maintenance) AS distinct_values, CAST(min(maintenance) AS VARCHAR) AS min_value, CAST(max(maintenance) AS VARCHAR) AS max_value, CAST(max(length(maintenance)) AS INTEGER) AS max_length
FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls,
       count(DISTINCT cid) AS distinct_values, CAST(min(cid) AS VARCHAR) AS min_value, CAST(max(cid) AS VARCHAR) AS max_value, CAST(max(length(cid)) AS INTEGER) AS max_length
FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(*) - count(cntry) AS nulls,
       count(DISTINCT cntry) AS distinct_values, CAST(min(cntry) AS VARCHAR) AS min_value, CAST(max(cntry) AS VARCHAR) AS max_value, CAST(max(length(cntry)) AS INTEGER) AS max_length
FROM erp_loc_a101
