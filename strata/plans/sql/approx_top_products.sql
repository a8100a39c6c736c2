SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS estimated_lines
FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
