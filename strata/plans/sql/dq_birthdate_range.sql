SELECT cid, bdate, CASE WHEN bdate > DATE '2025-01-01' THEN 'future' ELSE 'too_old' END AS issue
FROM erp_cust_az12
WHERE bdate > DATE '2025-01-01' OR bdate < DATE '1925-01-01'
