SELECT 'demographics_without_customer' AS check_name, cid AS customer_number, count(*) AS rows
FROM s_az12 a
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_cust c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'location_without_customer', cid, count(*)
FROM s_loc l
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_cust c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cid
UNION ALL
SELECT 'customer_without_demographics', cst_key, count(*)
FROM s_cust c
WHERE cst_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_az12 a WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' ')))
GROUP BY cst_key
UNION ALL
SELECT 'customer_without_location', cst_key, count(*)
FROM s_cust c
WHERE cst_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_loc l WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY cst_key
