WITH orphan AS (
    SELECT cat_id, upper(rtrim(prd_key, ' ')) AS pn
    FROM s_prd p
    WHERE NOT EXISTS (SELECT 1 FROM s_cat c WHERE upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
)
SELECT
    o.cat_id,
    count(DISTINCT o.pn) AS products,
    count(*) AS versions,
    (SELECT count(*) FROM crm_sales_details s
     WHERE upper(rtrim(s.sls_prd_key, ' ')) IN (SELECT pn FROM orphan o2 WHERE o2.cat_id IS NOT DISTINCT FROM o.cat_id)) AS sales_lines
FROM orphan o
GROUP BY o.cat_id
