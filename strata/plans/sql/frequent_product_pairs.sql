WITH basket AS (
    SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS item
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
o AS (SELECT count(DISTINCT sls_ord_num) AS n FROM crm_sales_details WHERE sls_ord_num IS NOT NULL),
single AS (SELECT item, count(*) AS c FROM basket GROUP BY item),
pair AS (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders
    FROM basket a JOIN basket b ON a.sls_ord_num = b.sls_ord_num AND a.item < b.item
    GROUP BY 1, 2
)
SELECT
    p.product_a, p.product_b, p.orders,
    p.orders / o.n AS support,
    p.orders / sa.c AS confidence_ab,
    p.orders / sb.c AS confidence_ba,
    (p.orders / o.n) / ((sa.c / o.n) * (sb.c / o.n)) AS lift
FROM pair p, o
JOIN single sa ON sa.item = p.product_a
JOIN single sb ON sb.item = p.product_b
WHERE p.orders * 1000 >= o.n
