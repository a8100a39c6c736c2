SELECT
    cst_id,
    count(*) AS records,
    count(cst_create_date) AS dated_records,
    count(DISTINCT cst_create_date) AS distinct_dates,
    count(*) - (
        SELECT count(*) FROM (
            SELECT DISTINCT * FROM crm_cust_info d WHERE d.cst_id IS NOT DISTINCT FROM c.cst_id
        )
    ) AS exact_repeats
FROM crm_cust_info c
GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
