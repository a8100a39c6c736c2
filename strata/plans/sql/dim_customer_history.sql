SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS firstname,
    trim(cst_lastname, ' ') AS lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'single' ELSE 'n/a' END AS marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS gender,
    cst_create_date AS valid_from,
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to,
    lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
    ) AS rn
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
)
WHERE rn = 1
