SELECT prd_id, prd_key, 'cost_missing' AS issue FROM crm_prd_info WHERE prd_cost IS NULL
UNION ALL
SELECT prd_id, prd_key, 'cost_negative' FROM crm_prd_info WHERE prd_cost < 0
UNION ALL
SELECT prd_id, prd_key, 'line_unknown' FROM crm_prd_info
WHERE prd_line IS NULL OR upper(trim(prd_line, ' ')) NOT IN ('M', 'R', 'S', 'T')
UNION ALL
SELECT prd_id, prd_key, 'start_shared' FROM crm_prd_info a
WHERE (SELECT count(*) FROM crm_prd_info b
       WHERE upper(rtrim(b.prd_key, ' ')) = upper(rtrim(a.prd_key, ' ')) AND b.prd_start_dt = a.prd_start_dt) > 1
UNION ALL
SELECT prd_id, prd_key, 'start_missing' FROM crm_prd_info WHERE prd_start_dt IS NULL
