SELECT * FROM s_prd
