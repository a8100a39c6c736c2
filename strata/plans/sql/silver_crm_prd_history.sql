SELECT * FROM s_prd_history
