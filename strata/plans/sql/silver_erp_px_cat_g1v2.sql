SELECT * FROM s_cat
