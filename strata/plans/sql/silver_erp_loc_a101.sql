SELECT * FROM s_loc
