SELECT * FROM s_az12
