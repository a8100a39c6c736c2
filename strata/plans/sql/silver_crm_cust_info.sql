SELECT * FROM s_cust
