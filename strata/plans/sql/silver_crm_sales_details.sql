SELECT * FROM s_sales
