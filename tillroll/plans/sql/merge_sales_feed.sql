SELECT * FROM merged_sales
