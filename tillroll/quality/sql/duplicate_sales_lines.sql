SELECT order_number, line_item, count(*) - 1 AS surplus_rows, count(DISTINCT whole_row) AS versions
FROM sales whole_row
GROUP BY order_number, line_item
HAVING count(*) > 1
