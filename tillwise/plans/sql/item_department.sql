-- uses: item_lines
SELECT item, department, sum(count(*)) OVER (PARTITION BY item)::BIGINT AS line_count
FROM item_lines
GROUP BY item, department
QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, department) = 1
