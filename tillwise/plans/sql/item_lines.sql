-- uses: flagged_lines
SELECT l.*, coalesce(commodity_desc, 'UNKNOWN') AS item, coalesce(p.department, 'UNKNOWN') AS department
FROM flagged_lines l
LEFT JOIN product p USING (product_id)
