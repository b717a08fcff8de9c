-- uses: flagged_lines, exposed_buyers
SELECT p.campaign, e.household_key IS NOT NULL AS exposed, l.*
FROM flagged_lines l
JOIN (SELECT DISTINCT campaign, product_id FROM coupon) p USING (product_id)
LEFT JOIN exposed_buyers e ON e.campaign = p.campaign AND e.household_key = l.household_key
