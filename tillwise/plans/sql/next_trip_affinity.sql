-- uses: item_lines, top_items
WITH steps AS (
    SELECT household_key, day_no, lead(day_no) OVER (PARTITION BY household_key ORDER BY day_no) AS next_day
    FROM (SELECT DISTINCT household_key, day_no FROM transaction_data)
    QUALIFY next_day IS NOT NULL
), trip_items AS (
    SELECT DISTINCT household_key, day_no, item FROM item_lines SEMI JOIN top_items USING (item)
), firsts AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS step_total
    FROM steps
    JOIN trip_items USING (household_key, day_no)
), nexts AS (
    SELECT s.*, item, count(*) OVER (PARTITION BY item) AS step_total
    FROM steps s
    JOIN trip_items t ON t.household_key = s.household_key AND t.day_no = s.next_day
)
SELECT
    f.item AS first_item,
    n.item AS next_item,
    count(*) AS step_count,
    avg(f.next_day - f.day_no) AS avg_gap_days,
    count(*) / f.step_total AS confidence,
    count(*) * (SELECT count(*) FROM steps) / (f.step_total * n.step_total) AS lift
FROM firsts f
JOIN nexts n USING (household_key, day_no)
GROUP BY f.item, n.item, f.step_total, n.step_total
HAVING count(*) >= 75
