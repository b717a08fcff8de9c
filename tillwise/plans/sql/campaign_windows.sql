-- uses: campaign_entries
WITH clipped AS (
    SELECT * REPLACE (least(end_day, (SELECT max(day_no) FROM transaction_data)) AS end_day)
    FROM campaign_entries
    WHERE start_day <= (SELECT max(day_no) FROM transaction_data)
), compared AS (
    SELECT *, greatest((SELECT min(day_no) FROM transaction_data), 2 * start_day - end_day - 1) AS pre_start
    FROM clipped
)
SELECT
    campaign,
    description AS promotion_type,
    start_day,
    end_day,
    end_day - start_day + 1 AS window_days,
    CASE WHEN pre_start < start_day THEN pre_start END AS pre_start_day,
    CASE WHEN pre_start < start_day THEN start_day - 1 END AS pre_end_day,
    CASE WHEN pre_start < start_day THEN window_days / (start_day - pre_start) ELSE 0 END AS pre_scale
FROM compared
