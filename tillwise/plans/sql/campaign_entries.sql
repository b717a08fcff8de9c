SELECT campaign, description, start_day, end_day
FROM campaign_desc
QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY start_day, end_day, description) = 1
