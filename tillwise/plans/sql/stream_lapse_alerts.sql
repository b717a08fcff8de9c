SELECT
    household_key,
    day_no AS last_purchase_day,
    day_no + 90 AS alert_day,
    lead(day_no) OVER in_time AS return_day,
    coalesce(sum(sum(sales_value)) OVER in_time, 0)::DOUBLE AS sales_to_date
FROM transaction_data
GROUP BY household_key, day_no
WINDOW in_time AS (PARTITION BY household_key ORDER BY day_no)
QUALIFY coalesce(return_day, (SELECT max(day_no) + 1 FROM transaction_data)) > alert_day
