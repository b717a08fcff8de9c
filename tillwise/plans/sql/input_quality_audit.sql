WITH purchases AS (
    SELECT
        'transaction_data' AS table_name,
        count(*) AS rows_checked,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_day) FROM transaction_data))
            AS repeated_row,
        count(*) FILTER (sales_value + retail_disc + coupon_disc + coupon_match_disc IS NULL) AS null_amount,
        count(*) FILTER (greatest(retail_disc, coupon_disc, coupon_match_disc) > 0) AS positive_discount,
        count(*) FILTER (sales_value < 0) AS negative_sales,
        count(*) FILTER (basket_id IN (
            SELECT basket_id FROM transaction_data GROUP BY 1 HAVING count(DISTINCT (household_key, day_no)) > 1
        )) AS split_basket,
        count(*) FILTER (load_day > day_no + 1) AS late_row,
        count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM product)) AS unknown_product
    FROM transaction_data
), products AS (
    SELECT
        'product' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT p) AS repeated_row,
        count(*) FILTER (regexp_full_match(coalesce(commodity_desc, ''), ' *')) AS blank_commodity
    FROM product p
), demographics AS (
    SELECT
        'hh_demographic' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT h) AS repeated_row,
        count(*) FILTER (household_key NOT IN (SELECT household_key FROM transaction_data)) AS never_bought
    FROM hh_demographic h
), entries AS (
    SELECT
        'campaign_desc' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT d) AS repeated_row,
        count(*) FILTER (end_day < start_day) AS reversed_days,
        count(*) FILTER (campaign IN (
            SELECT campaign FROM campaign_desc e GROUP BY 1 HAVING count(DISTINCT e) > 1
        )) AS conflicting_entry
    FROM campaign_desc d
), mailings AS (
    SELECT
        'campaign_table' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT m) AS repeated_row,
        count(*) FILTER (household_key NOT IN (SELECT household_key FROM transaction_data)) AS never_bought,
        count(*) - count(*) FILTER (campaign IN (SELECT campaign FROM campaign_desc)) AS unknown_campaign
    FROM campaign_table m
), coupons AS (
    SELECT
        'coupon' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT c) AS repeated_row,
        count(*) - count(*) FILTER (product_id IN (SELECT product_id FROM product)) AS unknown_product,
        count(*) - count(*) FILTER (campaign IN (SELECT campaign FROM campaign_desc)) AS unknown_campaign
    FROM coupon c
), redemptions AS (
    SELECT
        'coupon_redempt' AS table_name,
        count(*) AS rows_checked,
        count(*) - count(DISTINCT (household_key, day_no, coupon_upc, campaign)) AS repeated_row,
        count(*) FILTER (household_key NOT IN (SELECT household_key FROM transaction_data)) AS never_bought,
        count(*) - count(*) FILTER (campaign IN (SELECT campaign FROM campaign_desc)) AS unknown_campaign
    FROM coupon_redempt
)
SELECT table_name, check_name, rows_checked, rows_failed
FROM (
    FROM purchases
    UNION ALL BY NAME FROM products
    UNION ALL BY NAME FROM demographics
    UNION ALL BY NAME FROM entries
    UNION ALL BY NAME FROM mailings
    UNION ALL BY NAME FROM coupons
    UNION ALL BY NAME FROM redemptions
)
UNPIVOT (rows_failed FOR check_name IN (COLUMNS(* EXCLUDE (table_name, rows_checked))))
