SELECT DISTINCT campaign, household_key
FROM campaign_table
WHERE household_key IN (SELECT household_key FROM transaction_data)
