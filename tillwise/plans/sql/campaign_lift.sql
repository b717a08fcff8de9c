-- uses: campaign_measures
SELECT campaign, lift_pct, incremental_per_household, incremental_revenue FROM campaign_measures
