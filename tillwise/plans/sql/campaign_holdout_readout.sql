-- uses: campaign_buyers, campaign_lift_confidence
WITH members AS (
    SELECT campaign, household_key, any_value(holdout_flag) AS held
    FROM campaign_holdout
    GROUP BY campaign, household_key
    HAVING count(DISTINCT holdout_flag) = 1
)
SELECT
    campaign,
    count(*) FILTER (NOT held) AS offer_households,
    count(*) FILTER (held) AS holdout_households,
    count(*) FILTER (held = exposed) AS crossed_households,
    incremental_per_household AS observational_per_household,
    avg(change) FILTER (NOT held) - avg(change) FILTER (held) AS test_per_household,
    sqrt(
        var_samp(change) FILTER (NOT held) / offer_households + var_samp(change) FILTER (held) / holdout_households
    ) AS std_error,
    test_per_household - 1.96 * std_error AS ci_low,
    test_per_household + 1.96 * std_error AS ci_high,
    ci_low > 0 OR ci_high < 0 AS significant_flag,
    incremental_per_household BETWEEN ci_low AND ci_high AS agrees_flag
FROM campaign_buyers
JOIN members USING (campaign, household_key)
JOIN (SELECT campaign, incremental_per_household FROM campaign_lift_confidence) USING (campaign)
WHERE window_days > 0
GROUP BY campaign, incremental_per_household
