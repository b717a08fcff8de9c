-- uses: campaign_buyers
SELECT
    campaign,
    exposed_households,
    control_households,
    avg(change) FILTER (exposed) - coalesce(avg(change) FILTER (NOT exposed), 0) AS incremental_per_household,
    sqrt(
        var_samp(change) FILTER (exposed) / exposed_households
        + var_samp(change) FILTER (NOT exposed) / nullif(control_households, 0)
    ) AS std_error,
    incremental_per_household - 1.96 * std_error AS ci_low,
    incremental_per_household + 1.96 * std_error AS ci_high,
    ci_low > 0 OR ci_high < 0 AS significant_flag
FROM campaign_buyers
GROUP BY campaign, exposed_households, control_households
