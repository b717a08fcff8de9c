-- uses: campaign_buyers
SELECT
    campaign,
    sum(if(exposed, during_sales, 0))::DOUBLE AS treatment_revenue,
    sum(if(exposed, 0, during_sales))::DOUBLE AS control_revenue,
    treatment_revenue / exposed_households AS t,
    control_revenue / greatest(control_households, 1) AS c,
    sum(if(exposed, pre_sales, 0))::DOUBLE / exposed_households * pre_scale AS t0,
    sum(if(exposed, 0, pre_sales))::DOUBLE / greatest(control_households, 1) * pre_scale AS c0,
    count(*) FILTER (bought AND exposed) / exposed_households AS treatment_buyer_rate,
    count(*) FILTER (bought AND NOT exposed) / greatest(control_households, 1) AS control_buyer_rate,
    if(c > 0, 100 * (t - c) / c, 0) AS lift_pct,
    t - t0 - (c - c0) AS incremental_per_household,
    incremental_per_household * exposed_households AS incremental_revenue,
    sum(if(exposed, during_discount, 0))::DOUBLE AS discount_investment,
    count(*) FILTER (redeemed AND exposed) AS redeemers
FROM campaign_buyers
GROUP BY campaign, exposed_households, control_households, pre_scale
