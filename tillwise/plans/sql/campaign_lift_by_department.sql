-- uses: window_lines, campaign_scope
WITH cells AS (
    SELECT
        campaign,
        coalesce(p.department, 'UNKNOWN') AS department,
        sum(if(exposed AND period = 'during', coalesce(sales_value, 0), 0))::DOUBLE AS treatment_revenue,
        sum(if(NOT exposed AND period = 'during', coalesce(sales_value, 0), 0))::DOUBLE AS control_revenue,
        sum(if(exposed AND period = 'pre', coalesce(sales_value, 0), 0))::DOUBLE AS treatment_pre,
        sum(if(NOT exposed AND period = 'pre', coalesce(sales_value, 0), 0))::DOUBLE AS control_pre,
        sum(if(exposed AND period = 'during', net_discount, 0))::DOUBLE AS discount_investment
    FROM window_lines
    LEFT JOIN product p USING (product_id)
    GROUP BY 1, 2
), per_household AS (
    SELECT
        *,
        treatment_revenue / exposed_households AS t,
        control_revenue / greatest(control_households, 1) AS c,
        treatment_pre / exposed_households * pre_scale AS t0,
        control_pre / greatest(control_households, 1) * pre_scale AS c0
    FROM cells
    JOIN campaign_scope USING (campaign)
)
SELECT
    campaign,
    department,
    treatment_revenue,
    control_revenue,
    if(c > 0, 100 * (t - c) / c, 0) AS lift_pct,
    (t - t0 - (c - c0)) * exposed_households AS incremental_revenue,
    discount_investment,
    coalesce(incremental_revenue / nullif(discount_investment, 0), 0) AS observed_roi
FROM per_household
