-- uses: rfm_metrics, score_segments
WITH ranked AS (
    SELECT
        *,
        greatest(count(*) OVER () - 1, 1) AS steps,
        row_number() OVER (ORDER BY recency_days DESC, household_key) - 1 AS r_rank,
        row_number() OVER (ORDER BY frequency_baskets, household_key) - 1 AS f_rank,
        row_number() OVER (ORDER BY monetary_sales, household_key) - 1 AS m_rank
    FROM rfm_metrics
)
SELECT household_key, recency_days, frequency_baskets, monetary_sales, s.*
FROM ranked
JOIN score_segments s
    ON s.r_score = greatest(1, ceil(5 * r_rank / steps))
    AND s.f_score = greatest(1, ceil(5 * f_rank / steps))
    AND s.m_score = greatest(1, ceil(5 * m_rank / steps))
