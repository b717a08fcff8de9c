-- uses: score_segments
WITH totals AS (
    SELECT
        as_of_day,
        household_key,
        as_of_day - max(day_no) AS recency_days,
        count(DISTINCT basket_id) AS frequency_baskets,
        coalesce(sum(sales_value), 0)::DOUBLE AS monetary_sales
    FROM transaction_data
    JOIN (SELECT max(day_no) - unnest([0, 90, 180, 270, 360, 450]) AS as_of_day FROM transaction_data)
        ON day_no <= as_of_day
    GROUP BY as_of_day, household_key
), ranked AS (
    SELECT
        *,
        greatest(count(*) OVER (PARTITION BY as_of_day) - 1, 1) AS steps,
        row_number() OVER (PARTITION BY as_of_day ORDER BY recency_days DESC, household_key) - 1 AS r_rank,
        row_number() OVER (PARTITION BY as_of_day ORDER BY frequency_baskets, household_key) - 1 AS f_rank,
        row_number() OVER (PARTITION BY as_of_day ORDER BY monetary_sales, household_key) - 1 AS m_rank
    FROM totals
)
SELECT as_of_day, household_key, recency_days, frequency_baskets, monetary_sales, rfm_score, segment
FROM ranked
JOIN score_segments
    ON r_score = greatest(1, ceil(5 * r_rank / steps))
    AND f_score = greatest(1, ceil(5 * f_rank / steps))
    AND m_score = greatest(1, ceil(5 * m_rank / steps))
