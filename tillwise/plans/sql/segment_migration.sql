-- uses: rfm_snapshots
WITH moves AS (
    SELECT
        later.as_of_day,
        coalesce(earlier.segment, 'Not Yet Buying') AS from_segment,
        later.segment AS to_segment,
        (
            SELECT sum(sales_value) FROM transaction_data t
            WHERE t.household_key = later.household_key
                AND day_no BETWEEN later.as_of_day - 89 AND later.as_of_day
        ) AS sales
    FROM rfm_snapshots later
    LEFT JOIN rfm_snapshots earlier
        ON earlier.household_key = later.household_key AND earlier.as_of_day = later.as_of_day - 90
    WHERE later.as_of_day > (SELECT max(day_no) - 450 FROM transaction_data)
)
SELECT
    as_of_day,
    from_segment,
    to_segment,
    count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY as_of_day, from_segment) AS share_of_from,
    coalesce(sum(sales), 0)::DOUBLE AS period_sales
FROM moves
GROUP BY as_of_day, from_segment, to_segment
