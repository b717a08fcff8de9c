SELECT
    r::INT AS r_score,
    f::INT AS f_score,
    m::INT AS m_score,
    concat(r, f, m) AS rfm_score,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
        WHEN r >= 4 AND f BETWEEN 2 AND 3 THEN 'Potential Loyalists'
        WHEN r = 5 AND f <= 2 THEN 'New or Recent'
        WHEN m = 5 AND f <= 3 THEN 'Big Spenders'
        WHEN r <= 2 AND greatest(f, m) >= 4 THEN 'At Risk High Value'
        WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
        ELSE 'Needs Attention'
    END AS segment
FROM (SELECT code // 25 + 1 AS r, code // 5 % 5 + 1 AS f, code % 5 + 1 AS m FROM range(125) t(code))
