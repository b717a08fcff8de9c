-- uses: rfm_metrics, household_segments
SELECT
    m.*, s.r_score, s.f_score, s.m_score, s.rfm_score, s.segment,
    classification_1, classification_2, classification_3, classification_4, classification_5,
    homeowner_desc, kid_category_desc
FROM rfm_metrics m
JOIN household_segments s USING (household_key)
LEFT JOIN hh_demographic USING (household_key)
