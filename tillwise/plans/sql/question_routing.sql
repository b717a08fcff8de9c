WITH topics (topic_no, topic, keywords) AS (
    VALUES
        (1, 'Customer Segmentation', ['segment', 'rfm', 'customer', 'household', '人口', '分群', '客户']),
        (2, 'Coupon Dependency', [
            'dependency', 'retention', 'post coupon', 'deal only', 'subsidy',
            '用券后', '依赖', '补贴', '放弃', '少发'
        ]),
        (3, 'Promotion ROI', ['promotion', 'campaign', 'coupon', 'roi', 'lift', '促销', '优惠券']),
        (4, 'Basket Analysis', ['basket', 'cross', 'sell', 'affinity', 'association', '共购', '篮子']),
        (5, 'Campaign Targeting', ['target', 'recommend', 'sensitive', 'incremental', '定向', '推荐', '敏感'])
)
SELECT question_id, coalesce(k.topic, 'Evidence Packet Summary') AS topic, keyword
FROM questions
LEFT JOIN (SELECT *, unnest(keywords) AS keyword FROM topics) k
    -- Unicode lower-cases a dotted capital I to two code points, where DuckDB gives a plain i.
    ON contains(lower(replace(question, chr(304), 'i' || chr(775))), keyword)
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY topic_no, list_position(keywords, keyword)) = 1
