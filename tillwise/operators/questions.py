"""Route logged questions to a report topic, and answer them from the evidence packet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.formatting import to_json_with_nulls
from tillwise.functions.rules import first_match
from tillwise.operators import insights
from tillwise.sources import packet

# English and Chinese keywords by topic. A question is routed to the first topic with a keyword anywhere in its text.
TOPIC_KEYWORDS = {
    insights.SEGMENTS.name: (
        "segment",
        "rfm",
        "customer",
        "household",
        "人口",
        "分群",
        "客户",
    ),
    insights.COUPONS.name: (
        "dependency",
        "retention",
        "post coupon",
        "deal only",
        "subsidy",
        "用券后",
        "依赖",
        "补贴",
        "放弃",
        "少发",
    ),
    insights.CAMPAIGNS.name: (
        "promotion",
        "campaign",
        "coupon",
        "roi",
        "lift",
        "促销",
        "优惠券",
    ),
    insights.BASKETS.name: (
        "basket",
        "cross",
        "sell",
        "affinity",
        "association",
        "共购",
        "篮子",
    ),
    insights.TARGETS.name: (
        "target",
        "recommend",
        "sensitive",
        "incremental",
        "定向",
        "推荐",
        "敏感",
    ),
}
SUMMARY_TOPIC = "Evidence Packet Summary"


def route_questions(questions: DataFrame) -> DataFrame:
    """Return each distinct question's ``topic`` and matched ``keyword``. Keywords are matched as substrings."""
    keywords = [word for words in TOPIC_KEYWORDS.values() for word in words]
    keyword = first_match([(f"contains(text, '{word}')", word) for word in keywords])
    topic = first_match(
        [(f"keyword IN {words}", topic) for topic, words in TOPIC_KEYWORDS.items()],
        SUMMARY_TOPIC,
    )
    # Deduplicate after keyword matching to avoid shuffling the question text.
    return (
        questions.select("question_id", F.lower("question").alias("text"))
        .select("question_id", keyword.alias("keyword"))
        .distinct()
        .select("question_id", topic.alias("topic"), "keyword")
    )


def answer_questions(questions: DataFrame, packet_df: DataFrame) -> DataFrame:
    """Return each distinct question with its topic's answer and the supporting packet records."""
    routed = route_questions(questions).select(
        "question_id", F.col("topic").alias("title")
    )
    answers = build_topic_answers(packet_df)
    return routed.join(F.broadcast(answers), "title").select(
        "question_id", *answers.columns
    )


def build_topic_answers(packet_df: DataFrame) -> DataFrame:
    """Build six answer rows: one per report topic, plus the summary."""
    answers = [
        _build_answer_struct(
            topic.name,
            topic.subject,
            topic.figure,
            topic.headline,
            topic.leaders.records,
        )
        for topic in insights.TOPICS
    ]
    scope = F.col("metadata.analysis_scope")
    overview = F.struct(
        "metadata.analysis_scope.*",
        f"{packet.SEGMENT_SECTION}.segment_count",
        f"{packet.CAMPAIGN_SECTION}.campaigns_analyzed",
        f"{packet.BASKET_SECTION}.rules_generated",
        f"{packet.TARGET_SECTION}.segment_campaign_pairs_analyzed",
    )
    summary = _build_answer_struct(
        SUMMARY_TOPIC,
        F.lit("All"),
        scope["total_sales_value"],
        insights.format_scope_headline(scope),
        F.array(overview),
    )
    return packet_df.select(F.inline(F.array(*answers, summary)))


def _build_answer_struct(
    title: str, subject: Column, figure: Column, answer: Column, records: Column
) -> Column:
    return F.struct(
        F.lit(title).alias("title"),
        subject.alias("subject"),
        figure.alias("figure"),
        F.size(records).alias("evidence_rows"),
        answer.alias("answer"),
        to_json_with_nulls(records).alias("evidence"),
    )
