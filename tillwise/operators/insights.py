"""Generate, score and rank text findings from the evidence packet's records.

The packet is a single row, so findings are built and sorted as array columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.formatting import format_money, format_number, format_percent
from tillwise.sources import packet
from tillwise.sources.extracts import BASKET_AFFINITY, Extract
from tillwise.sources.packet import RecordList

REPORT_LENGTH = 30
NO_SUBJECT = "N/A"

# Points added to a coupon segment's score per household with a stop, reduce or keep recommendation.
_POINTS_PER_DECISION = 100


@dataclass(frozen=True)
class Finding:
    """The score and text for one record. Scores use each analysis' units, mostly currency, and are not normalised."""

    score: Column
    title: Column
    detail: Column


@dataclass(frozen=True)
class Topic:
    """A report topic. ``scored`` supplies the findings, and the first record in ``leaders`` supplies the headline."""

    name: str
    scored: RecordList
    leaders: RecordList
    lead_in: str
    describe: Callable[[Column], Finding]

    @property
    def leader(self) -> Column:
        """The first record in ``leaders``, or null if there is none."""
        return F.get(self.leaders.records, 0)

    @property
    def subject(self) -> Column:
        formatted_subject = format_subject(self.leader, self.leaders.extract)
        return F.when(self.leader.isNull(), NO_SUBJECT).otherwise(formatted_subject)

    @property
    def figure(self) -> Column:
        return F.zeroifnull(self.leader[self.leaders.measure])

    @property
    def headline(self) -> Column:
        finding = self.describe(self.leader)
        sentence = F.format_string(
            f"{self.lead_in}: %s. %s", finding.title, finding.detail
        )
        fallback = f"{self.lead_in}: {NO_SUBJECT}, at $0.00; the evidence packet has no such records."
        return F.when(self.leader.isNull(), fallback).otherwise(sentence)


def format_subject(record: Column, extract: Extract) -> Column:
    """Format a record's display name from its key columns, or from its label for a basket association rule."""
    subject_fields = (
        ("category_affinity",) if extract is BASKET_AFFINITY else extract.key
    )
    return F.concat_ws(" / ", *(record[field] for field in subject_fields))


def format_scope_headline(scope: Column) -> Column:
    return F.format_string(
        "All purchases: %s households spent %s on %s different products in %s baskets.",
        format_number(scope["households_in_transactions"]),
        format_money(scope["total_sales_value"]),
        format_number(scope["products_purchased"]),
        format_number(scope["baskets"]),
    )


def _segment_finding(segment: Column) -> Finding:
    return Finding(
        score=segment["total_sales"],
        title=F.format_string(
            "%s households spent %s",
            segment["segment"],
            format_money(segment["total_sales"]),
        ),
        detail=F.format_string(
            "Each of the %s households spent %s in %s baskets on average.",
            format_number(segment["households"]),
            format_money(segment["avg_monetary_sales"]),
            format_number(segment["avg_frequency_baskets"], 1),
        ),
    )


def _campaign_finding(campaign: Column) -> Finding:
    revenue = campaign["incremental_revenue"]
    return Finding(
        score=F.greatest(revenue, F.lit(0.0)),
        title=F.format_string(
            "Campaign %s added an estimated %s",
            campaign["campaign"],
            format_money(revenue),
        ),
        detail=F.format_string(
            "This %s offer shows a lift of %s over controls, and %s of mailed households redeemed.",
            campaign["promotion_type"],
            format_percent(campaign["lift_pct"]),
            format_percent(100 * campaign["coupon_redemption_rate"]),
        ),
    )


def _rule_finding(rule: Column) -> Finding:
    return Finding(
        score=rule["lift"] * rule["pair_basket_count"],
        title=F.format_string(
            "%s sell together at a lift of %s",
            rule["category_affinity"],
            format_number(rule["lift"], 2),
        ),
        detail=F.format_string(
            "They share %s baskets. %s.",
            format_number(rule["pair_basket_count"]),
            rule["cross_sell_opportunity"],
        ),
    )


def _target_finding(target: Column) -> Finding:
    revenue = target["estimated_incremental_revenue"]
    return Finding(
        score=F.greatest(revenue, F.lit(0.0)),
        title=F.format_string(
            "%s added an estimated %s",
            format_subject(target, packet.TARGETS.extract),
            format_money(revenue),
        ),
        detail=F.format_string(
            "This %s campaign shows a lift of %s in the segment; the case for repeating it is %s.",
            target["promotion_type"],
            format_percent(target["lift_pct"]),
            target["recommendation_strength"],
        ),
    )


def _coupon_finding(segment: Column) -> Finding:
    spend_change = segment["total_post_90d_incremental_vs_pre_90d"]
    decision_count = (
        segment["stop_subsidy"] + segment["reduce_deal"] + segment["keep_deal"]
    )
    return Finding(
        score=F.greatest(spend_change, F.lit(0.0))
        + _POINTS_PER_DECISION * decision_count,
        title=F.format_string(
            "Coupons for %s: %s", segment["segment"], segment["segment_coupon_strategy"]
        ),
        detail=F.format_string(
            "In the 90 days after a first coupon, spend moved by %s; %s of users came back and %s paid full price.",
            format_money(spend_change),
            format_percent(100 * segment["post_90d_repeat_rate_among_coupon_users"]),
            format_percent(
                100 * segment["full_price_post_90d_rate_among_coupon_users"]
            ),
        ),
    )


SEGMENTS = Topic(
    "Customer Segmentation",
    packet.SEGMENTS,
    packet.SEGMENTS,
    "Top segment",
    _segment_finding,
)
CAMPAIGNS = Topic(
    "Promotion ROI",
    packet.CAMPAIGNS,
    packet.TOP_CAMPAIGNS,
    "Top campaign",
    _campaign_finding,
)
BASKETS = Topic(
    "Basket Analysis",
    packet.TOP_RULES_BY_LIFT,
    packet.TOP_RULES_BY_LIFT,
    "Top pair",
    _rule_finding,
)
TARGETS = Topic(
    "Campaign Targeting",
    packet.TARGETS,
    packet.TOP_TARGETS,
    "Top target",
    _target_finding,
)
COUPONS = Topic(
    "Coupon Dependency",
    packet.COUPON_SEGMENTS,
    packet.TOP_COUPON_SEGMENTS,
    "Best retention",
    _coupon_finding,
)
TOPICS = (SEGMENTS, CAMPAIGNS, BASKETS, TARGETS, COUPONS)


def insight_candidates(packet_df: DataFrame) -> DataFrame:
    """Return one row per finding in the packet, with its score."""
    return packet_df.select(F.inline(_findings())).select(
        "source", "subject", "score", "title", "detail"
    )


def rank_insights(
    packet_df: DataFrame, report_length: int = REPORT_LENGTH
) -> DataFrame:
    """Rank all findings by descending score, breaking ties by topic order and then record order."""
    return packet_df.select(
        F.posexplode(F.sort_array(_findings())).alias("index", "finding")
    ).selectExpr(
        "index + 1 AS position",
        "finding.source",
        "finding.subject",
        "finding.score",
        f"index < {report_length} AS in_report",
        "finding.title",
        "finding.detail",
    )


def get_headline_findings(packet_df: DataFrame) -> DataFrame:
    """Return the memo's five findings: the analysis scope and the top segment, campaign, target and coupon segment."""

    def build_headline(
        name: str,
        topic: Topic,
        count_field: str,
        label_field: str | None,
        lift_field: str | None,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("topic"),
            topic.subject.alias("subject"),
            (topic.leader[label_field] if label_field else F.lit(None)).alias("label"),
            F.zeroifnull(topic.leader[count_field]).alias("households"),
            topic.figure.alias("amount"),
            (topic.leader[lift_field] if lift_field else F.lit(None)).alias("lift_pct"),
            topic.headline.alias("sentence"),
        )

    scope = F.col("metadata.analysis_scope")
    findings = F.array(
        F.struct(
            F.lit("scope").alias("topic"),
            F.lit("All").alias("subject"),
            F.lit(None).alias("label"),
            scope["households_in_transactions"].alias("households"),
            scope["total_sales_value"].alias("amount"),
            F.lit(None).alias("lift_pct"),
            format_scope_headline(scope).alias("sentence"),
        ),
        build_headline("segment", SEGMENTS, "households", None, None),
        build_headline(
            "campaign", CAMPAIGNS, "exposed_households", "promotion_type", "lift_pct"
        ),
        build_headline(
            "target", TARGETS, "exposed_households", "promotion_type", "lift_pct"
        ),
        build_headline(
            "coupon", COUPONS, "coupon_households", "segment_coupon_strategy", None
        ),
    )
    return packet_df.select(F.inline(findings))


def _findings() -> Column:
    """Build an array of all findings as structs whose first three fields form the ranking sort key."""

    def build_topic_findings(topic_index: int, topic: Topic) -> Column:
        def build_finding_struct(record: Column, record_index: Column) -> Column:
            finding = topic.describe(record)
            return F.struct(
                (-finding.score).alias("descending_score"),
                F.lit(topic_index).alias("topic_no"),
                record_index.alias("record_no"),
                F.lit(topic.name).alias("source"),
                format_subject(record, topic.scored.extract).alias("subject"),
                finding.score.alias("score"),
                finding.title.alias("title"),
                finding.detail.alias("detail"),
            )

        return F.transform(topic.scored.records, build_finding_struct)

    return F.concat(
        *(
            build_topic_findings(topic_index, topic)
            for topic_index, topic in enumerate(TOPICS)
        )
    )
