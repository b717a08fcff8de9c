"""Shared inputs for campaign analysis: windows, cohorts and promoted purchases.

Buyers on a campaign's mailing list are its exposed (treatment) cohort; all other buyers are its controls.
Controls are usually not enumerated: their count is derived by subtraction, and only those with purchases have rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, safe_divide, total, sum_columns
from tillwise.operators.households import get_buying_households
from tillwise.operators.joins import lookup, repartition_by_input_size, union_by_name
from tillwise.operators.lines import LINE_KEYS, with_amounts
from tillwise.session import run_concurrently
from tillwise.sources.storage import materialize

MEMBER_KEY = ["campaign", "household_key"]

# SQL predicates that assign a period to each day between a campaign's ``from_day`` and ``to_day``.
PERIODS = {
    "pre": "day_no < start_day",
    "during": "day_no BETWEEN start_day AND end_day",
}

WINDOW_COLUMNS = (
    "campaign",
    "promotion_type",
    "start_day",
    "end_day",
    "window_days",
    "pre_start_day",
    "pre_end_day",
    "pre_scale",
)
COHORT_COLUMNS = (
    "all_households",
    "exposed_households",
    "control_households",
    "campaign_products",
)

# Input size multiplier: a mailing row takes only about three bytes on disk, but nearly every row is its own group.
_MAILING_WEIGHT = 8


def deduplicate_campaigns(descriptions: DataFrame) -> DataFrame:
    """Return one row per campaign, resolving conflicts by earliest start and then shortest duration."""
    earliest_entry = F.min(
        F.struct("start_day", "end_day", F.col("description").alias("promotion_type"))
    )
    return (
        descriptions.groupBy("campaign")
        .agg(earliest_entry.alias("entry"))
        .select("campaign", "entry.*")
    )


def build_campaign_windows(
    descriptions: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Build the active window and baseline pre-window for each campaign that has started.

    The active window is truncated at ``last_day``. The pre-window has the same length, truncated at ``first_day``.
    ``pre_scale`` compensates for its missing days and is 0 if it is empty. ``from_day`` and ``to_day`` span both.
    """
    started_campaigns = (
        deduplicate_campaigns(descriptions)
        .filter(F.col("start_day") <= last_day)
        .withColumn("end_day", F.least("end_day", F.lit(last_day)))
        .withColumn("window_days", F.expr("end_day - start_day + 1"))
        .withColumn(
            "pre_days",
            F.expr(f"greatest(least(window_days, start_day - {first_day}), 0)"),
        )
    )
    return started_campaigns.withColumns(
        {
            "pre_start_day": F.expr("IF(pre_days > 0, start_day - pre_days, NULL)"),
            "pre_end_day": F.expr("IF(pre_days > 0, start_day - 1, NULL)"),
            "pre_scale": safe_divide("window_days", "pre_days"),
            "from_day": F.expr("start_day - pre_days"),
            "to_day": F.col("end_day"),
        }
    ).select(*WINDOW_COLUMNS, "from_day", "to_day")


def mailing_lists(mailings: DataFrame) -> DataFrame:
    """Return each campaign's distinct mailed households, flagged as ``exposed``."""
    # Partition on a hash column: using MEMBER_KEY directly would force this low partition count on joined purchases.
    repartitioned = repartition_by_input_size(
        mailings.select(*MEMBER_KEY, F.hash(*MEMBER_KEY).alias("lot")),
        "lot",
        weight=_MAILING_WEIGHT,
    )
    return repartitioned.distinct().drop("lot").withColumn("exposed", F.lit(True))


def get_promoted_products(coupons: DataFrame) -> DataFrame:
    return coupons.select("campaign", "product_id").distinct()


@dataclass(frozen=True)
class CampaignStudy:
    """Purchases and campaign tables, deduplicated and joined to measure all campaigns in one query plan."""

    lines: DataFrame
    buyers: DataFrame
    buyer_count: int
    first_day: int
    last_day: int
    windows: DataFrame
    mailed: DataFrame
    promoted: DataFrame
    product_counts: DataFrame | None = None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        descriptions: DataFrame,
        mailings: DataFrame,
        coupons: DataFrame,
        buyers: DataFrame | None = None,
        product_counts: DataFrame | None = None,
    ) -> "CampaignStudy":
        """Build a study from the source tables.

        Passing ``buyers`` (scored households) or ``product_counts`` (line ``count`` per product) saves one scan of
        ``lines`` each.
        """
        if buyers is None:
            buyers = materialize(get_buying_households(lines))
        buyer_count, first_day, last_day = buyers.selectExpr(
            "count(*)",
            "nvl(min(first_purchase_day), 0)",
            "nvl(max(last_purchase_day), 0)",
        ).first()
        return cls(
            lines=with_amounts(lines).select(
                *LINE_KEYS, "sales_cents", "net_discount_cents"
            ),
            buyers=buyers.select("household_key"),
            buyer_count=buyer_count,
            first_day=first_day,
            last_day=last_day,
            windows=build_campaign_windows(descriptions, first_day, last_day),
            mailed=mailing_lists(mailings),
            promoted=get_promoted_products(coupons),
            product_counts=product_counts,
        )

    @cached_property
    def exposed(self) -> DataFrame:
        """Mailed households with at least one purchase."""
        return self.mailed.join(self.buyers, "household_key")

    @cached_property
    def offers(self) -> DataFrame:
        """Windows and product counts for campaigns with at least one promoted product."""
        promoted_counts = self.promoted.groupBy("campaign").agg(
            F.count("*").alias("campaign_products")
        )
        return self.windows.join(promoted_counts, "campaign")

    @cached_property
    def scope(self) -> DataFrame:
        """Measurable campaigns, with their windows and cohort sizes."""
        return self.with_scope(
            self.exposed.groupBy("campaign").agg(
                F.count("*").alias("exposed_households")
            )
        )

    def with_scope(self, df: DataFrame) -> DataFrame:
        """Add windows and cohort sizes to rows with ``exposed_households``, keeping only measurable campaigns.

        The population defaults to all buyers unless ``df`` has an ``all_households`` column.
        """
        if "all_households" not in df.columns:
            df = df.withColumn("all_households", F.lit(self.buyer_count).cast("long"))
        cohort_sizes = df.selectExpr(
            "*", "all_households - exposed_households AS control_households"
        )
        return cohort_sizes.filter("exposed_households > 0").join(
            self.offers, "campaign"
        )

    def promoted_lines(self, windows: DataFrame | None = None) -> DataFrame:
        """Return one row per line and campaign promoting its product, between ``from_day`` and ``to_day``."""
        windows = self.windows if windows is None else windows
        return self._lines_in_window(
            self.promoted, "product_id", windows, self.product_counts
        )

    def mailed_lines(self) -> DataFrame:
        """Return one row per line (any product) and campaign that mailed its household, within the campaign windows."""
        return self._lines_in_window(self.mailed, "household_key", self.windows)

    def _lines_in_window(
        self,
        members: DataFrame,
        join_key: str,
        windows: DataFrame,
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        # Join the windows to the small side first, so lines are filtered by day before they fan out.
        member_windows = members.join(
            windows.select("campaign", "start_day", "end_day", "from_day", "to_day"),
            "campaign",
        )
        # Push the overall day range down to the scan to avoid reading history from before the campaign windows.
        outer_bounds = windows.selectExpr("min(from_day)", "max(to_day)")
        materialized, bounds = run_concurrently(
            member_windows.sparkSession,
            lambda: materialize(member_windows),
            outer_bounds.first,
        )
        joined = lookup(
            self.lines.filter(F.col("day_no").between(*bounds)),
            materialized,
            join_key,
            key_counts=key_counts,
        )
        return joined.filter("day_no BETWEEN from_day AND to_day")

    def with_exposure(self, df: DataFrame) -> DataFrame:
        """Add the ``exposed`` flag by campaign and household. The input may have any number of rows per key."""
        return lookup(df, self.mailed, MEMBER_KEY, "left").fillna(False, ["exposed"])

    def member_totals(
        self, lines: DataFrame, group_column: str, amount_columns: Sequence[str]
    ) -> DataFrame:
        """Aggregate ``promoted_lines`` by campaign, household and ``group_column`` before joining in ``exposed``."""
        totals = lines.groupBy(*MEMBER_KEY, group_column).agg(
            *sum_columns(*amount_columns)
        )
        return totals.join(self.mailed, MEMBER_KEY, "left").fillna(False, ["exposed"])

    def activity(
        self,
        windows: DataFrame | None = None,
        periods: Mapping[str, str] = PERIODS,
        redemptions: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per campaign and household that was mailed (``exposed``) or bought a promoted product.

        Each period P adds ``P_cents`` and ``P_lines``; ``discount_cents`` covers the active window. Passing
        ``redemptions`` adds a ``redeemed`` flag. Mailed households with no purchases are included.
        """
        events = [self.promoted_lines(windows), self.mailed]
        flags = ["exposed"]
        if redemptions is not None:
            events.append(redemptions.selectExpr(*MEMBER_KEY, "true AS redeemed"))
            flags.append("redeemed")
        return (
            union_by_name(events)
            .groupBy(*MEMBER_KEY)
            .agg(
                *(F.expr(f"count({flag}) > 0 AS {flag}") for flag in flags),
                *(
                    total("sales_cents", condition).alias(f"{period}_cents")
                    for period, condition in periods.items()
                ),
                *(
                    F.expr(f"count_if({condition}) AS {period}_lines")
                    for period, condition in periods.items()
                ),
                total("net_discount_cents", periods["during"]).alias("discount_cents"),
            )
        )

    def changes(self) -> DataFrame:
        """Compute ``change`` per ``activity`` row: promoted spend during the campaign minus scaled pre-window spend.

        Controls without a row have a change of zero.
        """
        pre_scales = self.windows.select("campaign", "pre_scale")
        promoted_counts = self.promoted.groupBy("campaign").count()
        return lookup(
            self.activity(), pre_scales, "campaign", key_counts=promoted_counts
        ).selectExpr(
            *MEMBER_KEY,
            "exposed",
            "during_cents / 100 - pre_scale * (pre_cents / 100) AS change",
        )

    def with_outcomes(self, buyers: DataFrame, reused: bool = False) -> DataFrame:
        """Expand each ``buyers`` row to one per campaign in ``offers``, adding windows, ``exposed`` and ``change``.

        This enumerates every control, for matching and weighting estimators. Rows are exploded only after the last
        shuffle, so callers should aggregate next. Set ``reused`` to materialize the buyers just before the explode
        when the result will be read more than once.
        """
        outcomes = (
            self.changes()
            .groupBy("household_key")
            .agg(
                F.expr(
                    "map_from_entries(collect_list((campaign, (exposed, change)))) AS outcomes"
                )
            )
        )
        joined = buyers.join(outcomes, "household_key", "left")
        return (
            (materialize(joined) if reused else joined)
            .withColumn(
                "offers",
                self.offers.agg(F.collect_list(F.struct(*WINDOW_COLUMNS))).scalar(),
            )
            .select(*buyers.columns, "outcomes", F.inline("offers"))
            .selectExpr(
                "* EXCEPT (outcomes)",
                "outcomes[campaign].exposed IS TRUE AS exposed",
                "nvl(outcomes[campaign].change, 0) AS change",
            )
        )

    def outcomes_after(self, daily_totals: DataFrame) -> DataFrame:
        """Return ``with_outcomes`` for all buyers, with pre-campaign sums of the ``aggregate_daily_totals`` output."""
        measures = daily_totals.drop("household_key", "day_no").columns
        histories = daily_totals.groupBy("household_key").agg(
            F.collect_list(F.struct("day_no", *measures)).alias("days")
        )
        prior_sum_template = "aggregate(days, 0L, (sum, day) -> sum + IF(day.day_no < start_day, day.{0}, 0)) AS {0}"
        outcomes = self.with_outcomes(histories.join(self.buyers, "household_key"))
        return outcomes.selectExpr(
            *MEMBER_KEY, "exposed", "change", *map(prior_sum_template.format, measures)
        )


def compute_redemption_rates(study: CampaignStudy, redemptions: DataFrame) -> DataFrame:
    """Compute the share of each measurable campaign's exposed households that redeemed one of its coupons."""
    redeemers = redemptions.selectExpr(*MEMBER_KEY, "true AS redeemed").distinct()
    counts = (
        study.exposed.join(redeemers, MEMBER_KEY, "left")
        .groupBy("campaign")
        .agg(
            F.count("*").alias("exposed_households"),
            F.count("redeemed").alias("coupon_redeeming_households"),
        )
    )
    rate = safe_divide("coupon_redeeming_households", "exposed_households")
    return study.with_scope(counts).select(
        *counts.columns, rate.alias("coupon_redemption_rate")
    )


def campaign_lines(study: CampaignStudy) -> DataFrame:
    """Return the promoted purchases of each measurable campaign, labeled with arm and period."""
    measurable_windows = study.windows.join(
        study.exposed.select("campaign").distinct(), "campaign", "left_semi"
    )
    return _with_arm(
        study, _with_period(study.promoted_lines(measurable_windows))
    ).select(
        "campaign",
        "arm",
        "period",
        *LINE_KEYS,
        from_cents("sales_cents").alias("sales_value"),
        from_cents("net_discount_cents").alias("discount_abs"),
    )


def compute_period_metrics(study: CampaignStudy) -> DataFrame:
    """Compute revenue, buyers, baskets and discounts by campaign, arm and period (pre or during)."""
    group_columns = ["campaign", "arm", "period"]
    by_basket = _with_period(study.promoted_lines()).groupBy(
        *MEMBER_KEY, "period", "basket_id"
    )
    sales_totals = (
        _with_arm(
            study,
            materialize(
                by_basket.agg(*sum_columns("sales_cents", "net_discount_cents"))
            ),
        )
        .groupBy(*group_columns)
        .agg(
            *sum_columns("sales_cents", "net_discount_cents"),
            F.count_distinct("household_key").alias("buyers"),
            F.count_distinct("basket_id").alias("baskets"),
        )
    )
    cohort_periods = study.scope.selectExpr(
        "campaign",
        "stack(2, 'treatment', exposed_households, 'control', control_households) AS (arm, cohort_households)",
    ).withColumn("period", F.explode(F.lit(list(PERIODS))))
    return (
        cohort_periods.join(sales_totals, group_columns, "left")
        .fillna(0)
        .select(
            *group_columns,
            "cohort_households",
            from_cents("sales_cents").alias("revenue"),
            "buyers",
            "baskets",
            from_cents("net_discount_cents").alias("discount_abs"),
            safe_divide(from_cents("sales_cents"), "cohort_households").alias(
                "revenue_per_household"
            ),
            safe_divide("buyers", "cohort_households").alias("buyer_rate"),
        )
    )


def _with_period(lines: DataFrame) -> DataFrame:
    return lines.withColumn("period", F.expr(f"IF({PERIODS['pre']}, 'pre', 'during')"))


def _with_arm(study: CampaignStudy, df: DataFrame) -> DataFrame:
    return study.with_exposure(df).withColumn(
        "arm", F.expr("IF(exposed, 'treatment', 'control')")
    )
