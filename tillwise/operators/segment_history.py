"""Point-in-time segment snapshots and household migration between segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import from_cents, total
from tillwise.operators.lines import with_amounts
from tillwise.operators.segmentation import score_households

QUARTER_DAYS = 90
NOT_YET_BUYING = "Not Yet Buying"


def get_quarter_end_days(as_of_day: int, num_quarters: int = 6) -> list[int]:
    """Return the end days of the most recent quarters, oldest first."""
    return [
        as_of_day - QUARTER_DAYS * offset for offset in reversed(range(num_quarters))
    ]


def build_segment_snapshots(lines: DataFrame, as_of_days: Sequence[int]) -> DataFrame:
    """Score households on each ``as_of_day`` from their purchases up to that day, in one pass over the lines."""
    indexed_days = list(enumerate(sorted(set(as_of_days))))
    baskets = (
        with_amounts(lines)
        .filter(F.col("day_no") <= max(as_of_days))
        .groupBy("household_key", "basket_id")
        .agg(
            *(
                F.expr(f"max(day_no) FILTER (WHERE day_no <= {day}) AS day_{i}")
                for i, day in indexed_days
            ),
            *(
                F.expr(f"sum(sales_cents) FILTER (WHERE day_no <= {day}) AS sales_{i}")
                for i, day in indexed_days
            ),
        )
    )
    snapshots = [
        F.struct(
            F.lit(day).alias("as_of_day"),
            F.max(f"day_{i}").alias("last_purchase_day"),
            F.count(f"day_{i}").alias("frequency_baskets"),
            total(f"sales_{i}").alias("sales_cents"),
        )
        for i, day in indexed_days
    ]
    totals = (
        baskets.groupBy("household_key")
        .agg(F.array(*snapshots).alias("snapshots"))
        .select("household_key", F.inline("snapshots"))
        .filter("frequency_baskets > 0")
    )
    return score_households(totals, as_of="as_of_day")


def segment_migration(snapshots: DataFrame, baseline_day: int) -> DataFrame:
    """Aggregate household counts and spend by segment transition for each snapshot after ``baseline_day``."""
    household_window = Window.partitionBy("household_key").orderBy("as_of_day")
    transitions = snapshots.select(
        "as_of_day",
        F.lag("segment", default=NOT_YET_BUYING)
        .over(household_window)
        .alias("from_segment"),
        F.col("segment").alias("to_segment"),
        (
            F.col("sales_cents")
            - F.lag("sales_cents", default=0).over(household_window)
        ).alias("period_cents"),
    ).filter(F.col("as_of_day") > baseline_day)
    from_segment_size = F.sum("households").over(
        Window.partitionBy("as_of_day", "from_segment")
    )
    return (
        transitions.groupBy("as_of_day", "from_segment", "to_segment")
        .agg(
            F.count("*").alias("households"),
            from_cents(total("period_cents")).alias("period_sales"),
        )
        .select(
            "as_of_day",
            "from_segment",
            "to_segment",
            "households",
            (F.col("households") / from_segment_size).alias("share_of_from"),
            "period_sales",
        )
    )
