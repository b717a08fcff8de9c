"""Tests for shuffle cost and deduplication when appending a batch to the landing table."""

import re

import pytest

from tests.plan_watch import recorded_plans
from tests.support import assert_same_rows
from tillwise.sources.tables import VersionedTable
from tillwise.streaming.landing import append_new_rows
from tillwise.streaming.parts import WEEK_PARTITION_EXPR

_SCHEMA = "day_no int, basket_id bigint, amount bigint"


def _make_lines_df(ids_df):
    return ids_df.selectExpr(
        "int(id % 10) AS day_no",
        "id div 20 AS basket_id",
        "nullif(id % 20, 0) AS amount",
    )


def test_full_rows_are_shuffled_once(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), _SCHEMA, partitioned_by=WEEK_PARTITION_EXPR
    )
    table.write(_make_lines_df(spark.range(70)), 0)
    with recorded_plans() as plans:
        appended_df = append_new_rows(
            table, _make_lines_df(spark.range(50, 120)), 1, "true", "basket_id"
        )
    assert len(re.findall(r"\bExchange ", plans[-1])) == 1
    assert_same_rows(
        appended_df.collect(), _make_lines_df(spark.range(70, 120)).collect()
    )


def test_deduplicates_rows_with_auto_broadcast_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.tillwise.rowsPerTask", "100")
    table = VersionedTable(
        session, str(tmp_path), _SCHEMA, partitioned_by=WEEK_PARTITION_EXPR
    )
    table.write(_make_lines_df(session.range(1)), 0)
    appended_df = append_new_rows(
        table,
        _make_lines_df(session.range(600).selectExpr("id % 3 AS id")),
        1,
        "true",
        "basket_id",
    )
    assert_same_rows(appended_df.collect(), [(1, 0, 1), (2, 0, 2)])
