"""Versioned Parquet tables with merge-on-read upserts and atomic commits."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.joins import lookup, union_by_name
from tillwise.sources import storage

_COMMIT_MARKER_PATTERN = re.compile(
    r"_(?P<name>(?P<version>-?\d+)-[0-9a-f]+)\.(?P<kind>changes|whole)"
)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as numbered versions, each in its own folder.

    A write replaces all rows with a matching ``key``, or appends if there is no key. A folder is visible only once its
    commit marker exists, and only one commit is read per version, so retrying a write after a failure is idempotent.

    ``partitioned_by`` is an integer expression, over the key if there is one, for the ``part`` partition column.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    partitioned_by: str | None = None

    def latest_version(self) -> int | None:
        return max(self._versions(), default=None)

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Read the current rows, or the table as it was ``before`` the given version.

        ``where`` is a predicate on the key columns and ``part``. Filtering on ``part`` enables partition pruning.
        """
        commit_names = list(self._versions(before).values())
        rows = self._scan(commit_names).filter(where)
        if self.key and len(commit_names) > 1:
            version = F.regexp_extract("version", r"^-?\d+", 0).cast("long")
            # Most keys usually appear only in the oldest version, so exclude it from the aggregation.
            latest_df = (
                rows.filter(F.col("version") != commit_names[0])
                .groupBy(*self.key)
                .agg(F.max(version).alias("latest"))
            )
            rows = lookup(
                rows.withColumn("version", version),
                latest_df,
                self.key,
                "left",
                sizes_tasks=True,
            )
            rows = rows.filter("nvl(latest, version) = version")
        return self._visible(rows)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Upsert or append the rows and delete the ``removed`` keys in a single version, by default the next one.

        Returns the written rows. Set ``is_clustered`` to skip a shuffle if each task already spans few table partitions.
        """
        return self._commit(rows, version, "changes", removed, is_clustered)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with a full snapshot. Reads then skip earlier versions, whose files are retained."""
        return self._commit(rows, version, "whole")

    def snapshot(self) -> None:
        """Compact the current rows into one folder. Safe to run concurrently with the writer; results are unchanged."""
        if (version := self.latest_version()) is not None:
            self.replace(self.read(before=version + 1), version)

    def _commit(
        self,
        rows: DataFrame,
        version: int | None,
        commit_type: str,
        removed: DataFrame | None = None,
        is_clustered: bool = False,
    ) -> DataFrame:
        if version is None:
            version = max(self._versions(), default=-1) + 1
        rows = rows.withColumn("is_removed", F.lit(None).cast("boolean"))
        if removed is not None:
            rows = union_by_name([rows, removed.withColumn("is_removed", F.lit(True))])
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self._fields()
        )
        rows = rows.selectExpr(*cast_exprs, "is_removed")

        commit_name = f"{version}-{uuid.uuid4().hex}"
        if self.partitioned_by:
            with_partition_df = rows.withColumn("part", F.expr(self.partitioned_by))
            clustered_df = (
                with_partition_df
                if is_clustered
                else with_partition_df.hint("rebalance", "part")
            )
            clustered_df.write.parquet(self._path(commit_name), partitionBy="part")
        else:
            rows.write.parquet(self._path(commit_name))
        storage.write_text(
            self.spark,
            storage.join_path(self.folder, f"_{commit_name}.{commit_type}"),
            "",
        )
        return self._visible(self._scan([commit_name]))

    def _versions(self, before: int | None = None) -> dict[int, str]:
        """Map version numbers to commit names, oldest first, for the latest snapshot and all subsequent changes."""
        entries = storage.list_names(self.spark, self.folder)
        commits = {"whole": {}, "changes": {}}
        if any(entry.endswith(".added") for entry in entries):
            raise OSError(
                f"{self.folder} has the layout of an earlier release; use a new output folder"
            )
        for marker in filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, entries)):
            if before is None or int(marker["version"]) < before:
                commits[marker["kind"]][int(marker["version"])] = marker["name"]
        versions = sorted((commits["changes"] | commits["whole"]).items())
        return {
            version: name
            for version, name in versions
            if version >= max(commits["whole"], default=version)
        }

    def _scan(self, commit_names: list[str]) -> DataFrame:
        schema = f"{self.schema}, is_removed boolean, version string, part int"
        if not commit_names:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, commit_names))
        )

    def _path(self, commit_name: str) -> str:
        return storage.join_path(self.folder, f"version={commit_name}")

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter("is_removed IS NULL").select(*self._fields().names)
