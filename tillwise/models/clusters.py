"""Segment households by their share of spend in each department."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import sum_columns
from tillwise.operators.joins import lookup
from tillwise.operators.lines import (
    build_department_index,
    with_amounts,
    with_department_number,
)
from tillwise.sources.storage import materialize

NUM_CLUSTERS = 8


def cluster_households(
    lines: DataFrame,
    products: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return each household's k-means cluster and distance to its centroid, and each cluster's size and mean profile."""
    departments = build_department_index(products)
    profiles = materialize(_compute_department_shares(lines, products, departments))
    if profiles.isEmpty():
        assignments = profiles.limit(0).withColumn("cluster_no", F.lit(1))
    else:
        vectors = profiles.withColumn("features", array_to_vector(F.col("shares")))
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=2e-3, solver="row"
        ).fit(vectors)
        assignments = model.transform(vectors).withColumn(
            "cluster_no", F.col("prediction") + 1
        )

    # K-means can leave a cluster empty; reseed it with the farthest point from any cluster with multiple distinct profiles.
    while True:
        centroids = materialize(
            assignments.groupBy("cluster_no").agg(
                F.count("*").alias("households"),
                vector_to_array(
                    Summarizer.mean(array_to_vector(F.col("shares")))
                ).alias("mean"),
                F.expr("min(xxhash64(shares)) != max(xxhash64(shares)) AS is_mixed"),
            )
        )
        members = assignments.join(F.broadcast(centroids), "cluster_no").withColumn(
            "distance",
            F.expr(
                "sqrt(aggregate(zip_with(shares, mean, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d))"
            ),
        )
        empty_clusters = set(range(1, num_clusters + 1)) - {
            row.cluster_no for row in centroids.collect()
        }
        farthest_member = (
            empty_clusters
            and members.filter("is_mixed").orderBy(F.desc("distance")).first()
        )
        if not farthest_member:
            break
        should_reassign = F.col("shares") == F.lit(farthest_member.shares)
        assignments = assignments.withColumn(
            "cluster_no",
            F.when(should_reassign, min(empty_clusters)).otherwise(F.col("cluster_no")),
        )

    mean_profiles = (
        centroids.select(
            "cluster_no", "households", F.posexplode("mean").alias("place", "share")
        )
        .join(departments, F.expr("department_no = place + 1"))
        .groupBy("cluster_no", "households")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((department, share)))) AS mean_profile"
            )
        )
    )
    with_top_department = members.withColumn(
        "department_no", F.expr("int(array_position(shares, array_max(shares)))")
    )
    enriched_members = lookup(
        with_top_department,
        departments.withColumnRenamed("department", "top_department"),
        "department_no",
    )
    return (
        enriched_members.select(
            "household_key", "top_department", "cluster_no", "distance"
        ),
        mean_profiles,
    )


def _compute_department_shares(
    lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    shares_expr = f"transform(sequence(1, {departments.count()}), number -> nvl(spend[number], 0) / all_spend)"
    return (
        with_department_number(
            with_amounts(lines.filter("sales_value > 0")), products, departments
        )
        .groupBy("household_key", "department_no")
        .agg(*sum_columns("sales_cents"))
        .groupBy("household_key")
        .agg(
            F.expr(
                "map_from_entries(collect_list((department_no, sales_cents))) AS spend"
            ),
            F.sum("sales_cents").alias("all_spend"),
        )
        .selectExpr("household_key", f"{shares_expr} AS shares")
    )
