"""K-means clustering of doctors into peer groups by prescribing profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    upper,
)
from pyspark.sql.types import StructType

from rxtally.operators.frames import broadcast_if_small
from rxtally.operators.ordering import with_row_number
from rxtally.operators.prescriptions import usable_lines
from rxtally.sources.tables import REGISTER_ROWS
from rxtally.storage import reliable_checkpoint

log = logging.getLogger(__name__)

# k-means samples its initial centroids per partition, so partitioning is derived from the data
# alone to keep results independent of the Spark cluster size.
_DOCTORS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 8

# A run may waste a cluster on a single outlier, so k-means is restarted until its cost is at most
# this fraction of the total sum of squares. Random initialization rarely picks an outlier;
# k-means|| finds rare profiles among many identical ones.
_TARGET_CLUSTER_SCORE = 0.8
_INIT_MODES = ("random", "k-means||") * 4
_MAX_ITERATIONS = 300


def cluster_doctors(
    lines: DataFrame, num_groups: int = 5, min_lines: int = 30
) -> DataFrame:
    """Cluster doctors with at least `min_lines` lines by each drug's share of those lines.

    Returns `doctor`, `line_count`, `peer_group` and the Euclidean `distance` to the group centroid.
    """
    profiles = _build_doctor_profiles(lines, min_lines)
    num_distinct_profiles = profiles.select("profile").distinct().count()
    assignments = reliable_checkpoint(
        _assign_peer_groups(profiles, min(num_groups, num_distinct_profiles))
    )

    shares = assignments.select("doctor", "line_count", "peer_group", inline("profile"))
    group_window = Window.partitionBy("peer_group")
    # Each doctor's shares sum to one, so a group's shares sum to its number of doctors.
    centroids = (
        shares.groupBy("peer_group", "drug_index")
        .agg(F.sum("share").alias("shares"))
        .withColumn("mean", col("shares") / F.round(F.sum("shares").over(group_window)))
        .withColumn("squared_norm", F.sum(col("mean") ** 2).over(group_window))
    )
    share, mean = col("share"), col("mean")
    squared_distance = F.max("squared_norm") + F.sum(share * (share - 2 * mean))
    return (
        shares.join(broadcast_if_small(centroids), ["peer_group", "drug_index"])
        .groupBy("doctor", "line_count", "peer_group")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def doctor_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster doctors into five peer groups with similar prescribing, for comparing compliance."""
    return cluster_doctors(usable_lines(REGISTER_ROWS.read(spark, data_dir)))


def _build_doctor_profiles(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return one row per doctor; `profile` has the formulary index and share of each drug used."""
    raw_counts = (
        lines.dropna(subset=["doctor", "drug"]).groupBy("doctor", "drug").count()
    )
    counts = reliable_checkpoint(
        raw_counts.groupBy(
            upper("doctor").alias("doctor"), upper("drug").alias("drug")
        ).agg(F.sum("count").alias("lines"))
    )
    drugs = with_row_number(counts.select("drug").distinct(), [], ["drug"])
    formulary = drugs.select(
        "drug", (col("position") - 1).cast("int").alias("drug_index")
    )
    entry = struct("drug_index", "lines")
    profile = transform(
        sort_array("entries"),
        lambda item: struct(
            item["drug_index"].alias("drug_index"),
            (item["lines"] / col("line_count")).alias("share"),
        ),
    )
    return reliable_checkpoint(
        counts.join(broadcast_if_small(formulary), "drug")
        .groupBy("doctor")
        .agg(F.sum("lines").alias("line_count"), collect_list(entry).alias("entries"))
        .filter(col("line_count") >= min_lines)
        .select("doctor", "line_count", profile.alias("profile"))
    )


def _assign_peer_groups(profiles: DataFrame, num_groups: int) -> DataFrame:
    """Add `peer_group` by running k-means until the cluster assignments converge."""
    if num_groups < 2:
        return profiles.withColumn("peer_group", lit(0))
    max_index_expr = F.max(array_max("profile.drug_index"))
    num_doctors, max_drug_index = profiles.agg(count("*"), max_index_expr).first()
    points = reliable_checkpoint(
        profiles.repartition(
            max(_MIN_PARTITIONS, num_doctors // _DOCTORS_PER_PARTITION), "doctor"
        )
        .sortWithinPartitions("doctor")
        .withColumn("features", _to_sparse_vector(col("profile"), max_drug_index + 1))
    )
    target_cost = _TARGET_CLUSTER_SCORE * _total_sum_of_squares(profiles, num_doctors)
    runs = []
    for seed, init_mode in enumerate(_INIT_MODES):
        kmeans = KMeans(
            k=num_groups, tol=1e-12, maxIter=_MAX_ITERATIONS, predictionCol="peer_group"
        )
        model = kmeans.setParams(
            seed=seed, initMode=init_mode, initSteps=num_groups
        ).fit(points)
        num_empty_clusters = num_groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        hit_max_iter = model.summary.numIter == _MAX_ITERATIONS
        # Round the cost so that floating-point noise from task completion order cannot break ties.
        runs.append(
            (
                (
                    num_empty_clusters,
                    hit_max_iter,
                    float(f"{model.summary.trainingCost:.9g}"),
                ),
                model,
            )
        )
        if runs[-1][0] <= (0, False, target_cost):
            break
    (_, hit_max_iter, _), best_model = min(runs, key=lambda run: run[0])
    if hit_max_iter:
        log.warning(
            "Doctors were still changing groups after %d iterations", _MAX_ITERATIONS
        )
    return best_model.transform(points).drop("features")


def _total_sum_of_squares(profiles: DataFrame, num_doctors: int) -> float:
    """Return the sum of squared distances of all profiles from their overall mean."""
    sum_of_squares = F.sum(col("share") ** 2) - F.sum("share") ** 2 / num_doctors
    per_drug = (
        profiles.select(inline("profile"))
        .groupBy("drug_index")
        .agg(sum_of_squares.alias("spread"))
    )
    return per_drug.agg(F.sum("spread")).first()[0]


def _to_sparse_vector(profile: Column, size: int) -> Column:
    """Build a sparse vector via JSON, since Spark has no function to create one from arrays."""
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        profile["drug_index"].alias("indices"),
        profile["share"].alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]
