"""Entity resolution over names and insurance numbers, to detect split or conflated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct

from rxtally.functions.names import insurance_number
from rxtally.operators.components import find_connected_components
from rxtally.operators.frames import with_columns_no_pushdown
from rxtally.operators.grouping import salted_left_join, with_group_min
from rxtally.operators.prescriptions import usable_lines
from rxtally.sinks.tables import overwrite_table
from rxtally.sources.tables import REGISTER_ROWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder

_INSURANCE_NUMBER_COL = "insurance_number"


def cluster_identities(lines: DataFrame) -> DataFrame:
    """Assign each name and insurance number to a cluster, with its distinct name and number counts.

    Lines are linked transitively when they share an insurance number, or both name and address.
    The cluster ID is the smallest insurance number in the cluster.
    """
    normalized = with_columns_no_pushdown(
        lines, insurance_number=insurance_number("insurance_id")
    )
    records = reliable_checkpoint(
        normalized.select("patient", "address", _INSURANCE_NUMBER_COL)
        .dropna(subset=_INSURANCE_NUMBER_COL)
        .distinct()
    )
    # Link each number to the minimum for its name and address to avoid generating all pairs.
    edges = with_group_min(
        records.dropna(), ["patient", "address"], _INSURANCE_NUMBER_COL, "least"
    )
    components = find_connected_components(
        edges.select(_INSURANCE_NUMBER_COL, "least")
    ).toDF(_INSURANCE_NUMBER_COL, "root")
    with_roots = salted_left_join(
        records, components, [_INSURANCE_NUMBER_COL], spread_by=["patient", "address"]
    )
    cluster_id = coalesce("root", _INSURANCE_NUMBER_COL).alias("cluster_id")
    members = reliable_checkpoint(
        with_roots.select("patient", _INSURANCE_NUMBER_COL, cluster_id).distinct()
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count_distinct("patient").alias("cluster_names"),
        count_distinct(_INSURANCE_NUMBER_COL).alias("cluster_numbers"),
    )
    with_sizes = salted_left_join(
        members,
        cluster_sizes,
        ["cluster_id"],
        spread_by=["patient", _INSURANCE_NUMBER_COL],
    )
    return with_sizes.select(*members.columns, "cluster_names", "cluster_numbers")


def patient_identity_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace `<out_dir>/identity_clusters`, from which split or mixed-up records are checked."""
    clusters = cluster_identities(usable_lines(REGISTER_ROWS.read(spark, data_dir)))
    folder = resolve_output_folder(spark, out_dir, "patient_identity_clusters")
    return overwrite_table(clusters, folder, "identity_clusters")
