"""Diff the nightly export of the current week against the stored register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from rxtally.operators.frames import broadcast_if_small, repartition_if_few_splits
from rxtally.operators.grouping import READ_ORDER, first_row_per_group
from rxtally.operators.prescriptions import parse_lines
from rxtally.operators.scope import filter_to_extract_window
from rxtally.plans.jobs.loading import STAGED_ORDER, decode_registers, get_staged_lines
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.manifest import UNIT_KEY, read_current_manifest
from rxtally.sources.tables import REGISTER_ROWS, REGISTER_WORKBOOKS
from rxtally.storage import reliable_checkpoint

_PRESCRIPTION_KEY = [*UNIT_KEY, "rx_number"]


def diff_prescriptions(
    stored_df: DataFrame, staged_df: DataFrame, today: date
) -> DataFrame:
    """Return this week's prescriptions `added`, `removed` or `amended` in the staged register.

    Units with no staged lines are skipped: that indicates a failed download, not a deletion.
    """
    new_df = reliable_checkpoint(
        _deduplicate_by_rx_number(staged_df, STAGED_ORDER, today, "new")
    )
    staged_units_df = broadcast_if_small(new_df.select(UNIT_KEY).distinct())
    old_df = _deduplicate_by_rx_number(
        stored_df.join(staged_units_df, UNIT_KEY), READ_ORDER, today, "old"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("amended")
    )
    value_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for name in ("drug", "quantity")
        for side in ("old", "new")
    )
    return (
        old_df.join(new_df, _PRESCRIPTION_KEY, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*_PRESCRIPTION_KEY, change_type.alias("change"), *value_cols)
    )


def register_export_diff(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the prescriptions that differ between the stored register and the nightly export."""
    manifest_df = read_current_manifest(spark, data_dir)
    files_df = REGISTER_WORKBOOKS.read(spark, data_dir).select(
        "file_id", *UNIT_KEY, "content"
    )
    decoded_df = decode_registers(
        repartition_if_few_splits(files_df, "file_id"), manifest_df
    )
    return diff_prescriptions(
        REGISTER_ROWS.read(spark, data_dir), get_staged_lines(decoded_df), today
    )


def _deduplicate_by_rx_number(
    df: DataFrame, order_by: tuple[str, ...], today: date, side: str
) -> DataFrame:
    with_rx_number_df = df.filter(isnotnull("rx_number"))
    lines_df = parse_lines(
        filter_to_extract_window(with_rx_number_df, "issued_raw", today)
    )
    payload = struct("patient", "day", "drug", "quantity").alias(side)
    deduped_df = first_row_per_group(
        lines_df.select(*_PRESCRIPTION_KEY, *order_by, payload),
        _PRESCRIPTION_KEY,
        order_by,
    )
    return deduped_df.drop(*order_by)
