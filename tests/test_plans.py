"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rxtally.catalog import catalog
from rxtally.operators.frames import broadcast_if_small
from rxtally.plans.jobs.loading import decode_bookings
from rxtally.plans.reconciliation.reports import report_unit_compliance
from rxtally.sources.landing import restored_landing
from rxtally.sources.tables import BOOKING_WORKBOOKS
from tests.support.costs import stages_run
from tests.support.tables import get_physical_plan

REPORTS = sorted(name for name in catalog() if name.startswith("report_"))

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_aggregate_before_shuffle(spark, hospital, name):
    plan = get_physical_plan(catalog()[name](spark, hospital))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    scan_stages = [stage for stage in plan.split("Exchange") if "FileScan" in stage]
    assert len(scan_stages) == 2
    assert all("Aggregate" in stage.splitlines()[1] for stage in scan_stages)


def test_unit_compliance_report_prunes_columns_and_avoids_redundant_parsing(
    spark, hospital
):
    plan = get_physical_plan(report_unit_compliance(spark, hospital), "formatted")
    schemas = re.findall("ReadSchema: (.*)", plan)
    scanned_cols = {frozenset(re.findall(r"(\w+):", schema)) for schema in schemas}
    common_cols = {"src_seq", "src_row", "patient_raw"}
    assert scanned_cols == {
        frozenset(common_cols | {"department", "unit", "issued_raw"}),
        frozenset(common_cols | {"site", "slot_raw", "status"}),
    }
    assert "IsNotNull(patient_raw)" in plan
    assert (plan.count("regexp_replace("), plan.count("upper(")) == (2, 2)


def test_only_small_tables_are_broadcast(spark):
    lookup_df = spark.range(100).groupBy((col("id") % 10).alias("id")).count()
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(1000).join(
            broadcast_if_small(lookup_df, max_rows), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            10,
        )


def test_workbook_content_is_not_shuffled(spark, hospital):
    with restored_landing(BOOKING_WORKBOOKS.read(spark, hospital)) as landing:
        post_shuffle, pre_shuffle = get_physical_plan(
            decode_bookings(spark, landing)
        ).split("Exchange")
    assert "content" in post_shuffle and "content" not in pre_shuffle


def test_drilldown_does_not_shuffle_visits_once_per_subtotal(spark, clinic):
    clinic.visits("26.03.2024", 500, 500)
    with stages_run(spark) as stages:
        cube = clinic.run("compliance_drilldown").collect()
    assert [(row.total, row.compliant, row.patients) for row in cube] == [
        (1000, 500, 1000)
    ] * 8
    assert max(stage.shuffleWriteRecords() for stage in stages) == 1000


def test_drilldown_preaggregates_hot_patient_key_before_shuffle(spark, clinic):
    clinic.prescribe(
        "А", *(f"26.03.2024 9:{n // 60:02d}:{n % 60:02d}" for n in range(3000))
    )
    clinic.book("А", "25.03.2024")
    with stages_run(spark) as stages:
        cube = clinic.run("compliance_drilldown").collect()
    assert [(row.total, row.patients) for row in cube] == [(3000, 1)] * 8
    # The hot key's rows are shuffled only twice: to group them into visits and to join bookings.
    assert sum(stage.shuffleWriteRecords() > 100 for stage in stages) == 2


def test_nearest_booking_spreads_hot_patient_key_across_partitions(clinic):
    clinic.prescribe(
        "А", *(f"26.03.2024 9:{n // 60:02d}:{n % 60:02d}" for n in range(3000))
    )
    clinic.book("А", "25.03.2024")
    partition_sizes = (
        clinic.run("nearest_active_booking").groupBy(spark_partition_id()).count()
    )
    total, max_size = partition_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total == 3000 and max_size < 750


def test_aqe_splits_skewed_partition_in_missing_booking_report(spark, clinic):
    clinic.prescribe(
        "А", *(f"28.03.2024 9:{n // 60:02d}:{n % 60:02d}" for n in range(3000))
    )
    clinic.prescribe("Б", "28.03.2024")
    clinic.book("Б", "25.03.2024")
    clinic.book("Б", "26.03.2024")
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    for key in conf_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", 100)
    try:
        partition_sizes = (
            clinic.run("report_missing_booking").rdd.glom().map(len).collect()
        )
    finally:
        for key in conf_keys:
            spark.conf.unset(f"spark.sql.adaptive.{key}")
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 750
