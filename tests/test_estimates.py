"""Test that sketches and samples stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, when

from rxtally.operators.reconciliation import Reconciliation
from rxtally.plans.insights.breakdowns import (
    approx_distinct_patients,
    audit_sample,
    sample_strata,
)
from rxtally.plans.insights.patients import approx_visit_gap_quantiles
from rxtally.plans.quality.values import (
    MONITORED_COLUMNS,
    approx_frequent_values,
    find_heavy_hitters,
    profile_feed_columns,
)
from rxtally.rules import DEFAULT_RUN_DATE
from tests.support.tables import Checker, assert_same_rows, collect_sorted


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profiles(spark, data_dir):
    checker = Checker(data_dir)
    profiles = collect_sorted(profile_feed_columns(spark, data_dir))
    assert Counter(feed for feed, *_ in profiles) == {"booking": 5, "register": 10}
    for feed, column, *counts, approx_distinct in profiles:
        [(*exact_counts, exact_distinct)] = checker.select(
            f"""SELECT count(*), count(*) - count(cell), count(*) FILTER (trim(cell, ' ') = ''),
                       max(length(cell)), count(DISTINCT cell)
                FROM (SELECT {column} AS cell FROM {feed}_rows)"""
        )
        assert counts == exact_counts and is_close(approx_distinct, exact_distinct)


def test_frequent_values(spark, data_dir):
    checker = Checker(data_dir)
    expected = [
        row
        for column in MONITORED_COLUMNS
        for row in checker.select(
            f"""SELECT '{column}', upper({column}), count(*) FROM register_rows
                WHERE {column} IS NOT NULL GROUP BY 2
                HAVING 500 * count(*) >= (SELECT count({column}) FROM register_rows)"""
        )
    ]
    assert_same_rows(approx_frequent_values(spark, data_dir), expected)


def test_finds_heavy_hitter_that_occurs_only_at_start_of_input(spark):
    text_col = when(col("id") < 100, "early").otherwise(col("id").cast("string"))
    df = spark.range(50_000, numPartitions=7).select(text_col.alias("text"))
    assert_same_rows(find_heavy_hitters(df, ["text"]), [("text", "EARLY", 100)])


def test_distinct_patients(spark, data_dir):
    exact = (
        Checker(data_dir)
        .with_results("visit_compliance", "unit_divisions")
        .select(
            """SELECT coalesce(division, '(all)'), coalesce(week, '(all)'), count(*),
                  count(DISTINCT patient), count(DISTINCT patient) FILTER (NOT compliant)
           FROM (SELECT *, strftime(date_trunc('week', day), '%Y-%m-%d') AS week
                 FROM visit_compliance JOIN unit_divisions USING (unit))
           GROUP BY CUBE (division, week)"""
        )
    )
    estimated = collect_sorted(approx_distinct_patients(spark, data_dir))
    for actual, expected in zip(estimated, collect_sorted(exact), strict=True):
        assert actual[:3] == expected[:3] and all(
            map(is_close, actual[3:], expected[3:])
        )


def test_gap_quantiles(spark, data_dir):
    gaps = (
        Checker(data_dir)
        .with_results("prescription_visits")
        .select("""SELECT category_code, list(gap)
           FROM (SELECT *, day - lag(day) OVER (PARTITION BY patient ORDER BY day) AS gap
                 FROM (SELECT DISTINCT ON (patient, day) * FROM prescription_visits
                       ORDER BY src_seq, src_row))
           WHERE gap IS NOT NULL AND category_code IS NOT NULL
           GROUP BY category_code""")
    )
    estimated = collect_sorted(approx_visit_gap_quantiles(spark, data_dir))
    for (category, count, *quantiles), (expected_category, values) in zip(
        estimated, sorted(gaps), strict=True
    ):
        assert (category, count) == (expected_category, len(values))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert np.mean(np.array(values) <= value) >= probability - 0.005
            assert np.mean(np.array(values) < value) <= probability + 0.005


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    strata = defaultdict(list)
    for visit in (
        Checker(data_dir)
        .with_results("visit_compliance")
        .select(
            "SELECT src_seq, src_row, unit, compliant, patient, day FROM visit_compliance ORDER BY 1, 2"
        )
    ):
        strata[visit[2:4]].append(visit)
    sample = collect_sorted(audit_sample(spark, data_dir))

    assert Counter(row[2:4] for row in set(sample)) == {
        stratum: min(20, len(visits)) for stratum, visits in strata.items()
    }
    relative_positions = []
    for *visit, stratum_size, weight in sample:
        visits = strata[tuple(visit[2:4])]
        assert (stratum_size, weight) == (
            len(visits),
            len(visits) / min(20, len(visits)),
        )
        relative_positions.append((visits.index(tuple(visit)) + 0.5) / stratum_size)
    assert 0.45 < np.mean(relative_positions) < 0.55
    compliance_df = Reconciliation.load(spark, data_dir, DEFAULT_RUN_DATE).verdicts
    assert_same_rows(sample_strata(compliance_df.repartition(5)), sample)
