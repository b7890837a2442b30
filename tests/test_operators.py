"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from rxtally.operators import bookings
from rxtally.operators.components import find_connected_components
from rxtally.operators.grouping import (
    first_row_per_group,
    salted_left_join,
    with_group_min,
)
from rxtally.operators.ordering import with_row_number
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.series import collapse_runs
from rxtally.operators.similarity import find_similar_pairs
from rxtally.plans.identity.wrong_days import pair_nearby_days
from rxtally.plans.insights.breakdowns import (
    ALL_LABEL,
    NO_CATEGORY_LABEL,
    build_compliance_cube,
)
from rxtally.rules import DEFAULT_RUN_DATE
from tests.support import brute_force
from tests.support.costs import stages_run
from tests.support.tables import assert_same_rows, make_df


def test_first_row_per_group_preserves_null_values(spark):
    rows = [
        ("a", 2, 1, "late", "late"),
        ("a", 1, 9, None, "first"),
        (None, 5, 5, "x", None),
    ]
    df = make_df(
        spark, "key string, src_seq int, src_row int, one string, two string", rows
    )
    result = first_row_per_group(df.repartition(3), ["key"], seen=count("*"))
    assert_same_rows(result, [(*rows[1], 2), (*rows[2], 1)])


@pytest.mark.usefixtures("as_if_large")
def test_cube_subtotals_count_distinct_non_null_patients(spark):
    rng = random.Random(5)
    divisions = {"ОСП 1": "ОСП 1", "ОСП 1 Терапия": "ОСП 1", "ЦАОП": "ЦАОП", None: "0"}
    patients = [None, "", *["А"] * 20, *map(str, range(80))]
    days = [None, *(date(2024, 3, day) for day in range(1, 15))]
    values = (
        patients,
        days,
        list(divisions),
        [None, "", "010", "10", ALL_LABEL],
        [True, False],
    )
    rows = [tuple(map(rng.choice, values)) for _ in range(400)] * 2
    groups = defaultdict(list)
    for patient, day, unit, category, compliant in rows:
        category_label = NO_CATEGORY_LABEL if category is None else category
        dimensions = (
            divisions[unit],
            category_label,
            str(day.isoweekday()) if day else ALL_LABEL,
        )
        for key in product(*((value, None) for value in dimensions)):
            groups[key].append((patient, compliant))
    expected = []
    for key, visits in groups.items():
        names, flags = zip(*visits)
        metrics = (
            len(visits),
            sum(flags),
            len(set(names) - {None}),
            sum(flags) / len(visits),
        )
        expected.append(
            (*(ALL_LABEL if value is None else value for value in key), *metrics)
        )
    schema = (
        "patient string, day date, unit string, category_code string, compliant boolean"
    )
    assert_same_rows(build_compliance_cube(make_df(spark, schema, rows)), expected)
    assert build_compliance_cube(make_df(spark, schema, [])).isEmpty()


def test_status_filters_are_disjoint_and_exhaustive(spark, messy):
    feeds = Reconciliation.load(spark, messy, DEFAULT_RUN_DATE)
    df, today = feeds.kept_bookings, feeds.today
    union_df = bookings.get_past_no_shows(df, today).union(
        bookings.exclude_past_no_shows(df, today)
    )
    assert_same_rows(union_df, df)
    assert_same_rows(bookings.first_bookings(df), df)
    assert_same_rows(
        feeds.active, feeds.states.filter("state = 'active'").drop("state")
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), sort_key)
        for sort_key in rng.sample(range(-5000, 5000), 3000)
    ]
    expected = [
        (*row, position)
        for _, group in groupby(sorted(rows), lambda row: row[0])
        for position, row in enumerate(group, 1)
    ]
    df = make_df(spark, "key string, at bigint", rows)
    assert_same_rows(with_row_number(df, ["key"], ["at"]), expected)
    ties_df = with_row_number(df, [], ["key"]).select("position")
    assert_same_rows(ties_df, [(position,) for position in range(1, 3001)])


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", expr("if(id % 3 = 0, id, 1)"))
    with_min_df = with_group_min(df, ["key"], "id", "least")
    lookup_df = df.groupBy("key").agg(F.min("id").alias("least"))
    for result in (with_min_df, salted_left_join(df, lookup_df, ["key"], ["id"])):
        counts_df = result.groupBy(spark_partition_id()).agg(
            count_if(expr("least = key"))
        )
        sizes = [size for _, size in counts_df.collect()]
        assert sum(sizes) == 30_000 and max(sizes) < 9_000


@pytest.mark.usefixtures("as_if_large")
def test_collapse_runs_merges_across_hour_boundaries(spark):
    rng = random.Random(2)
    timelines = {"alone": [(None, None)]}
    for key, (size, repeat_prob) in enumerate(
        [(900, 0.97), (900, 0.5), (60, 0.8), (3, 0), (40, 1)]
    ):
        minutes = sorted(rng.sample(range(3000), size))
        null_prefix = [None] if key % 2 else []
        timestamps = null_prefix + [
            datetime(2024, 3, 30) + timedelta(minutes=m) for m in minutes
        ]
        values = [rng.choice(["a", "b", None])]
        for _ in timestamps[1:]:
            is_repeat = rng.random() < repeat_prob
            values.append(values[-1] if is_repeat else rng.choice(["a", "b", None]))
        timelines[str(key)] = list(zip(timestamps, values))

    expected = []
    for key, events in timelines.items():
        runs = [list(run) for _, run in groupby(events, lambda event: event[1])]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [(None, None)]]), 1
        ):
            expected.append((key, run_number, *run[0], len(run), *next_run[0]))
    events = [
        (key, *event) for key, timeline in timelines.items() for event in timeline
    ]
    df = make_df(spark, "key string, moment timestamp_ntz, mark string", events)
    assert_same_rows(collapse_runs(df, ["key"], "moment", "mark"), expected)


@pytest.mark.parametrize("max_edits, pairs_per_block", [(2, 10**9), (2, 30), (1, 30)])
def test_similar_pairs_match_brute_force_for_any_block_size(
    spark, max_edits, pairs_per_block
):
    rng = random.Random(3)
    alphabet = "ab я\N{PILL}"

    def mutate(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 2, 3, 5, 8, 13, 14)
    ]
    rows = {
        (rng.randrange(2), mutate(rng.choice(base_texts)), rng.random() < 0.6)
        for _ in range(900)
    }
    expected = [
        (block, left, right, brute_force.edit_distance(left, right))
        for block, left, is_left in rows
        for other_block, right, other_is_left in rows
        if block == other_block and is_left and not other_is_left
        if brute_force.edit_distance(left, right) <= max_edits
    ]
    df = make_df(spark, "part int, text string, is_left boolean", sorted(rows))
    assert_same_rows(
        find_similar_pairs(df, ["part"], max_edits, pairs_per_block), expected
    )


def test_similar_pairs_splits_blocks_exceeding_task_limit(spark):
    rng = random.Random(8)
    lefts, rights = (
        {"".join(rng.choices("abcd", k=n)) for _ in range(40)} for n in (6, 7)
    )
    rows = [(text, True) for text in lefts] + [(text, False) for text in rights]
    pairs = [(a, b, brute_force.edit_distance(a, b)) for a in lefts for b in rights]
    result = find_similar_pairs(
        make_df(spark, "text string, is_left boolean", rows), texts_per_task=30
    )
    assert_same_rows(result, [pair for pair in pairs if pair[2] <= 2])


def test_splitting_large_blocks_does_not_increase_shuffle_volume(spark):
    rng = random.Random(9)
    rows = [
        ("".join(rng.choices("abcdefgh", k=12)) + " alike", n % 2 == 0)
        for n in range(600)
    ]
    with stages_run(spark) as stages:
        find_similar_pairs(
            make_df(spark, "text string, is_left boolean", rows)
        ).collect()
    assert (
        len(rows) < sum(stage.shuffleWriteRecords() for stage in stages) < 4 * len(rows)
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    edges = chain + star + random_edges + [(5000, 5000)]
    expected = [
        pair
        for pair in brute_force.connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "one int, other int", edges)), expected
    )


def test_window_based_pairing_matches_greedy_pairing(spark):
    rng = random.Random(5)
    days = defaultdict(set)
    for patient in range(120):
        for offset in rng.sample(range(30), rng.randrange(1, 31)):
            days[rng.random() < 0.5].add(
                (str(patient), date(1969, 12, 20) + timedelta(offset))
            )
    rows = [(*day, prescribed) for prescribed, group in days.items() for day in group]
    df = make_df(
        spark, "patient string, day date, prescribed boolean, cabinet string", rows
    )
    expected = brute_force.greedy_pairs(days[True], days[False])
    assert_same_rows(pair_nearby_days(df).drop("cabinet"), expected)
