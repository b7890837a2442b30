"""Test fuzzy matches, misdated pairs and identity clusters against brute-force implementations."""

from collections import defaultdict

from rxtally.plans.identity.clusters import patient_identity_clusters
from rxtally.plans.identity.spelling import fuzzy_booking_matches
from rxtally.plans.identity.wrong_days import misdated_booking_pairs
from tests.support import brute_force
from tests.support.tables import Checker, assert_same_rows


def open_cases_and_spare_bookings(data_dir: str) -> tuple[set, dict]:
    checker = Checker(data_dir).with_results(
        "visit_compliance", "attended_without_prescription"
    )
    noncompliant_visits = checker.select(
        "SELECT patient, day FROM visit_compliance WHERE NOT compliant"
    )
    unmatched_bookings = checker.select(
        "SELECT patient, day, cabinet FROM attended_without_prescription"
    )
    return set(noncompliant_visits), {
        (patient, day): cabinet for patient, day, cabinet in unmatched_bookings
    }


def test_fuzzy_matches(spark, data_dir):
    noncompliant_visits, unmatched_bookings = open_cases_and_spare_bookings(data_dir)
    expected = []
    for patient, day in noncompliant_visits:
        same_day_names = (
            name for name, booking_day in unmatched_bookings if booking_day == day
        )
        distances = (
            (brute_force.edit_distance(patient, name), name) for name in same_day_names
        )
        if candidates := [pair for pair in distances if pair[0] <= 2]:
            expected.append((patient, day, *reversed(min(candidates)), len(candidates)))
    assert expected
    assert_same_rows(fuzzy_booking_matches(spark, data_dir), expected)


def test_misdated_pairs(spark, data_dir):
    noncompliant_visits, unmatched_bookings = open_cases_and_spare_bookings(data_dir)
    pairs = brute_force.greedy_pairs(noncompliant_visits, set(unmatched_bookings))
    assert pairs
    expected = [
        (patient, day, booking_day, unmatched_bookings[patient, booking_day])
        for patient, day, booking_day in pairs
    ]
    assert_same_rows(misdated_booking_pairs(spark, data_dir), expected)


def test_identity_clusters(spark, data_dir, out_dir):
    checker = Checker(data_dir).with_results("numbered_lines")
    identities = checker.select(
        "SELECT DISTINCT patient, address, insurance_number FROM numbered_lines"
    )
    linked_numbers = defaultdict(set)
    for patient, address, number in identities:
        linked_numbers[number if address is None else (patient, address)].add(number)
    roots = brute_force.connected_components(linked_numbers.values())
    clusters = defaultdict(set)
    for patient, _, number in identities:
        clusters[roots[number]].add((patient, number))
    expected = [
        (*member, root, *(len(set(column)) for column in zip(*members)))
        for root, members in clusters.items()
        for member in members
    ]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(patient_identity_clusters(spark, data_dir, out_dir), expected)
    assert_same_rows(spark.read.parquet(f"{out_dir}/identity_clusters"), expected)
