"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections.abc import Hashable, Iterable
from datetime import date
from functools import cache

import numpy as np


@cache
def edit_distance(one: str, other: str, limit: int = 2) -> int:
    """Return the Levenshtein distance, capped at `limit` + 1."""
    if not one or not other or limit < 0:
        return min(len(one) + len(other), limit + 1)
    if one[0] == other[0]:
        return edit_distance(one[1:], other[1:], limit)
    suffix_pairs = ((one[1:], other), (one, other[1:]), (one[1:], other[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def connected_components(groups: Iterable[Iterable[Hashable]]) -> dict:
    """Map each node to the smallest node in its component. Nodes in a group are connected."""
    components: dict[Hashable, set] = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def greedy_pairs(
    visits: set[tuple[str, date]], bookings: set[tuple[str, date]]
) -> list[tuple]:
    """Return (patient, visit date, booking date) matches, chosen greedily by smallest date gap."""
    candidates = sorted(
        (abs((booking_date - visit_date).days), visit_date, booking_date, patient)
        for patient, visit_date in visits
        for booking_patient, booking_date in bookings
        if booking_patient == patient and abs((booking_date - visit_date).days) <= 3
    )
    matched_keys, pairs = set(), []
    for _, visit_date, booking_date, patient in candidates:
        if not {(patient, visit_date), (patient, booking_date)} & matched_keys:
            matched_keys |= {(patient, visit_date), (patient, booking_date)}
            pairs.append((patient, visit_date, booking_date))
    return pairs


def roc_area(labels: Iterable[bool], scores: Iterable[float]) -> float:
    """Return ROC AUC: the share of positive/negative pairs ranked correctly, with ties as 0.5."""
    labels = np.array(list(labels), dtype=bool)
    scores = np.array(list(scores))
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
