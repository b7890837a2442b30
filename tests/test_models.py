"""Test models against exact reference fits or on held-out data."""

import random
from datetime import date, datetime, timedelta
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, when

from rxtally.catalog import catalog
from rxtally.models import (
    case_mix,
    forecast,
    intervals,
    linkage,
    peers,
    risk,
    shrinkage,
)
from rxtally.models.classifier import score
from rxtally.operators.reconciliation import Reconciliation
from rxtally.periods import DateRange
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.versions import Versions
from tests.support.brute_force import roc_area
from tests.support.tables import (
    Checker,
    assert_same_rows,
    make_df,
    make_feed_rows,
    get_physical_plan,
    collect_sorted,
    write_tables,
)

# Per classifier: label column, probability column, minimum ROC AUC, and SQL for the scored rows.
CLASSIFIERS = {
    "no_show_risk_model": (
        "no_show",
        "risk",
        0.60,
        """SELECT patient, day, cabinet, state = 'no_show' FROM booking_states
           WHERE state <> 'void' AND day BETWEEN '2024-03-01' AND '2024-03-27'""",
    ),
    "bypass_risk_model": (
        "bypassed",
        "risk",
        0.65,
        """SELECT src_seq, src_row, unit, NOT compliant FROM visit_compliance
           WHERE day >= '2024-03-01'""",
    ),
    "name_match_model": (
        "same_person",
        "match_probability",
        0.85,
        """SELECT review_id, same_person FROM name_reviews
           WHERE booking_text IS NOT NULL AND register_name IS NOT NULL
             AND reviewed_at >= '2024-03-01'""",
    ),
}


def load_visits(data_dir: str) -> pd.DataFrame:
    checker = Checker(data_dir).with_results("visit_compliance", "unit_divisions")
    return checker.connection.sql(
        "FROM visit_compliance JOIN unit_divisions USING (unit)"
    ).df()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_meets_min_auc_on_held_out_rows(spark, hospital, out_dir, name):
    label_col, probability_col, min_auc, _ = CLASSIFIERS[name]
    scores = (
        catalog()[name](spark, hospital, out_dir=out_dir)
        .dropna(subset=label_col)
        .toPandas()
    )
    auc = roc_area(scores[label_col], scores[probability_col])
    assert auc >= min_auc
    assert scores[probability_col].mean() == pytest.approx(
        scores[label_col].mean(), abs=0.05
    )

    metrics = spark.read.parquet(f"{out_dir}/quality").first()
    assert (metrics.rows, metrics.roc_area) == (
        len(scores),
        pytest.approx(auc, abs=1e-3),
    )
    saved_df = spark.read.parquet(f"{out_dir}/scores")
    saved_model = Versions(spark, f"{out_dir}/model").current()
    assert_same_rows(
        score(saved_df.drop(probability_col), saved_model, probability_col), saved_df
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_scores_all_held_out_rows_in_messy_data(spark, messy, name):
    _, probability_col, _, test_sql = CLASSIFIERS[name]
    scores = catalog()[name](spark, messy)
    expected = (
        Checker(messy)
        .with_results("booking_states", "visit_compliance")
        .select(test_sql)
    )
    assert_same_rows(
        scores.where(col(probability_col).between(0, 1)).drop(probability_col), expected
    )


def test_risk_features_do_not_leak_same_day_or_future_outcomes(spark, messy):
    feeds = Reconciliation.load(spark, messy, DEFAULT_RUN_DATE)
    cutoff = date(2024, 3, 25)
    swapped = when(col("status") == "Явка", "Неявка").when(
        col("status") == "Неявка", "Явка"
    )
    status = coalesce(when(col("day") >= cutoff, swapped), "status")
    modified_df = feeds.bookings.withColumn("status", status).select(
        feeds.booking_rows.columns
    )
    modified_feeds = Reconciliation(modified_df, feeds.register_rows, feeds.today)

    def collect_features(source: Reconciliation) -> list:
        feature_dfs = (
            risk.build_no_show_examples(source.booking_rows, source.today).drop(
                "no_show"
            ),
            risk.build_bypass_examples(source.verdicts).drop("bypassed"),
        )
        return [collect_sorted(df.where(col("day") <= cutoff)) for df in feature_dfs]

    assert collect_features(modified_feeds) == collect_features(feeds)


def test_case_mix_rates_match_dense_fit_on_unaggregated_visits(spark, data_dir):
    visits = load_visits(data_dir).assign(
        weekday=lambda pdf: pdf["day"].dt.weekday, intercept=1
    )
    factors = visits[["unit", "category_code", "weekday", "intercept"]].astype(str)
    design = pd.get_dummies(factors, dtype=float)
    outcome = visits["compliant"].to_numpy(float)
    matrix = design.to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-matrix @ weights))
        hessian = (matrix.T * probs * (1 - probs)) @ matrix + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, matrix.T @ (probs - outcome) + weights)
    base_logits = matrix @ np.where(design.columns.str.startswith("unit_"), 0, weights)
    effects = dict(zip(design.columns, weights))
    expected = [
        (
            unit,
            len(labels),
            labels.mean(),
            np.mean(1 / (1 + np.exp(-base_logits - effects[f"unit_{unit}"]))),
        )
        for unit, labels in visits.groupby("unit")["compliant"]
    ]
    assert_same_rows(case_mix.case_mix_adjusted_rates(spark, data_dir), expected)


def log_likelihood(counts: list[tuple[int, int]], alpha: float, beta: float) -> float:
    def log_beta(a: float, b: float) -> float:
        return lgamma(a) + lgamma(b) - lgamma(a + b)

    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for n, k in counts
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(40, 5), (3, 3), (100, 61), (12, 2), (900, 700), (1, 0)],
        [(100, 30)] * 5,
        [(9, 9), (4, 4)],
        [(20, 20), (30, 0), (25, 0)],
    ],
    ids=["spread", "alike", "all compliant", "all or nothing"],
)
def test_beta_prior_maximizes_likelihood(spark, counts):
    alpha, beta = shrinkage.fit_beta_prior(
        make_df(spark, "total bigint, compliant bigint", counts)
    )
    assert 0.01 - 1e-9 <= min(alpha, beta) and max(alpha, beta) <= 1000 + 1e-9

    def make_grid(value: float) -> np.ndarray:
        candidates = [
            *np.geomspace(0.01, 1000, 30),
            value * 0.999,
            value,
            value * 1.001,
        ]
        return np.clip(candidates, 0.01, 1000)

    grid_max = max(
        log_likelihood(counts, a, b) for a in make_grid(alpha) for b in make_grid(beta)
    )
    assert log_likelihood(counts, alpha, beta) >= grid_max - 1e-8


def test_shrunk_rates_lie_between_observed_rate_and_prior(spark, data_dir):
    visits = load_visits(data_dir)
    counts = visits.groupby(visits["doctor"].str.upper())["compliant"].agg(
        ["size", "sum"]
    )
    result = shrinkage.doctor_rate_shrinkage(spark, data_dir)
    assert_same_rows(result.select("doctor", "total", "compliant"), counts.itertuples())
    for _, total, compliant, prior, shrunk in collect_sorted(result):
        assert min(prior, compliant / total) <= shrunk <= max(prior, compliant / total)


def test_intervals_match_patient_level_bootstrap(spark, data_dir):
    result = collect_sorted(intervals.indicator_confidence_intervals(spark, data_dir))
    divisions = load_visits(data_dir).groupby("division")
    for (name, size, rate, low, high), (division, visits) in zip(
        result, divisions, strict=True
    ):
        patients = (
            visits.groupby("patient")["compliant"].agg(["sum", "size"]).to_numpy()
        )
        assert (name, size, rate) == (
            division,
            len(patients),
            visits["compliant"].mean(),
        )
        resampled = np.random.default_rng(1).choice(patients, (3000, size)).sum(axis=1)
        bounds = np.quantile(
            resampled[:, 0] / resampled[:, 1], [0.008, 0.05, 0.95, 0.992]
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    compliance_df = Reconciliation.load(spark, data_dir, DEFAULT_RUN_DATE).verdicts
    assert_same_rows(intervals.bootstrap_rates(compliance_df.repartition(3)), result)


def test_forecast_outperforms_cabinet_mean_baseline(spark, hospital):
    active = Checker(hospital).result("active_cabinet_bookings")
    demand = active.select(["cabinet", "day"]).to_pandas(date_as_object=False).dropna()
    means = (
        demand[demand["day"].between("2024-01-01", "2024-03-13")]
        .groupby("cabinet")
        .size()
        / 73
    )
    result = forecast.cabinet_demand_forecast(spark, hospital).toPandas()
    assert len(result) == 14 * len(means)
    assert (
        result["actual"].sum()
        == demand["day"].between("2024-03-14", "2024-03-27").sum()
    )
    baseline_error = (result["actual"] - result["cabinet"].map(means)).abs().sum()
    assert (result["actual"] - result["forecast"]).abs().sum() <= 0.8 * baseline_error


def test_forecast_excludes_holidays_and_horizon_from_training(spark):
    train_range = DateRange(date(2024, 1, 1), date(2024, 2, 4))
    weekly = [
        ("101", day) for day in train_range.days() for _ in range(6 - day.weekday())
    ]
    rows = [row for row in weekly if row[1] != date(2024, 1, 30)] + [
        (None, train_range.last)
    ]
    rows += [("101", date(2024, 2, 5))] * 50 + [("новый", date(2024, 2, 6))]
    result = forecast.forecast_demand(
        make_df(spark, "cabinet string, day date", rows), train_range, 7
    )
    expected = [("101", date(2024, 2, 5 + n), 50 * (n == 0), 6.0 - n) for n in range(7)]
    assert_same_rows(result, expected)


def test_peer_group_clustering_converges(spark, data_dir):
    lines = Checker(data_dir).result("usable_lines").to_pandas()
    counts = pd.crosstab(lines["doctor"].str.upper(), lines["drug"].str.upper())
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        peers.doctor_peer_groups(spark, data_dir)
        .toPandas()
        .set_index("doctor")
        .sort_index()
    )

    assert result["line_count"].to_dict() == counts.sum(axis=1).to_dict()
    assert set(result["peer_group"]) == set(range(5))
    centroids = profiles.groupby(result["peer_group"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result["peer_group"])
    assert distances.min(axis=1) == pytest.approx(
        result["distance"].to_numpy(), abs=1e-7
    )
    assert (result["distance"] ** 2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    repartitioned_df = Reconciliation.load(
        spark, data_dir, DEFAULT_RUN_DATE
    ).lines.repartition(3)
    rerun_df = peers.cluster_doctors(repartitioned_df).select("doctor", "peer_group")
    assert_same_rows(rerun_df, result["peer_group"].items())


@pytest.mark.parametrize("profiles", [1, 5])
def test_rare_profiles_form_separate_clusters_among_many_duplicates(spark, profiles):
    drug_ids = [*range(profiles), *[0] * 200]
    lines = [(str(doctor), str(drug)) for doctor, drug in enumerate(drug_ids)]
    result = peers.cluster_doctors(
        make_df(spark, "doctor string, drug string", lines), min_lines=1
    )
    expected = [(group, 0.0) for group in range(profiles)]
    assert_same_rows(result.select("peer_group", "distance").distinct(), expected)


def generate_population(rng: random.Random) -> tuple[dict, dict[str, str]]:
    """Return synthetic patient tables and the ground-truth mapping from card to person.

    Every fifth card has a misspelled name on all its bookings, every seventh omits the patronymic,
    and the last twenty people share their names with the first twenty.
    """

    def random_word() -> str:
        return "".join(
            rng.choice("бвгдзклмнпрст") + rng.choice("аеиоу") for _ in range(4)
        )

    def add_typo(name: str) -> str:
        return name[:3] + "ж" + name[4:]

    names = [f"{random_word()} {random_word()} {random_word()}" for _ in range(130)]
    bookings, lines, person_by_card = [], [], {}
    for person, name in enumerate(names + names[:20], 1):
        person_by_card[str(person)] = f"{person:011d}"
        card_name = add_typo(name) if person % 5 == 0 else name
        card_name = name.rpartition(" ")[0] if person % 7 == 0 else card_name
        for visit_index, offset in enumerate(rng.sample(range(80), 5)):
            day = str(date(2024, 1, 1) + timedelta(offset))
            lines.append((f"ОСП {person % 3}", day, person_by_card[str(person)], name))
            if visit_index:
                bookings.append(
                    (str(person % 3), f"{person} {card_name}, 1950", day, "Явка")
                )
    reviews = [
        (f"1 {name}, 1950", register_name, is_match)
        for name in (
            f"{random_word()} {random_word()} {random_word()}" for _ in range(40)
        )
        for register_name, is_match in (
            (name, True),
            (add_typo(name), True),
            (name.rpartition(" ")[0], True),
            (f"{name.rpartition(' ')[0]} {random_word()}", False),
            (f"{random_word()} {name.partition(' ')[2]}", False),
        )
    ]
    tables = {
        "booking_rows": make_feed_rows("cabinet patient_raw slot_raw status", bookings),
        "register_rows": make_feed_rows(
            "unit issued_raw insurance_id patient_raw", lines
        ),
        "name_reviews": [
            (n, *review, datetime(2024, 2, 1)) for n, review in enumerate(reviews)
        ],
    }
    return tables, person_by_card


def test_linkage_resolves_cards_with_misspelled_or_shared_names(
    spark, tmp_path, out_dir
):
    tables, person_by_card = generate_population(random.Random(6))
    input_dir = write_tables(tmp_path, **tables)
    totals = (
        linkage.probabilistic_patient_linkage(spark, input_dir, out_dir=out_dir)
        .toPandas()
        .sum()
    )
    links = spark.read.parquet(f"{out_dir}/card_links").select("card", "person")
    assert_same_rows(links, person_by_card.items())
    assert (totals["total_by_person"], totals["compliant_by_person"]) == (750, 600)
    assert totals["compliant_by_name"] < 450 and totals["lost"] > 0


def test_namesakes_with_overlapping_visits_are_linked_and_counted_separately(
    spark, tmp_path, out_dir
):
    tables, _ = generate_population(random.Random(6))
    # 901-903 share each visit day with a different namesake; 904 and 905 are indistinguishable.
    days_by_card = {901: (1, 2), 902: (2, 3), 903: (1, 3), 904: (5,), 905: (5,)}
    lines = [
        (f"{day}.1.2024", f"{card:011d}", "Аа Бб Вв")
        for card in days_by_card
        for day in days_by_card[card]
    ]
    bookings = [
        (f"{card} Аа Бб Вв", f"{day}.1.2024")
        for card in (902, 903, 904)
        for day in days_by_card[card]
    ]
    bookings += [("906 Гг Дд Ее", "5.1.2024"), ("907 Гг Дд Ее", "вчера")]
    variant_lines = [
        ("7.1.2024", f"{908:011d}", name) for name in ("Ёж Дд Ее", "Еж Дд Ее")
    ]
    variant_lines += [("7.1.2024", None, name) for name in ("Еж Дд Ее", "Уж Дд Ее")]
    columns = "issued_raw insurance_id patient_raw"
    tables["register_rows"] += make_feed_rows(
        columns, lines, src_seq=2, unit="namesakes"
    )
    tables["register_rows"] += make_feed_rows(
        columns, variant_lines, src_seq=3, unit="respelled"
    )
    tables["booking_rows"] += make_feed_rows(
        "patient_raw slot_raw", bookings, src_seq=2, status="Явка"
    )
    input_dir = write_tables(tmp_path, **tables)
    units_df = linkage.probabilistic_patient_linkage(spark, input_dir, out_dir=out_dir)

    links = spark.read.parquet(f"{out_dir}/card_links").where("int(card) > 900")
    unlinked = {"904": "namesakes", "906": "no_candidate", "907": "no_usable_booking"}
    expected = [(str(card), "linked", f"{card:011d}") for card in (902, 903)]
    expected += [(card, reason, None) for card, reason in unlinked.items()]
    assert_same_rows(links.select("card", "outcome", "person"), expected)
    count_cols = [
        f"{metric}_by_{basis}"
        for basis in ("name", "person")
        for metric in ("total", "compliant")
    ]
    counts_df = units_df.where("unit NOT LIKE 'ОСП%'").select("unit", *count_cols)
    assert_same_rows(counts_df, [("namesakes", 4, 4, 8, 6), ("respelled", 3, 0, 2, 0)])


@pytest.mark.usefixtures("as_if_large")
def test_sightings_are_grouped_by_card_and_person_without_a_shuffle(spark, messy):
    tables_before = spark.catalog.listTables()
    sightings = linkage.Sightings.of(
        Reconciliation.load(spark, messy, DEFAULT_RUN_DATE)
    )
    for days_df in (sightings.card_days(), sightings.person_days()):
        assert "Exchange" not in get_physical_plan(days_df) and not days_df.isEmpty()
    assert spark.catalog.listTables() == tables_before


def test_preaggregating_hot_keys_does_not_change_sightings(
    spark, tmp_path, monkeypatch
):
    days = [f"{n % 5 + 1}.1.2024" for n in range(300)]
    bookings = [(f"{(7, 0, n)[n % 3]} Аа Бб Вв", day) for n, day in enumerate(days)]
    lines = [
        (f"{(7, 0, n)[n % 3]:011d}", "Аа Бб Вв", day) for n, day in enumerate(days)
    ]
    input_dir = write_tables(
        tmp_path,
        booking_rows=make_feed_rows("patient_raw slot_raw", bookings),
        register_rows=make_feed_rows("insurance_id patient_raw issued_raw", lines),
    )
    feeds = Reconciliation.load(spark, input_dir, DEFAULT_RUN_DATE)
    baseline = linkage.Sightings.of(feeds)
    monkeypatch.setattr("rxtally.operators.buckets.ROWS_PER_BUCKET", 50)
    preaggregated = linkage.Sightings.of(feeds)
    assert (baseline.by_card.busy_keys, preaggregated.by_card.busy_keys) == ([], ["7"])
    assert baseline.bookings.count() == baseline.visits.count() == 110
    assert_same_rows(preaggregated.bookings, collect_sorted(baseline.bookings))
    assert_same_rows(preaggregated.visits, collect_sorted(baseline.visits))


def test_links_match_held_out_card_checks(spark, hospital):
    links = linkage.patient_card_links(spark, hospital).toPandas()
    checks = pd.read_parquet(f"{hospital}/card_checks.parquet")
    checks["number"] = checks["insurance_id"].str.replace("[^0-9]", "", regex=True)
    checks = checks[checks["number"].str.fullmatch("(?!0{11})[0-9]{11}", na=False)]
    checked = checks.merge(links[links["outcome"] != "no_usable_booking"], on="card")
    linked = checked[checked["outcome"] == "linked"]
    assert (linked["person"] == linked["number"]).mean() >= 0.95
    assert len(linked) >= 0.85 * len(checked)


def test_linkage_counts_every_visit(spark, messy):
    result = linkage.probabilistic_patient_linkage(spark, messy).where(
        "total_by_name > 0"
    )
    assert_same_rows(
        result.select("unit", "total_by_name", "compliant_by_name", "pct_by_name"),
        collect_sorted(Checker(messy).result("report_unit_compliance")),
    )
