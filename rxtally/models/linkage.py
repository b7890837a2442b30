"""Record linkage of booking cards to insured persons, and the indicator recomputed from the links.

A name is a poor join key: typos split one person and namesakes merge two. Instead, blocking
generates a candidate pair wherever some key uniquely matches a person to a card. Each pair is then
scored with Fellegi-Sunter (1969) style log odds from three kinds of evidence:

* name similarity, from a model trained on the clerks' review labels;
* the card's booked days on which the person did, or did not, receive a prescription;
* the affinity between the card's cabinet and the person's unit.

The last two are calibrated on anchors: pairs whose name is unique in both feeds.

Each feed is shuffled once, into buckets by card or by person, so later per-card and per-person
operations need no further shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    mode,
    pmod,
    row_number,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from rxtally.functions.indicator import unit_percent
from rxtally.functions.names import (
    booking_patient,
    card_number,
    insurance_number,
    loose_name,
    normalize_register_patient,
)
from rxtally.models.classifier import score, train_classifier
from rxtally.models.name_match import (
    NAME_FEATURES,
    build_labelled_pairs,
    with_name_features,
)
from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    get_active_bookings,
    drop_subtotal_rows,
    first_bookings,
    parse_bookings,
)
from rxtally.operators.buckets import Buckets, materialize
from rxtally.operators.frames import broadcast_if_small, union_all
from rxtally.operators.grouping import READ_ORDER, first_row_per_group, with_salt
from rxtally.operators.matching import flag_compliant
from rxtally.operators.prescriptions import VISIT_KEY, finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.similarity import find_similar_pairs
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table
from rxtally.sources.tables import NAME_REVIEWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder, scratch_folder

_PAIR_KEYS = ["card", "person"]
_NAME_COLUMNS = ["card_name", "person_name"]
_BLOCKING_KEYS = ["block", "day"]

# A missing ID is replaced by one of many placeholders, with a prefix that no real ID has.
_PLACEHOLDER_PREFIX = "/"
_PLACEHOLDER_BUCKETS = 100_000

# Smoothing prior: the anchors a unit and cabinet need before their affinity carries much weight.
_AFFINITY_PRIOR = 2.0


@dataclass(frozen=True)
class Sightings:
    """Both feeds, parsed once and deduplicated for linkage and indicator recomputation.

    `bookings` has the first row per card, patient and day; the last two may be null. `visits` has
    the first line of each visit per `person`, the insurance number. A missing card or insurance
    number is replaced by a placeholder that matches nothing and, unlike null, causes no skew.
    """

    bookings: DataFrame
    visits: DataFrame
    today: date
    by_card: Buckets
    folder: str

    @classmethod
    def of(cls, feeds: Reconciliation, folder: str | None = None) -> "Sightings":
        """Deduplicate the feeds into a shared `folder`, also used for later intermediate tables."""
        folder = resolve_output_folder(
            feeds.booking_rows.sparkSession, folder, "sightings"
        )
        card = card_number("patient_raw")
        person = insurance_number("insurance_id")
        by_card = Buckets.to_fit(feeds.booking_rows, "card", card)
        by_person = Buckets.to_fit(feeds.register_rows, "person", person)
        common_cols = (*PATIENT_DAY_KEY, *READ_ORDER, "patient_raw")
        card_rows = parse_bookings(drop_subtotal_rows(feeds.booking_rows))
        card_rows = card_rows.select(
            _coalesce_placeholder_id(card).alias("card"),
            *common_cols,
            "cabinet",
            "status",
        )
        person_rows = feeds.lines.select(
            *common_cols,
            _coalesce_placeholder_id(person).alias("person"),
            "department",
            "unit",
            "issued_raw",
        )
        bookings = _get_first_occurrences(
            card_rows, by_card, PATIENT_DAY_KEY, booking_patient("patient_raw")
        )
        visits = _get_first_occurrences(
            person_rows, by_person, VISIT_KEY, normalize_register_patient("patient_raw")
        )
        bookings = by_card.keep(bookings, folder)
        visits = by_person.keep(visits, folder)
        return cls(bookings, visits, feeds.today, by_card, folder)

    def card_days(self) -> DataFrame:
        """Return the first valid booking per card and day."""
        valid_bookings = self.bookings.filter(_has_real_id("card")).dropna(
            subset=PATIENT_DAY_KEY
        )
        return first_row_per_group(valid_bookings, ["card", "day"])

    def person_days(self) -> DataFrame:
        """Return the first prescription line per person and day."""
        return first_row_per_group(
            self.visits.filter(_has_real_id("person")), ["person", "day"]
        )


def link_cards(sightings: Sightings, reviews: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite `<out_dir>/card_links` with each card's `outcome` and best-candidate evidence.

    A card has one owner, so probabilities are normalized over its candidates plus a no-match
    option. It is `linked` to a `person` whose probability exceeds 0.5; a person may own several
    cards. Otherwise the outcome is `unlikely` (no candidate exceeds the threshold), `namesakes`
    (same-name persons cannot be disambiguated), `no_candidate` or `no_usable_booking`.
    """
    labelled_pairs = reliable_checkpoint(
        build_labelled_pairs(reviews).filter(isnotnull("same_person"))
    )
    name_model_path = train_classifier(
        labelled_pairs, "same_person", NAME_FEATURES, out_dir
    )
    cards = _build_activity_profiles(sightings.card_days(), "card", "cabinet")
    persons = _build_activity_profiles(sightings.person_days(), "person", "unit")
    candidates, ambiguous_cards = _generate_candidate_pairs(sightings, cards, persons)
    pairs = _with_activity_profiles(
        _with_name_odds(candidates, name_model_path), cards, persons
    )
    pairs = materialize(pairs, sightings.folder)
    num_days = (
        sightings.visits.filter(_has_real_id("person")).select("day").distinct().count()
    )
    best_candidates = _select_best_candidates(
        sightings.by_card.deal(_with_cabinet_odds(_with_day_odds(pairs, num_days)))
    )

    is_usable = isnotnull("patient") & isnotnull("day")
    card_bookings = sightings.bookings.filter(_has_real_id("card"))
    card_flags = card_bookings.groupBy("card").agg(F.max(is_usable).alias("is_usable"))
    ambiguous_cards = ambiguous_cards.distinct().withColumn("has_namesakes", lit(True))
    card_flags = card_flags.join(ambiguous_cards.hint("merge"), "card", "left")
    is_linked = col("probability") > 0.5
    outcome = (
        when(is_linked, "linked")
        .when(isnotnull("probability"), "unlikely")
        .when(col("has_namesakes"), "namesakes")
        .when(col("is_usable"), "no_candidate")
        .otherwise("no_usable_booking")
    )
    links = card_flags.join(best_candidates.hint("merge"), "card", "left").select(
        "card",
        outcome.alias("outcome"),
        when(is_linked, col("person")).alias("person"),
        *best_candidates.drop(*_PAIR_KEYS).columns,
    )
    return overwrite_table(links, out_dir, "card_links")


def recompute_indicator_by_person(sightings: Sightings, links: DataFrame) -> DataFrame:
    """Return each unit's visit counts and indicator, both by person and by name.

    By person, namesakes count as separate visits and one person's spelling variants count as one.
    A visit with no insurance number on any line falls back to the name. A visit is `gained` if one
    of the person's cards has an active booking that day, and `lost` if the booking it matched by
    name belongs to someone else. Where the links give no evidence, the name-based verdict is kept.
    """
    owners = sightings.by_card.deal(links.select(_PAIR_KEYS).dropna()).hint("merge")
    bookings = sightings.bookings.dropna(subset=PATIENT_DAY_KEY).join(
        owners, "card", "left"
    )
    bookings = bookings.select(
        *PATIENT_DAY_KEY, *READ_ORDER, "status", col("person").alias("owner")
    )
    # Rows are already deduplicated per card, so they are cheaper to shuffle than partial aggregates.
    active_bookings = get_active_bookings(
        first_bookings(bookings.repartition(*PATIENT_DAY_KEY)), sightings.today
    )

    own_bookings = owners.join(
        get_active_bookings(sightings.card_days(), sightings.today), "card", "left"
    )
    booked_days = own_bookings.groupBy("person").agg(
        collect_set("day").alias("own_days")
    )
    visits = finished(sightings.visits, sightings.today).join(
        booked_days.hint("merge"), "person", "left"
    )
    has_own_booking = array_contains("own_days", col("day"))
    is_first_for_person = _is_first_occurrence(
        ["person", "day", "department", "issued_raw"]
    )
    visits = visits.select(
        *VISIT_KEY,
        *READ_ORDER,
        "unit",
        # These two are null without an insurance number and without a linked card, respectively.
        when(_has_real_id("person"), is_first_for_person).alias("is_persons_first"),
        has_own_booking.alias("has_own_booking"),
        # The matched booking's owner matters only for persons with no booking of their own.
        when(
            _has_real_id("person") & ~has_own_booking.eqNullSafe(True), col("person")
        ).alias("unbooked_person"),
    )
    has_no_person_id = (
        count("is_persons_first").over(Window.partitionBy(VISIT_KEY)) == 0
    )
    flagged_visits = flag_compliant(
        visits, active_bookings.hint("merge"), "owner"
    ).withColumns(
        {
            "named": _is_first_occurrence(VISIT_KEY),
            "personal": coalesce("is_persons_first", has_no_person_id),
        }
    )
    is_name_visit, is_person_visit, name_compliant = map(
        col, ("named", "personal", "compliant")
    )
    is_owner_mismatch = (col("owner") != col("unbooked_person")).eqNullSafe(True)
    person_compliant = col("has_own_booking").eqNullSafe(True) | (
        name_compliant & ~is_owner_mismatch
    )
    unit_counts = _count_visits_by_unit(
        flagged_visits.filter(is_name_visit | is_person_visit),
        total_by_name=is_name_visit,
        compliant_by_name=is_name_visit & name_compliant,
        total_by_person=is_person_visit,
        compliant_by_person=is_person_visit & person_compliant,
        linked=is_person_visit & isnotnull("has_own_booking"),
        gained=is_person_visit & person_compliant & ~name_compliant,
        lost=is_person_visit & name_compliant & ~person_compliant,
    )
    return unit_counts.withColumns(
        {
            f"pct_{basis}": unit_percent(
                col(f"compliant_{basis}"), col(f"total_{basis}")
            )
            for basis in ("by_name", "by_person")
        }
    )


def patient_card_links(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the insured person linked to each booking card, or the reason it is unlinked."""
    folder = resolve_output_folder(spark, out_dir, "patient_card_links")
    with scratch_folder(spark) as scratch:
        sightings = Sightings.of(Reconciliation.load(spark, data_dir, today), scratch)
        return link_cards(sightings, NAME_REVIEWS.read(spark, data_dir), folder)


def probabilistic_patient_linkage(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Link cards to insured persons and recompute each unit's indicator by person, not by name."""
    folder = resolve_output_folder(spark, out_dir, "probabilistic_patient_linkage")
    with scratch_folder(spark) as scratch:
        sightings = Sightings.of(Reconciliation.load(spark, data_dir, today), scratch)
        links = link_cards(sightings, NAME_REVIEWS.read(spark, data_dir), folder)
        return reliable_checkpoint(recompute_indicator_by_person(sightings, links))


def _count_visits_by_unit(visits: DataFrame, **conditions: Column) -> DataFrame:
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return visits.groupBy("unit").agg(*counts)


def _is_first_occurrence(keys: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*READ_ORDER)) == 1


def _coalesce_placeholder_id(entity_id: Column) -> Column:
    """Fill null IDs with a placeholder hashed from patient and day, so rows still deduplicate."""
    placeholder = pmod(xxhash64(*PATIENT_DAY_KEY), lit(_PLACEHOLDER_BUCKETS)).cast(
        "string"
    )
    return coalesce(entity_id, concat(lit(_PLACEHOLDER_PREFIX), placeholder))


def _has_real_id(id_col: str) -> Column:
    return ~col(id_col).startswith(_PLACEHOLDER_PREFIX)


def _get_first_occurrences(
    df: DataFrame, buckets: Buckets, keys: Sequence[str], patient: Column
) -> DataFrame:
    """Keep the first row per ID and `keys`, adding a loose `name`. Only the raw name is shuffled."""
    bucketed = buckets.deal(buckets.fold_busy(df, keys).drop("patient"))
    deduplicated = first_row_per_group(
        bucketed.withColumn("patient", patient), [buckets.key, *keys]
    )
    return deduplicated.withColumn("name", loose_name("patient_raw")).drop(
        "patient_raw"
    )


def _build_activity_profiles(
    daily_rows: DataFrame, id_col: str, location_col: str
) -> DataFrame:
    """Return each card or person with its active `days` and most frequent location."""
    top_location = mode(location_col, deterministic=True).alias(location_col)
    # Force a sort-merge join: size estimates from compressed files would broadcast oversized profiles.
    return (
        daily_rows.groupBy(id_col)
        .agg(collect_list("day").alias("days"), top_location)
        .hint("merge")
    )


def _unique_entity_aggs(id_col: str) -> list[Column]:
    """Return aggregates for the group's unique card or person (null if several) and its name."""
    name = F.min(when(isnotnull(id_col), col("name"))).alias(f"{id_col}_name")
    return [when(F.min(id_col) == F.max(id_col), F.min(id_col)).alias(id_col), name]


def _generate_candidate_pairs(
    sightings: Sightings, cards: DataFrame, persons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs with the spellings that matched, and the cards in ambiguous blocks.

    The blocking key is a day plus a name, with or without its patronymic. A card is also added to
    the blocks of names that fuzzy-match its own. A block with one person pairs that person with
    each of its cards. A block with several is split on further evidence, which avoids a cross join
    of namesakes.
    """
    card_days = sightings.card_days().select("card", "name", "day").filter("name != ''")
    person_days = (
        sightings.person_days().select("person", "name", "day").filter("name != ''")
    )
    names = materialize(
        _summarize_names(union_all(card_days, person_days)), sightings.folder
    )
    anchors = names.dropna(subset=_PAIR_KEYS).select(
        *_PAIR_KEYS,
        *(col("name").alias(name_col) for name_col in _NAME_COLUMNS),
        lit(True).alias("is_anchor"),
    )
    spellings = card_days.groupBy("card", "name").agg(collect_list("day").alias("days"))
    fuzzy_matches = spellings.join(
        _find_fuzzy_name_matches(names).hint("merge"), "name"
    )
    fuzzy_matches = fuzzy_matches.filter(array_contains("days", col("day"))).drop(
        "days"
    )
    matches = materialize(
        _match_within_blocks(union_all(card_days, person_days, fuzzy_matches)),
        sightings.folder,
    )

    ambiguous_cards = matches.filter(isnull("person")).select(
        *_BLOCKING_KEYS, "card", "card_name"
    )
    namesakes = matches.filter(isnull("card")).selectExpr(
        *_BLOCKING_KEYS, "person", "person_name AS name"
    )
    anchors_by_unit = (
        anchors.join(cards, "card").join(persons, "person").groupBy("unit")
    )
    top_cabinets = anchors_by_unit.agg(
        mode("cabinet", deterministic=True).alias("cabinet")
    )
    namesakes = namesakes.join(persons, "person").join(
        broadcast_if_small(top_cabinets), "unit", "left"
    )
    matches = matches.withColumn(
        "person_name", coalesce("person_name", "card_name")
    ).drop(*_BLOCKING_KEYS)
    matches = union_all(
        anchors,
        matches,
        _disambiguate_candidates(ambiguous_cards.join(cards, "card"), namesakes),
    )
    candidates = (
        sightings.by_card.deal(matches.dropna(subset=_PAIR_KEYS))
        .groupBy(*_PAIR_KEYS, *_NAME_COLUMNS)
        .agg((count("is_anchor") > 0).alias("is_anchor"))
    )
    return candidates, ambiguous_cards.select("card")


def _summarize_names(daily_rows: DataFrame) -> DataFrame:
    """Return each `name` with its unique card and person, and the days it is in only one feed."""
    booked, prescribed = (
        collect_set(when(isnotnull(id_col), col("day"))) for id_col in _PAIR_KEYS
    )
    return daily_rows.groupBy("name").agg(
        *(_unique_entity_aggs(id_col)[0] for id_col in _PAIR_KEYS),
        array_except(booked, prescribed).alias("only_booked"),
        array_except(prescribed, booked).alias("only_prescribed"),
    )


def _find_fuzzy_name_matches(names: DataFrame) -> DataFrame:
    """Match each booking-only `name` to similar register-only names (`block`) on the same `day`."""
    unmatched = union_all(
        names.selectExpr(
            "explode(only_booked) AS day", "name AS text", "false AS is_left"
        ),
        names.selectExpr(
            "explode(only_prescribed) AS day", "name AS text", "true AS is_left"
        ),
    )
    return find_similar_pairs(unmatched, ["day"]).selectExpr(
        "day", "right AS name", "left AS block"
    )


def _match_within_blocks(daily_rows: DataFrame) -> DataFrame:
    """Pair each card with the only person in each of its blocks.

    For these pairs, `person_name` is null unless it differs from `card_name`. Members of a block
    with several persons are returned unpaired, with their `block` and `day`. An input row goes to
    its explicit `block` if set, otherwise to the blocks of its own name. Both forms of a name share
    a stem, so the row is shuffled only once.
    """
    stem = substring_index(coalesce("block", "name"), " ", 2)
    partitioned = (
        with_salt(daily_rows.withColumn("stem", stem), "stem", "day")
        .drop("stem")
        .repartition("salt")
    )
    name_variants = when(isnull("block"), array_distinct(array("name", stem)))
    members = partitioned.withColumn(
        "block", explode(name_variants.otherwise(array("block")))
    )
    block_window = Window.partitionBy("salt", *_BLOCKING_KEYS)
    members = members.withColumns(
        {
            "first": F.min("person").over(block_window),
            "last": F.max("person").over(block_window),
            "first_name": F.min(when(isnotnull("person"), col("name"))).over(
                block_window
            ),
        }
    )
    return members.filter(
        "first < last OR (first = last AND card IS NOT NULL)"
    ).selectExpr(
        *(f"if(first < last, {key}, NULL) AS {key}" for key in _BLOCKING_KEYS),
        "card",
        "if(first = last, first, person) AS person",
        "if(card IS NULL, NULL, name) AS card_name",
        "if(card IS NULL, name, nullif(first_name, name)) AS person_name",
    )


def _disambiguate_candidates(cards: DataFrame, namesakes: DataFrame) -> DataFrame:
    """Pair each card with any person who is the only one in its block to share a day or cabinet."""
    secondary_key = explode(
        array_append(col("days").cast("array<string>"), col("cabinet"))
    )
    lookup = (
        namesakes.withColumn("clue", secondary_key)
        .groupBy(*_BLOCKING_KEYS, "clue")
        .agg(*_unique_entity_aggs("person"))
    )
    matches = cards.withColumn("clue", secondary_key).join(
        lookup.dropna(), [*_BLOCKING_KEYS, "clue"]
    )
    return matches.select(*_PAIR_KEYS, *_NAME_COLUMNS)


def _select_best_candidates(scored_pairs: DataFrame) -> DataFrame:
    card_window = Window.partitionBy("card")
    log_odds = col("log_odds")
    # Subtract the card's maximum log odds so that many shared days cannot overflow exp().
    odds = exp(log_odds - col("best"))
    no_match_odds = exp(-col("best"))
    return (
        scored_pairs.withColumn("log_odds", expr("name_odds + day_odds + cabinet_odds"))
        .withColumn("best", greatest(F.max(log_odds).over(card_window), lit(0.0)))
        .withColumn(
            "probability", odds / (no_match_odds + F.sum(odds).over(card_window))
        )
        .withColumn(
            "place", row_number().over(card_window.orderBy(log_odds.desc(), "person"))
        )
        .filter("place = 1")
        .select(
            *_PAIR_KEYS, *_NAME_COLUMNS, "booked_days", "shared_days", "probability"
        )
    )


def _with_name_odds(candidates: DataFrame, name_model_path: str) -> DataFrame:
    """Return one row per pair, with its highest-scoring spellings and their log odds."""
    featurized = with_name_features(candidates, col("card_name"), col("person_name"))
    best = F.max(struct("chance", "card_name", "person_name"))
    return (
        score(featurized, name_model_path, "chance")
        .groupBy(_PAIR_KEYS)
        .agg(
            best["card_name"].alias("card_name"),
            best["person_name"].alias("person_name"),
            (log(best["chance"]) - log1p(-best["chance"])).alias("name_odds"),
            bool_or("is_anchor").alias("is_anchor"),
        )
    )


def _with_activity_profiles(
    pairs: DataFrame, cards: DataFrame, persons: DataFrame
) -> DataFrame:
    """Add booked, prescribed and shared day counts, and each side's most frequent location."""
    day_counts = {
        "booked_days": size("card_days"),
        "prescribed_days": size("person_days"),
        "shared_days": size(array_intersect("card_days", "person_days")),
    }
    return (
        pairs.join(cards.selectExpr("card", "cabinet", "days AS card_days"), "card")
        .join(persons.selectExpr("person", "unit", "days AS person_days"), "person")
        .withColumns(day_counts)
        .drop("card_days", "person_days")
    )


def _with_day_odds(pairs: DataFrame, num_days: int) -> DataFrame:
    """Add `day_odds`, the log-likelihood ratio of the overlap of booked and prescribed days."""
    anchors = pairs.filter("is_anchor")
    total_shared, total_booked = (
        anchors.agg(F.sum("shared_days"), F.sum("booked_days")).fillna(0).first()
    )
    m_prob = lit((total_shared + 1) / (total_booked + 2))
    u_prob = least(col("prescribed_days") / (num_days + 1), m_prob)
    agree_weight = log(m_prob / u_prob)
    disagree_weight = log((1 - m_prob) / (1 - u_prob))
    log_odds = (
        col("shared_days") * agree_weight
        + expr("booked_days - shared_days") * disagree_weight
    )
    return pairs.withColumn("day_odds", log_odds)


def _with_cabinet_odds(pairs: DataFrame) -> DataFrame:
    """Add `cabinet_odds`, the log ratio of observed to expected anchors for the unit and cabinet."""
    anchor_counts = pairs.filter("is_anchor").groupBy("unit", "cabinet").count()
    observed = reliable_checkpoint(
        anchor_counts.dropna().withColumnRenamed("count", "seen")
    )
    total_anchors = observed.agg(F.sum("seen")).first()[0] or 1
    unit_totals = observed.groupBy("unit").agg(F.sum("seen").alias("unit_seen"))
    cabinet_totals = observed.groupBy("cabinet").agg(
        F.sum("seen").alias("cabinet_seen")
    )
    expected = col("unit_seen").cast("double") * col("cabinet_seen") / total_anchors
    affinity = (coalesce("seen", lit(0)) + _AFFINITY_PRIOR) / (
        expected + _AFFINITY_PRIOR
    )
    return (
        pairs.join(broadcast_if_small(unit_totals), "unit", "left")
        .join(broadcast_if_small(cabinet_totals), "cabinet", "left")
        .join(broadcast_if_small(observed), ["unit", "cabinet"], "left")
        .withColumn("cabinet_odds", coalesce(log(affinity), lit(0.0)))
    )
