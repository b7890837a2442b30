"""Classifier that predicts whether two names refer to one person, trained on clerks' reviews."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    concat_ws,
    get,
    levenshtein,
    size,
    sort_array,
    split,
    transform,
    when,
)

from rxtally.functions.names import loose_name
from rxtally.models.classifier import train_and_score_holdout
from rxtally.operators.frames import repartition_if_few_splits, with_columns_no_pushdown
from rxtally.periods import month_to_date
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.tables import NAME_REVIEWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder

_NAME_PARTS = ("surname", "given_name", "patronymic")
NAME_FEATURES = (*_NAME_PARTS, "conflicts", "unexplained_words", "pattern")


def with_name_features(
    pairs: DataFrame, booking_name: Column, register_name: Column
) -> DataFrame:
    """Add `NAME_FEATURES` comparing two names normalized with `loose_name`.

    Each part of the booking name is compared with every word of the register name, so word order
    does not matter.
    """
    tokenized = with_columns_no_pushdown(
        pairs,
        booked_words=split(booking_name, " "),
        registered_words=split(register_name, " "),
    )
    booking_words = col("booked_words")
    register_words = col("registered_words")
    part_features = {
        part: _word_agreement(get(booking_words, i), register_words, i)
        for i, part in enumerate(_NAME_PARTS)
    }
    unmatched_words = F.filter(
        register_words,
        lambda word: _word_agreement(word, booking_words, 0) == "different",
    )
    conflicts = F.filter(
        array(*_NAME_PARTS), lambda agreement: agreement == "different"
    )
    summary_features = {
        "conflicts": size(conflicts).cast("string"),
        "unexplained_words": size(unmatched_words).cast("string"),
        "pattern": concat_ws("/", *_NAME_PARTS),
    }
    return (
        tokenized.withColumns(part_features)
        .withColumns(summary_features)
        .drop("booked_words", "registered_words")
    )


def build_labelled_pairs(reviews: DataFrame) -> DataFrame:
    """Return the reviewed pairs that have both names, with their features added."""
    pairs = repartition_if_few_splits(reviews, "review_id").dropna(
        subset=["booking_text", "register_name"]
    )
    return with_name_features(
        pairs, loose_name("booking_text"), loose_name("register_name")
    )


def name_match_model(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the current month's name pairs with a model trained on earlier months' reviews."""
    scores = train_and_score_holdout(
        reliable_checkpoint(build_labelled_pairs(NAME_REVIEWS.read(spark, data_dir))),
        is_held_out=col("reviewed_at").cast("date") >= month_to_date(today).first,
        label="same_person",
        features=NAME_FEATURES,
        probability="match_probability",
        out_dir=resolve_output_folder(spark, out_dir, "name_match_model"),
    )
    return scores.select("review_id", "same_person", "match_probability")


def _word_agreement(word: Column, candidates: Column, position: int) -> Column:
    """Return the best agreement level between `candidates` and a word at `position` in its name."""

    def classify_match(candidate: Column) -> Column:
        edit_distance = levenshtein(word, candidate, 2)
        return (
            when(
                (candidate == word.substr(1, 1)) | (word == candidate.substr(1, 1)),
                "1 initial",
            )
            .when(edit_distance < 0, None)
            .when(
                (edit_distance == 1)
                | (_sorted_letters(candidate) == _sorted_letters(word)),
                "2 typo",
            )
            .otherwise("3 similar")
        )

    fallback = when(size(candidates) <= position, "omitted").otherwise("different")
    return (
        when(word.isNull() | (word == ""), "not given")
        .when(array_contains(candidates, word), "equal")
        .otherwise(coalesce(array_min(transform(candidates, classify_match)), fallback))
    )


def _sorted_letters(word: Column) -> Column:
    return sort_array(split(word, ""))
