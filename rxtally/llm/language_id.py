"""Language identification by cross-entropy under one character n-gram model per language.

Spark counts the n-grams of all labelled documents. The rejection threshold is calibrated on a 10%
holdout set, scored by models trained on the remaining documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    log2,
    map_from_entries,
    pmod,
    struct,
    when,
    xxhash64,
)

from rxtally.llm.arrays import to_struct_array, reduce_rows
from rxtally.llm.columns import (
    limit_arrow_batch_size,
    map_texts,
    text_chunk_slices,
    with_struct_fields,
)
from rxtally.llm.kneser_ney import (
    ORDER,
    CharacterNgrams,
    Level,
    compute_surprisals,
    with_lower_orders,
)
from rxtally.storage import reliable_checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
FALSE_REJECTION_RATE = 0.001

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, cross_entropy double, n_read bigint"
_CALIBRATION_FOLDS = 10
# Minimum rejection margin in bits per character, even if the calibration texts barely vary.
_MIN_MARGIN = 0.5
# Text length in characters at which sampling noise affects cross-entropy as much as topic does.
_NOISE_LENGTH_SCALE = 50
# Adjacent characters are strongly correlated, so apply temperature scaling to their likelihoods.
_TEMPERATURE = 2
_BINS_PER_BIT = 32


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and baseline cross-entropies, plus the margin for rejecting a text."""

    languages: list[str]
    models: list[list[Level]]
    usual_entropy: np.ndarray
    margin: float

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        ngrams = CharacterNgrams(texts)
        lengths = np.diff(ngrams.bounds)
        entropies = self._cross_entropies(ngrams)
        best_indices = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        is_scorable = ngrams.has_letter & bool(self.languages)
        threshold = np.append(self.usual_entropy, 0)[
            best_indices
        ] + self.margin * _length_noise_scale(lengths)
        # Treat "unknown language" as an extra class whose cross-entropy is the rejection threshold.
        logits = (
            (min_entropy - np.vstack([entropies, threshold])) * lengths / _TEMPERATURE
        )
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        return to_struct_array(
            lang_pred=labels.take(
                np.where(is_scorable, best_indices, len(self.languages))
            ),
            score=np.exp2(-np.logaddexp2.reduce(logits)) * is_scorable,
            rejected=~is_scorable | (min_entropy > threshold),
            cross_entropy=pa.array(min_entropy, mask=~is_scorable),
            n_read=lengths,
        )

    def _cross_entropies(self, ngrams: CharacterNgrams) -> np.ndarray:
        encoded = pa.array(ngrams.grams).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        surprisals = compute_surprisals(self.models, encoded.dictionary.to_numpy())
        totals = [
            reduce_rows(np.add, bits[ngram_indices], ngrams.bounds)
            for bits in surprisals
        ]
        return np.array(totals or [np.zeros(len(ngrams.has_letter))]) / np.diff(
            ngrams.bounds
        ).clip(1)


def fit_language_models(
    docs: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_grams: int | None = None,
) -> LanguageModels:
    """Train one model per language on the full `text` of every row with a non-null `lang`.

    `false_rejection_rate` is an approximate upper bound on the fraction of such texts that will be
    rejected. By default the models keep every n-gram, so they grow with the corpus and must fit in
    memory on the driver and in each task. Set `max_grams` to prune them: the budget is split evenly
    across languages and orders, each keeps its most frequent n-grams, and the pruned probability
    mass goes to the lower orders. Raises `ValueError` for more than `MAX_LANGUAGES` languages.

    Rows with no language or no letters do not contribute, duplicate rows are counted each time, and
    other columns are ignored. If there are no languages, every text is classified as undetermined.
    """
    limit_arrow_batch_size(docs.sparkSession)
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    labelled_df = labelled_df.withColumn("is_aside", is_holdout)
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, is_aside boolean, gram long, n long"
    )
    scopes = when(col("is_aside"), lit(["all"])).otherwise(lit(["all", "rest"]))
    grouped_counts = partial_counts_df.withColumn("scope", explode(scopes)).groupBy(
        "scope", "lang", "gram"
    )
    highest_order_df = reliable_checkpoint(
        grouped_counts.agg(F.sum("n").alias("count"))
    )
    models = _collect_models(
        reliable_checkpoint(with_lower_orders(highest_order_df, ["scope", "lang"])),
        max_grams,
    )
    predictions_df = identify_languages(labelled_df.where("is_aside"), models["rest"])
    return _calibrate_models(models["all"], predictions_df, false_rejection_rate)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Score each full `text` against every language model, without a shuffle. Adds:

    - `lang_pred`, the language with the lowest `cross_entropy`, in bits per character over `n_read`
      characters; ties are broken alphabetically;
    - `rejected`, whether that cross-entropy exceeds the language's length-adjusted threshold;
    - `score`, its posterior from 0 to 1 against the other languages and an unknown-language class.

    A text that is null or has no letters is labelled `und`, scores 0 and is rejected. Duplicate
    rows get identical results. Other columns are preserved unless their names collide with the
    added columns.
    """
    return with_struct_fields(
        docs, map_texts(models.identify, "text", _PREDICTION_SCHEMA)
    )


def drop_rejected_documents(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, unchanged."""
    return docs.where(
        ~map_texts(models.identify, "text", _PREDICTION_SCHEMA)["rejected"]
    )


def _length_noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISE_LENGTH_SCALE / np.maximum(lengths, 1))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = (
            pa.table(batch)
            .drop_columns("text")
            .append_column("row", [np.arange(len(batch))])
        )
        for group in (
            keys.group_by(["lang", "is_aside"]).aggregate([("row", "list")]).to_pylist()
        ):
            texts = batch["text"].take(group.pop("row_list"))
            for chunk in text_chunk_slices(texts):
                ngrams = pa.array(CharacterNgrams(texts[chunk]).grams.view(np.int64))
                distinct_ngrams, counts = ngrams.value_counts().flatten()
                key_columns = {
                    name: pa.repeat(value, len(counts)) for name, value in group.items()
                }
                yield pa.record_batch(
                    {**key_columns, "gram": distinct_ngrams, "n": counts}
                )


def _collect_models(
    counts_df: DataFrame, max_grams: int | None
) -> dict[str, LanguageModels]:
    """Collect uncalibrated models for the full dataset (`all`) and the training split (`rest`)."""
    level_cols = ["scope", "lang", "order"]
    # Bucket counts on a log2 scale: band 0 holds n-grams with count 1, band 1 those with count 2.
    banded_df = counts_df.withColumn("band", ceil(log2("count")))
    histogram = map_from_entries(collect_list(struct("band", "count")))
    max_levels = 2 * ORDER * MAX_LANGUAGES
    level_rows = (
        banded_df.groupBy(*level_cols, "band")
        .count()
        .groupBy(level_cols)
        .agg(histogram)
        .head(max_levels + 1)
    )
    if len(level_rows) > max_levels:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    retained_df = banded_df
    if max_grams is not None:
        level_budget = max_grams // max(
            sum(row.scope == "all" for row in level_rows), 1
        )
        cutoffs = [
            {**row.asDict(), "cut": _min_band_within_budget(row[-1], level_budget)}
            for row in level_rows
        ]
        column_types = {
            "scope": pa.string(),
            "lang": pa.string(),
            "order": pa.int32(),
            "cut": pa.int32(),
        }
        cutoffs = counts_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(cutoffs, pa.schema(column_types))
        )
        retained_df = banded_df.join(broadcast(cutoffs), level_cols).where(
            "band >= cut"
        )
    ngrams = retained_df.select(*level_cols, "gram", "count", "total").toArrow()
    ngrams = ngrams.to_pandas(strings_to_categorical=True)
    indices_by_level = ngrams.groupby(level_cols, observed=True).indices
    models_by_scope = {"all": defaultdict(list), "rest": defaultdict(list)}
    for scope, lang, order, band_counts in sorted(level_rows):
        level_ngrams = ngrams.iloc[indices_by_level.get((scope, lang, order), [])]
        n_singletons = band_counts.get(0, 0)
        n_doubletons = band_counts.get(1, 0)
        columns = (
            level_ngrams["gram"].to_numpy().view(np.uint64),
            level_ngrams["count"].values,
            level_ngrams["total"].values,
        )
        models_by_scope[scope][lang].append(
            Level.of(
                order,
                *columns,
                (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2),
            )
        )
    return {
        scope: LanguageModels(
            list(models), list(models.values()), np.full(len(models), 1e3), 0
        )
        for scope, models in models_by_scope.items()
    }


def _min_band_within_budget(band_counts: dict[int, int], budget: int) -> int:
    for band in sorted(band_counts, reverse=True):
        budget -= band_counts[band]
        if budget < 0:
            return band + 1
    return 0


def _calibrate_models(
    models: LanguageModels, predictions_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Set each language's baseline entropy to its median, and the margin to a quantile of the excess.

    Only a histogram of the holdout predictions is collected to the driver. A language with no
    correctly classified holdout texts never rejects a text.
    """
    entropy_bin = F.round(col("cross_entropy") * _BINS_PER_BIT) / _BINS_PER_BIT
    length_bin = F.pow(2, F.round(log2("n_read")))
    histogram = predictions_df.where(
        "lang_pred = lang AND cross_entropy IS NOT NULL"
    ).groupBy("lang", entropy_bin.alias("entropy"), length_bin.alias("length"))
    histogram = histogram.count().toArrow()
    lang_indices = pc.index_in(
        histogram["lang"], pa.array(models.languages, pa.string())
    ).to_numpy()
    entropies, lengths, counts = (
        histogram[name].to_numpy() for name in ("entropy", "length", "count")
    )
    if not len(histogram):
        return models
    baselines = models.usual_entropy.copy()
    for lang_index in np.unique(lang_indices):
        baselines[lang_index] = _weighted_quantile(
            entropies[lang_indices == lang_index],
            counts[lang_indices == lang_index],
            0.5,
        )
    excess = (entropies - baselines[lang_indices]) / _length_noise_scale(lengths)
    margin = max(
        _weighted_quantile(excess, counts, 1 - false_rejection_rate), _MIN_MARGIN
    )
    return replace(models, usual_entropy=baselines, margin=margin)


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return float(np.quantile(values, quantile, weights=weights, method="inverted_cdf"))
