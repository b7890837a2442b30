"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels, taken from annotated spans where available. When only
document-level labels exist, the words of a toxic document are weakly labelled using cues: words and
prefixes that occur in toxic documents far more often than expected by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from rxtally.llm.arrays import to_struct_array, group_values_by_row, reduce_rows
from rxtally.llm.columns import map_texts, with_struct_fields
from rxtally.llm.crf import ChainCRF
from rxtally.llm.sampling import collect_training_sample
from rxtally.llm.shingles import ShingleSets
from rxtally.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 5 << 20

_SCORE_SCHEMA = (
    "score double, predicted int, toxic_words double, "
    "spans array<struct<start: bigint, end: bigint>>"
)
# Prefix lengths, in bytes, used as word features. None means the whole word.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, None)
_FEATURE_BITS = 18
_EPOCHS = 3
# Approximate factor by which a cue multiplies the odds of a toxic label.
_CUE_ODDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic coefficients that map its marginals to a document score."""

    tagger: ChainCRF
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `score_toxicity` output columns for a batch of texts."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        marginals = self.tagger.inside(_extract_features(words), words.bounds)
        expected_counts = reduce_rows(np.add, marginals, words.bounds)
        score = _sigmoid(_document_features(marginals, words.bounds) @ self.calibration)
        score[words.counts() == 0] = 0
        run_starts, run_ends = words.runs(marginals >= 0.5)
        start, stop = words.character_spans(run_starts, run_ends)
        spans = group_values_by_row(
            to_struct_array(start=start, end=stop),
            words.owners()[run_starts],
            len(texts),
        )
        predicted = (score >= 0.5).astype(np.int32)
        return to_struct_array(
            score=score, predicted=predicted, toxic_words=expected_counts, spans=spans
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic` 0 or 1).

    `labels` may also have a `spans` column of toxic code point ranges as (`start`, `end`) structs;
    rows where it is null are weakly labelled using cues. Training samples at most `sample_rows`
    documents and `sample_bytes` of text per class, and drops near-duplicates from the sample.

    Null labels, null ids, empty texts, labels with no matching document and other columns are
    ignored. Duplicate labels count once. If there are no toxic examples, every score is near 0.
    """
    columns = ["doc_id", col("toxic").cast("int"), *({"spans"} & set(labels.columns))]
    valid_labels = labels.select(columns).filter(
        col("toxic").isin(0, 1) & isnotnull("doc_id")
    )
    labels_by_class = [valid_labels.filter(col("toxic") == label) for label in (0, 1)]
    sample = collect_training_sample(
        docs.select("doc_id", "text"), labels_by_class, sample_rows, sample_bytes
    )
    return _fit(
        _drop_near_duplicate_samples(sample),
        valid_labels.agg(avg("toxic")).first()[0] or 0.0,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Tag every word of each `text`, without truncation or a shuffle. Adds these columns:

    - `toxic_words`, the expected number of toxic words (the sum of the marginals);
    - `score`, between 0 and 1, based on the marginals and the text length, and `predicted`, which
      is 1 when the score is at least 0.5;
    - `spans`, the code point ranges of consecutive words with a toxic probability of at least 0.5.

    Null texts and texts with no words score 0. Duplicate rows get identical results. Other columns
    are preserved unless their names collide with the added columns.
    """
    return with_struct_fields(docs, map_texts(model.score, "text", _SCORE_SCHEMA))


def _fit(sample: pa.Table, toxic_rate: float) -> ToxicityModel:
    words = TokenizedTexts(sample["text"].combine_chunks(), NOT_ALPHANUMERIC)
    is_toxic = sample["toxic"].to_numpy() == 1
    tags = _tags_from_cues(words, is_toxic)
    if "spans" in sample.column_names:
        _apply_annotations(tags, words, sample["spans"].to_pylist())
    features = _extract_features(words)
    tagger = ChainCRF.fit(
        features, words.bounds, tags, len(_PREFIX_LENGTHS) << _FEATURE_BITS, _EPOCHS
    )
    doc_features = _document_features(
        tagger.inside(features, words.bounds), words.bounds
    )
    return ToxicityModel(tagger, _calibrate(doc_features, is_toxic, toxic_rate))


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    features = np.empty((len(_PREFIX_LENGTHS), len(words)), np.int32)
    for i, prefix_length in enumerate(_PREFIX_LENGTHS):
        features[i] = (
            words.hashes(prefix_length) >> (64 - _FEATURE_BITS) | i << _FEATURE_BITS
        )
    return features


def _drop_near_duplicate_samples(sample: pa.Table) -> pa.Table:
    """Drop near-duplicates so the words of a heavily duplicated toxic text don't all become cues."""
    words = TokenizedTexts(sample["text"].combine_chunks(), NOT_ALPHANUMERIC)
    labels = sample["toxic"].to_numpy().astype(np.uint64)
    is_first = np.ones(len(sample), bool)
    for minhashes in ShingleSets(words).signatures(3).T:
        _, first_indices, group_ids = np.unique(
            minhashes ^ labels, return_index=True, return_inverse=True
        )
        is_first &= first_indices[group_ids] == np.arange(len(sample))
    return sample.filter(is_first)


def _tags_from_cues(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Tag the words in toxic texts that contain a cue.

    A feature is a cue if its likelihood ratio against chance exceeds the number of features.
    """
    text_indices = words.owners()
    in_toxic_text = is_toxic[text_indices]
    _, first_occurrences = np.unique(
        words.hashes() ^ text_indices.astype(np.uint64), return_index=True
    )
    is_positive = in_toxic_text[first_occurrences]
    base_rate = (is_positive.sum() + 1) / (len(is_positive) + 2)
    cue_rate = _CUE_ODDS * base_rate / (_CUE_ODDS * base_rate + 1 - base_rate)
    weights = np.log(
        np.where(is_positive, cue_rate / base_rate, (1 - cue_rate) / (1 - base_rate))
    )
    has_cue = np.zeros(len(words), bool)
    for prefix_length in _PREFIX_LENGTHS:
        feature_ids = (
            pa.array(words.hashes(prefix_length)).dictionary_encode().indices.to_numpy()
        )
        log_ratio = np.bincount(feature_ids[first_occurrences], weights)
        # A benign word can share a prefix with a toxic one, so longer features override shorter cues.
        has_cue &= (log_ratio > 0)[feature_ids]
        has_cue |= (log_ratio > np.log1p(len(log_ratio)))[feature_ids]
    return has_cue & in_toxic_text


def _apply_annotations(
    tags: np.ndarray, words: TokenizedTexts, annotations: list[list[dict] | None]
) -> None:
    starts, ends = words.character_spans(
        np.arange(len(words)), np.arange(len(words)) + 1
    )
    for text_slice, spans in zip(
        map(slice, words.bounds, words.bounds[1:]), annotations
    ):
        if spans is not None:
            tags[text_slice] = False
            for span in spans:
                tags[text_slice] |= (starts[text_slice] < span["end"]) & (
                    ends[text_slice] > span["start"]
                )


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, and log-scaled sum of squared marginals and length.

    Squaring stops the small per-word probabilities in a long text from accumulating.
    """
    sum_squares = reduce_rows(np.add, marginals**2, offsets)
    lengths = np.diff(offsets)
    return np.column_stack(
        [np.ones(len(lengths)), np.log(sum_squares + 0.1), np.log1p(lengths / 300)]
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, weighting classes to match `toxic_rate`."""
    if not is_toxic.any():
        return np.array([-10.0, 0, 0])
    class_sizes = np.bincount(is_toxic)[is_toxic.astype(int)]
    weights = (
        np.where(is_toxic, toxic_rate, 1 - toxic_rate) * len(is_toxic) / class_sizes
    )
    coefficients = np.zeros(3)
    ridge = np.diag([0.1, 0.1, 1])
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (is_toxic - scores)) - ridge @ coefficients
        hessian = (features.T * weights * scores * (1 - scores)) @ features + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
