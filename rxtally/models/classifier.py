"""Training, persistence and evaluation of binary classifiers."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
)

from rxtally.operators.frames import append_row
from rxtally.sinks.tables import overwrite_table
from rxtally.sinks.versions import Versions

log = logging.getLogger(__name__)

_HASHED_FEATURES = 2**16

# Training stops when the relative loss improvement is below the tolerance, or at the iteration cap.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100

# Each task returns a full gradient per iteration, so it needs enough rows to amortize that cost.
_EXAMPLES_PER_TASK = 25_000

# Precision of the Gaussian (L2) prior on each coefficient; shrinks rare categories toward the mean.
_PRIOR_PRECISION = 4.0

# Probabilities are rounded to this many decimals when computing ROC AUC.
_ROC_DECIMALS = 4


def train_classifier(
    examples: DataFrame, label: str, features: Sequence[str], out_dir: str
) -> str:
    """Fit a logistic regression, publish it as a version of `<out_dir>/model`, and return its path.

    String features are treated as categorical and numeric features are used as is. Categories are
    hashed, so the model has a fixed size and accepts nulls and unseen values.
    """
    labelled = examples.select(*features, col(label).cast("double").alias("label"))
    # Add one featureless example per class so that an empty training set predicts 0.5.
    smoothed = append_row(append_row(labelled, label=0.0), label=1.0)
    num_examples = smoothed.count()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
    )
    with Versions(examples.sparkSession, f"{out_dir}/model").publish() as path:
        training_df = smoothed.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
        model = Pipeline(stages=[hasher, regression]).fit(training_df)
        model.save(path)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        log.warning("The model in %s was still improving when training ended", path)
    return path


def score(examples: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add a saved model's positive-class probability as `output_col`."""
    scored = PipelineModel.load(model_path).transform(examples)
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_predictions(scored: DataFrame, label: str, probability: str) -> DataFrame:
    """Summarize the labelled rows as `rows`, `actual_share`, `mean_probability` and `roc_area`."""
    labelled = scored.filter(isnotnull(label))
    counts = labelled.groupBy(F.round(probability, _ROC_DECIMALS).alias("at")).agg(
        count_if(label).cast("double").alias("yes"),
        count_if(~col(label)).cast("double").alias("no"),
        F.sum(probability).alias("expected"),
    )
    # ROC AUC is the fraction of (positive, negative) pairs ranked correctly; ties count as half.
    concordant_pairs = aggregate(
        sort_array(collect_list(struct("at", "yes", "no"))),
        _roc_counts_struct(lit(0.0), lit(0.0)),
        lambda acc, x: _roc_counts_struct(
            acc["no"] + x["no"], acc["pairs"] + x["yes"] * (acc["no"] + x["no"] / 2)
        ),
    )["pairs"]
    positives, negatives = F.sum("yes"), F.sum("no")
    return counts.agg(
        coalesce(positives + negatives, lit(0)).cast("long").alias("rows"),
        (positives / (positives + negatives)).alias("actual_share"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        try_divide(concordant_pairs, positives * negatives).alias("roc_area"),
    )


def train_and_score_holdout(
    examples: DataFrame,
    is_held_out: Column,
    label: str,
    features: Sequence[str],
    probability: str,
    out_dir: str,
) -> DataFrame:
    """Train on the labelled rows outside the holdout set, then score the holdout set.

    Writes the `model`, the `scores` from the saved model, and their `quality` metrics to `out_dir`.
    `examples` is scanned several times, so it should be materialized or cheap to recompute.
    """
    model_path = train_classifier(
        examples.filter(~is_held_out & isnotnull(label)), label, features, out_dir
    )
    scores = overwrite_table(
        score(examples.filter(is_held_out), model_path, probability), out_dir, "scores"
    )
    overwrite_table(
        evaluate_predictions(scores, label, probability), out_dir, "quality"
    )
    return scores


def _roc_counts_struct(negatives: Column, concordant_pairs: Column) -> Column:
    return struct(negatives.alias("no"), concordant_pairs.alias("pairs"))
