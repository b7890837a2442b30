"""Bootstrap confidence intervals for each division's compliance rate."""

import zlib
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rxtally.functions.indicator import division_of
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import count_compliance
from rxtally.rules import DEFAULT_RUN_DATE

_SCHEMA = (
    "division string, patients bigint, rate double, rate_low double, rate_high double"
)


def bootstrap_rates(
    verdicts: DataFrame, confidence: float = 0.95, replicates: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute percentile intervals per division with a cluster bootstrap over patients.

    Patients with the same total and compliant visit counts are interchangeable. Spark aggregates
    each division to the number of patients per pair of counts, and a multinomial sample from that
    small frequency table is equivalent to resampling all its patients with replacement.
    """

    def bootstrap_division(frequencies: pd.DataFrame) -> pd.DataFrame:
        division = frequencies["division"].iloc[0]
        ordered = frequencies.sort_values(["total", "compliant"])
        visit_counts = ordered[["compliant", "total"]].to_numpy()
        patient_counts = ordered["patients"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32(division.encode())])
        num_patients = patient_counts.sum()
        probs = patient_counts / patient_counts.sum()
        samples = np.array(
            [
                rng.multinomial(num_patients, probs) @ visit_counts
                for _ in range(replicates)
            ]
        )
        tail = (1 - confidence) / 2
        low, high = np.quantile(samples[:, 0] / samples[:, 1], [tail, 1 - tail])
        compliant, total = patient_counts @ visit_counts
        return pd.DataFrame([(division, num_patients, compliant / total, low, high)])

    return (
        count_compliance(verdicts, division_of("unit").alias("division"), "patient")
        .groupBy("division", "total", "compliant")
        .agg(count("*").alias("patients"))
        .groupBy("division")
        .applyInPandas(bootstrap_division, _SCHEMA)
    )


def indicator_confidence_intervals(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a 95% confidence interval per division rate, to show whether its points are robust."""
    return bootstrap_rates(Reconciliation.load(spark, data_dir, today).verdicts)
