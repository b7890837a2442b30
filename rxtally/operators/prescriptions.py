"""Parse prescription lines and aggregate them into visits, the unit that the indicator counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from rxtally.functions.dates import parse_day
from rxtally.functions.names import normalize_register_patient
from rxtally.operators.frames import with_columns_no_pushdown
from rxtally.operators.grouping import first_row_per_group

# Visits are keyed by the raw date string; `day` is derived from `issued_raw`.
VISIT_KEY = ["patient", "day", "department", "issued_raw"]


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Add `patient` and `day`, each null if its raw value cannot be parsed."""
    return with_columns_no_pushdown(
        raw_df,
        day=parse_day("issued_raw"),
        patient=normalize_register_patient("patient_raw"),
    )


def usable_lines(raw_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have a patient and a valid date."""
    non_null_df = raw_df.filter(isnotnull("patient_raw") & isnotnull("issued_raw"))
    return parse_lines(non_null_df).filter(isnotnull("day"))


def validate_lines(raw_df: DataFrame) -> DataFrame:
    """Parse all lines and add a rejection `reason` to those that `usable_lines` drops."""
    reason = (
        when(isnull("patient_raw"), "no_patient")
        .when(isnull("issued_raw"), "no_date")
        .when(isnull("day"), "bad_date")
    )
    parsed_df = with_columns_no_pushdown(raw_df, day=parse_day("issued_raw"))
    return parsed_df.withColumns(
        {"patient": normalize_register_patient("patient_raw"), "reason": reason}
    )


def aggregate_visits(lines_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate to the first line per department, patient and raw date string.

    A patient-day counts twice if two departments prescribed, or if the date appears in two formats.
    """
    return first_row_per_group(lines_df, VISIT_KEY, **aggregations)


def finished(df: DataFrame, today: date) -> DataFrame:
    """Return rows dated before `today`, with no lower bound."""
    return df.filter(col("day") < today)


def unfinished(df: DataFrame, today: date) -> DataFrame:
    """Return rows dated `today` or later, which staff can still correct."""
    return df.filter(col("day") >= today)
