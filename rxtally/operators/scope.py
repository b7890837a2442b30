"""Filter the feeds to the days, cabinets and units that a run covers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxtally.functions.dates import parse_day
from rxtally.operators.frames import broadcast_if_small
from rxtally.periods import extract_window
from rxtally.sources.manifest import UNIT_KEY, get_listed_departments, listed_units


def filter_to_extract_window(
    df: DataFrame, raw_date_col: str, today: date
) -> DataFrame:
    """Keep rows whose raw date parses and falls in the week to date, including `today`."""
    return df.filter(parse_day(raw_date_col).isin(extract_window(today).days()))


def filter_to_prescribing_cabinets(df: DataFrame, cabinets_df: DataFrame) -> DataFrame:
    """Keep rows for the cabinets (rooms) designated to issue subsidised prescriptions."""
    prescribing_df = broadcast_if_small(
        cabinets_df.filter(col("prescribing")).select("cabinet")
    )
    return df.join(prescribing_df, "cabinet", "left_semi").select(df.columns)


def filter_to_listed_departments(df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Keep rows for the departments in the manifest, regardless of unit."""
    departments_df = broadcast_if_small(get_listed_departments(manifest_df))
    return df.join(departments_df, "department", "left_semi").select(df.columns)


def with_unit_seq(
    df: DataFrame, manifest_df: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Add `unit_seq`, the unit's manifest position. Drop unlisted units unless `keep_unlisted`."""
    units_df = broadcast_if_small(listed_units(manifest_df))
    joined_df = df.join(units_df, UNIT_KEY, "left" if keep_unlisted else "inner")
    return joined_df.select(*df.columns, "unit_seq")
