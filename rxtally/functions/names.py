"""Expressions that extract and normalize patient identifiers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    pandas_udf,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

# Look-alike letters that get typed interchangeably, and the canonical Cyrillic letter for each.
HOMOGLYPHS = "ЁABCEHKMOPTX"
HOMOGLYPH_REPLACEMENTS = "ЕАВСЕНКМОРТХ"

# Strings containing only Latin and basic Cyrillic characters are already in NFC.
_MAY_BE_DECOMPOSED = r"[^\x{0000}-\x{02FF}\x{0400}-\x{0482}]"


def booking_patient(text: Column | str, upper: bool = True) -> Column:
    """Extract the patient name from `<card> <surname> <given name> <patronymic>, <year>`.

    Splits on every space, so repeated spaces produce empty tokens. Returns null if there are fewer
    than four tokens.
    """
    tokens = split(text, " ", 5)
    surname, given_name, patronymic = (get(tokens, index) for index in (1, 2, 3))
    space = lit(" ")
    name = concat(surname, space, given_name, space, replace(patronymic, lit(",")))
    return F.upper(name) if upper else name


def normalize_register_patient(text: Column | str) -> Column:
    """Uppercase the patient name on a prescription line, without trimming or changing spelling."""
    return F.upper(text)


def loose_name(text: Column | str) -> Column:
    """Normalize a name from either feed for spelling-tolerant matching.

    Ignores differences in card number, birth year, whitespace, Ё and Latin homoglyphs.
    """
    name = F.upper(_normalize_nfc(substring_index(text, ",", 1)))
    return trim(
        regexp_replace(
            translate(name, HOMOGLYPHS, HOMOGLYPH_REPLACEMENTS), "[^А-ЯA-Z]+", " "
        )
    )


def insurance_number(text: Column | str) -> Column:
    """Extract the 11-digit insurance id; null if the digit count is wrong or all are zeros."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return regexp_substr(digits, lit("^(?!0{11})[0-9]{11}$"))


def card_number(text: Column | str) -> Column:
    """Extract the leading card number from a booking string; null if missing or zero."""
    return regexp_substr(text, lit("^0*[1-9][0-9]*(?= )"))


def _normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC.

    Spark has no built-in for this, so the rare strings that may need it go through a pandas UDF.
    """

    @pandas_udf(StringType())
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return coalesce(to_nfc(when(text.rlike(_MAY_BE_DECOMPOSED), text)), text)
