"""Normalization rules for the five categorical fields. Each rule expects a trimmed value and matches it exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from blotter.functions.text import strip, title_case

# Placeholders and abbreviations used in the source data, and their canonical values.
PLACEHOLDERS = ("-", "")
UNKNOWN_BEAT = "99"
OUTSIDE_CODE = "OOJ"
OUTSIDE_NAME = "Out of Jurisdiction"
UNKNOWN_GENDER = "Unknown"
EXPECTED_GENDERS = ("Male", "Female", "Unknown")
UNKNOWN_RACE = "Not Specified"
PACIFIC_CODE = "Nat Hawaiian/Oth Pac Islander"
PACIFIC_NAME = "Native Hawaiian/Other Pacific Islander"


def place_name(value: Column) -> Column:
    """Title-case a precinct or sector, mapping placeholders to null and expanding ``OOJ``."""
    return (
        when(value.isin(*PLACEHOLDERS), None)
        .when(
            (value == OUTSIDE_CODE) | (lower(value) == OUTSIDE_NAME.lower()),
            OUTSIDE_NAME,
        )
        .otherwise(title_case(value))
    )


def beat_code(value: Column) -> Column:
    """Map placeholder beat codes to null, preserving the case of all other values."""
    return when(~value.isin(*PLACEHOLDERS, UNKNOWN_BEAT), value)


def gender_name(value: Column) -> Column:
    """Map gender placeholders to ``Unknown``, leaving nulls and unexpected values unchanged."""
    return when(value.isin(*PLACEHOLDERS), UNKNOWN_GENDER).otherwise(value)


def race_name(value: Column) -> Column:
    """A race with its one abbreviation spelled out; null and empty become ``Not Specified``."""
    return (
        when(value == PACIFIC_CODE, PACIFIC_NAME)
        .when(value != "", value)
        .otherwise(UNKNOWN_RACE)
    )


def unexpected_gender(value: Column) -> Column:
    """Return the cleaned gender if it is not an expected value, otherwise null."""
    return when(~value.isin(*PLACEHOLDERS, *EXPECTED_GENDERS), value)


CATEGORY_RULES = {
    "precinct": place_name,
    "sector": place_name,
    "beat": beat_code,
    "subject_race": race_name,
    "subject_gender": gender_name,
}


def clean_category(field: str, raw_value: Column) -> Column:
    """Trim a raw value and apply the normalization rule for the given feed field."""
    return CATEGORY_RULES[field](strip(raw_value))
