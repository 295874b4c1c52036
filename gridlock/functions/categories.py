"""Cleaning rules for the categorical incident columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlock.functions.nulls import col_of, is_missing

# Rare cause spellings folded into one bucket (exact matches only).
RARE_CAUSES = ("Debris", "debris", "test_demo", "Fog / Low Visibility")
OTHER_CAUSE = "Other_Cause"

# Spellings of a true road-closure flag (exact matches only); anything else is false.
TRUE_FLAGS = ("TRUE", "True", "true", "1")

UNKNOWN_VEHICLE = "Unknown_VehType"
NON_CORRIDOR = "Non-corridor"
UNKNOWN_ZONE = "Zone_Unknown"
UNKNOWN_JUNCTION = "Junction_Unknown"
OTHER_JUNCTION = "Other_Junction"
MISSING_CATEGORY = "__MISSING__"


def collapse_cause(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.isin(*RARE_CAUSES), F.lit(OTHER_CAUSE)).otherwise(c)


def closure_flag(c: str | Column) -> Column:
    """True only for the exact spellings in TRUE_FLAGS; null and others are false."""
    return F.coalesce(col_of(c).isin(*TRUE_FLAGS), F.lit(False))


def clean_vehicle(c: str | Column) -> Column:
    """Missing or the text NULL becomes Unknown_VehType; other values are kept."""
    c = col_of(c)
    return F.when(is_missing(c) | (c == "NULL"), F.lit(UNKNOWN_VEHICLE)).otherwise(c)


def clean_corridor(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(is_missing(c), F.lit(NON_CORRIDOR)).otherwise(c)


def clean_zone(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(is_missing(c), F.lit(UNKNOWN_ZONE)).otherwise(c)


def clean_junction(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(is_missing(c), F.lit(UNKNOWN_JUNCTION)).otherwise(c)
