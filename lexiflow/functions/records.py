"""Parsing of ``station::message::weight`` log lines as column expressions.

A line is cut at every ``::`` from the left; trailing empty fields do not
count; nothing is trimmed or unquoted. It is valid with at least three fields
when the third is an optional sign and ASCII digits within the 32-bit range;
fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_SYNTAX = r"^[+-]?[0-9]+\z"

REASON_BLANK = "blank"
REASON_FEW_FIELDS = "too_few_fields"
REASON_BAD_WEIGHT = "bad_weight"


def fields(line: Column) -> Column:
    """All ``::``-separated fields, trailing empty ones included."""
    return F.split(line, "::", -1)


def field_count(line: Column) -> Column:
    """Number of fields once trailing empty fields are dropped."""
    parts = fields(line)
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), True)
    return F.when(last_filled == 0, F.lit(0)).otherwise(F.size(parts) - last_filled + 1)


def weight_value(line: Column) -> Column:
    """The weight as INT, or null when the third field is missing or not a valid INT."""
    third = F.get(fields(line), 2)
    return F.when(third.rlike(WEIGHT_SYNTAX), third.try_cast("int"))


def is_valid(line: Column) -> Column:
    """True for a well-formed line (never null)."""
    return F.coalesce(weight_value(line).isNotNull(), F.lit(False))


def malformed_reason(line: Column) -> Column:
    """Why a line is malformed, or null when it is valid."""
    return (F.when(line == "", F.lit(REASON_BLANK))
            .when(field_count(line) < 3, F.lit(REASON_FEW_FIELDS))
            .when(~is_valid(line), F.lit(REASON_BAD_WEIGHT)))


def station_id(line: Column) -> Column:
    return F.get(fields(line), 0)


def message(line: Column) -> Column:
    return F.get(fields(line), 1)
