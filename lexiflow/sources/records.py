"""Station log ingestion: raw ``station::message::weight`` lines to typed records."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import records as R

def _guard(line):
    # A filter condition is never pruned away, so the check runs even when a
    # query selects no weight.
    return F.when(R.is_valid(line), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed station line: "), F.coalesce(line, F.lit("<null>")))))


def read_records(lines: DataFrame, on_error: str = "fail", line_col: str = "line",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Parse log lines into ``keep`` columns plus ``station_id``, ``msg``, ``weight`` INT.

    ``on_error='fail'`` raises on the first malformed line; ``'drop'`` leaves
    malformed lines out (see ``quarantine`` for what was left out).
    """
    line = F.col(line_col)
    if on_error == "fail":
        checked = lines.where(_guard(line))
    elif on_error == "drop":
        checked = lines.where(R.is_valid(line))
    else:
        raise ValueError("on_error must be 'fail' or 'drop'")
    return checked.select(*keep, R.station_id(line).alias("station_id"),
                          R.message(line).alias("msg"),
                          R.weight_value(line).alias("weight"))


def quarantine(lines: DataFrame, line_col: str = "line", keep: Iterable[str] = ()) -> DataFrame:
    """Malformed lines with ``keep`` columns, the line and a ``reason``."""
    reason = R.malformed_reason(F.col(line_col))
    return (lines.select(*keep, F.col(line_col).alias("line"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unique_deliveries(lines: DataFrame) -> DataFrame:
    """Each record once; redelivered copies repeat the whole row, so a hash aggregate drops them."""
    return lines.distinct()
