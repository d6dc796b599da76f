"""Fixed text layouts for rendering result rows as lines.

The values are inserted as they are, nothing is escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the original programs' text output.
PAIR = "(%s,%d)"                                        # ranked word weights
BRACKET = "[%s:%d]"                                     # word counts
JOINED = "<%d,<%d,%s>>"                                 # keyed join rows
RECORD = "Record{stationId='%s', weight=%d, msg='%s'}"  # station records
ITEM = "MyWord(filed=%s, weigh=%d)"                     # one packed weight


def render(layout: str, *cols) -> Column:
    """``format_string`` with a layout; a null value renders as ``null``."""
    return F.format_string(layout, *[F.col(c) if isinstance(c, str) else c for c in cols])
