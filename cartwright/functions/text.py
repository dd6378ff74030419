"""Text formatting used in alerts, dashboards and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_rupees(amount: Column) -> Column:
    """Amount rounded half to even to a whole number, with comma thousands
    separators (``250400.75`` gives ``250,401``)."""
    return F.format_number(amount, 0)


# Severity markers shown in the alert feed: red, orange and yellow circles for
# HIGH, MEDIUM and LOW, a white circle for anything else.
SEVERITY_MARKERS = {"HIGH": "\U0001F534", "MEDIUM": "\U0001F7E0", "LOW": "\U0001F7E1"}
OTHER_SEVERITY_MARKER = "⚪"


def severity_marker(severity: Column) -> Column:
    marker = F.lit(OTHER_SEVERITY_MARKER)
    for name, symbol in reversed(list(SEVERITY_MARKERS.items())):
        marker = F.when(severity == name, F.lit(symbol)).otherwise(marker)
    return marker


def pipe_joined(*cols: Column) -> Column:
    """Values joined by ``|`` in order, NULL as the empty string."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def scd_id(key: Column, valid_from: Column) -> Column:
    """History row id: lower-case hex MD5 of the key, ``|`` and the validity
    start as ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(F.concat_ws("|", F.coalesce(key.cast("string"), F.lit("")),
                             F.coalesce(F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss"), F.lit(""))))
