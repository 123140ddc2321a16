"""Service-level flags and bands derived from one order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lunch and dinner peak hours.
PEAK_HOURS = (12, 13, 19, 20, 21)

# Minutes within which a delivery is on time.
SLA_MINUTES = 30

# Distance bands: upper bounds in km (exclusive) and labels; the last label
# takes everything else, null distances included.
DISTANCE_EDGES = (5, 10, 20)
DISTANCE_LABELS = ("0-5 km (short)", "5-10 km (medium)", "10-20 km (long)", "20+ km (very long)")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def peak_flag(hour: Column | str, hours: Sequence[int] = PEAK_HOURS) -> Column:
    """True when the hour is a peak hour; false otherwise, also for null."""
    return F.coalesce(_c(hour).isin(*hours), F.lit(False))


def on_time_flag(minutes: Column | str, sla: float = SLA_MINUTES) -> Column:
    """1 when minutes <= sla, else 0, also for null minutes."""
    return F.when(_c(minutes) <= F.lit(sla), F.lit(1)).otherwise(F.lit(0))


def distance_bucket(
    km: Column | str,
    edges: Sequence[float] = DISTANCE_EDGES,
    labels: Sequence[str] = DISTANCE_LABELS,
) -> Column:
    """Label a distance with the first band whose upper bound exceeds it."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    col = _c(km)
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        out = F.when(col < F.lit(edge), F.lit(label)).otherwise(out)
    return out
