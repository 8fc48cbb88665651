"""Order time parsing and elapsed-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted layouts: a bare date, or a date and a time joined by a space or a T.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(c: Column | str) -> Column:
    """Parse YYYY-MM-DD, YYYY-MM-DD HH:MM:SS or YYYY-MM-DDTHH:MM:SS to timestamp_ntz.

    Anything else, and impossible dates or times such as 2025-02-30 or 24:00:00,
    gives null. The layout is checked strictly first, because Spark's cast also
    accepts forms such as ``2025-2-3`` or a trailing zone.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_days(earlier: Column | str, later: Column | str) -> Column:
    """Complete 24-hour periods from ``earlier`` to ``later`` (23:00 to 01:00 is 0).

    Zone-free times are subtracted as they are, so a clock change in the session's time
    zone makes no day longer or shorter.
    """
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("long")
