"""Column expressions shared by the jobs. All run inside the JVM.

* Order times are text meant as ``dd/MM/yyyy HH:mm:ss``; anything else (ISO
  form, extra spaces, milliseconds, impossible days) parses to NULL.
* Ids in orders are text; a master id is named only by all-ASCII-digit text of
  its value (leading zeros allowed).
* Ratios are rounded half up on their exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
# The only accepted shape of an order time: two-digit day and month, four-digit
# year, then a single space and a two-digit hour, minute and second.
EVENT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PARTITION_LABEL_FORMAT = "ddMMyyyy"

# Labels an order gets when its point lies in no zone.
UNKNOWN_DISTRICT = "DESCONOCIDA"
UNKNOWN_NEIGHBORHOOD = "DESCONOCIDO"
# Text a NULL zone label turns into.
NULL_LABEL = "None"
# District values that mark an order's location as unresolved.
UNRESOLVED_DISTRICTS = [NULL_LABEL, UNKNOWN_DISTRICT]
# Neighborhood values that mark an order as not located.
UNLOCATED_NEIGHBORHOODS = [NULL_LABEL, UNKNOWN_NEIGHBORHOOD]

DIGITS_PATTERN = r"^[0-9]+\z"  # "$" would also accept a final newline


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Strictly parse a day-first order time; other text gives NULL."""
    c = col_(c)
    return F.when(
        c.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT))
    )


def partition_label(ts: str | Column) -> Column:
    """``ddMMyyyy`` label of a timestamp."""
    return F.date_format(col_(ts), PARTITION_LABEL_FORMAT)


def id_value(c: str) -> Column:
    """BIGINT value an id text names, NULL unless it is all ASCII digits.

    Leading zeros are allowed; values too large for BIGINT name no master row
    and give NULL.
    """
    return F.when(F.col(c).rlike(DIGITS_PATTERN), F.expr(f"try_cast({c} AS BIGINT)"))


def ratio_half_up(num: str | Column, den: str | Column, scale: int) -> Column:
    """round(num / den, scale) half up on the exact quotient of two integers.

    NULL when ``den`` is 0 or either side is NULL. The division is done in
    DECIMAL with 18 fractional digits, so no binary rounding can create or
    hide a tie.
    """
    n = col_(num).cast("decimal(20,0)")
    d = col_(den).cast("decimal(20,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast("double")
