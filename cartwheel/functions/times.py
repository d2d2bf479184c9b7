"""Event-time text handling.

Clients send event times as ISO-8601 text, and not all of them send the same
form. These expressions turn that text into UTC timestamps or calendar dates
with one rule everywhere, entirely inside Spark's JVM expressions (no UDF), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text, after trimming surrounding white space:
#   YYYY-MM-DD
#   YYYY-MM-DD[T| ]hh:mm[:ss[.f{1,6}]][Z|+hh:mm|-hh:mm]
ISO_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

# A date at the start of the text: alone, or followed by T or a space and anything.
LEADING_DATE = r"^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$"

# Strict parse of the accepted shapes once the date-time separator is a T and
# a zone is always present; fractions of 1 to 6 digits are accepted.
_STRICT_FORMAT = "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSS]]]XXX"


def _trimmed(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"^\s+|\s+$", "")


# The form clients normally send, 27 characters: 2026-04-03T10:11:12.123456Z.
_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CANONICAL_LENGTH = 27


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 event-time text -> UTC ``TIMESTAMP``; null when not valid.

    No zone means UTC, an offset is converted to UTC, a date alone is
    midnight. Impossible dates or times (April 31, month 13, hour 24), epoch
    digits and any other form give null instead of failing the query.

    Text in the usual form (UTC with six fraction digits) is parsed strictly
    in one step. Anything else takes the general path: the shape is checked
    with one regular expression, the separator is written as ``T``, a
    missing zone as ``Z``, and the text parsed strictly.
    """
    raw = F.col(text) if isinstance(text, str) else text
    # The formatter matches letters in any case; the rule takes only T and Z.
    usual = (F.length(raw) == _CANONICAL_LENGTH) & (F.substring(raw, 11, 1) == F.lit("T")) \
        & (F.substring(raw, _CANONICAL_LENGTH, 1) == F.lit("Z"))
    fast = F.when(usual, F.try_to_timestamp(raw, F.lit(_CANONICAL_FORMAT)))
    return F.coalesce(fast, _parse_general(raw))


def _parse_general(text: Column) -> Column:
    t = _trimmed(text)
    with_t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2})[T ]", "$1T")
    zoned = F.when(with_t.rlike(r"(Z|[+-]\d{2}:\d{2})$"), with_t).otherwise(F.concat(with_t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), F.try_to_timestamp(zoned, F.lit(_STRICT_FORMAT)))


def event_date_from_text(text: Column | str) -> Column:
    """The calendar date written at the start of the event-time text.

    Any zone is ignored (``2026-04-01T23:30:00-05:00`` is on 2026-04-01);
    text that does not start with a valid date gives null.
    """
    raw = F.col(text) if isinstance(text, str) else text
    fast = F.when(F.substring(raw, 11, 1) == F.lit("T"),
                  F.try_to_date(F.substring(raw, 1, 10), "yyyy-MM-dd"))
    t = _trimmed(raw)
    general = F.when(t.rlike(LEADING_DATE),
                     F.try_to_date(F.regexp_extract(t, LEADING_DATE, 1), "yyyy-MM-dd"))
    return F.coalesce(fast, general)


def feed_time_text(ts: Column | str) -> Column:
    """UTC timestamp -> ``YYYY-MM-DD HH:MM:SS[.f]`` with trailing zeros dropped.

    This is the text form of the dashboard's purchase feed; it sorts in time
    order as text. A null time stays null.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(col, "SSSSSS"), "0+$", "")
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))
