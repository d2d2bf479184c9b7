"""Bronze decoding and the cleaning steps that turn Bronze into Silver.

Every function here is a pure ``DataFrame -> DataFrame`` transform, so the
batch rebuild and the Silver stream run the same code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.times import event_date_from_text, parse_event_time
from cartwheel.sources.schemas import BRONZE_SCHEMA, EVENT_FIELDS


def _not_a_price(text: Column, price: Column) -> Column:
    # The JSON reader also turns a quoted "Infinity" and a bare NaN into a
    # double; only a JSON number or the quoted "NaN" is a price. The raw token
    # is looked at only for these rare values.
    infinite = (F.abs(price) == F.lit(float("inf"))) & ~F.get_json_object(text, "$.price").rlike(r"^\s*[-+]?[0-9]")
    return infinite | (F.isnan(price) & ~text.rlike(r'"price"\s*:\s*"NaN"'))


def _one_object(text: Column, schema: T.StructType = BRONZE_SCHEMA) -> Column:
    # The JSON reader stops after the first complete value, so the text is read
    # as the one element of an array: anything after it breaks the array or
    # adds elements. A payload must open with its brace for the same reason.
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    opened = text.rlike(r"^[ \t\r\n]*\{")
    # The function's argument stands for the parsed rows, so the text is parsed once.
    return F.transform(F.array(rows), lambda found: F.when(opened & (F.size(found) == 1), found[0]))


# JSON tokens as regular expressions; none of them ever backtracks.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTING = 20


def _value_pattern() -> str:
    """Any JSON value, with lists and objects in each other up to ``_NESTING`` deep."""
    nested = r"[{\[][^{}\[\]]*+[}\]]"
    for _ in range(_NESTING):
        nested = rf'[{{\[](?:[^{{}}\[\]"]++|{_STRING}|{nested})*+[}}\]]'
    return rf'(?:{_STRING}|{nested}|[^\s,{{}}\[\]"]++)'


_VALUE = _value_pattern()


def _as_written(text: Column, name: str) -> Column:
    """A decoded text field, or the value's own text where that is no string.

    The JSON reader writes fractions, lists and objects anew (``1.50`` as
    ``1.5``). Only for values that look so, which are rare, the payload is searched
    for the value; one in an object nested deeper than that search stays as the reader writes it.
    """
    value = F.col(name)
    last = F.right(value, F.lit(1))
    rewritten = F.left(value, F.lit(1)).isin("{", "[") | ((last >= "0") & (last <= "9") & F.contains(value, F.lit(".")))
    others = rf'(?:\s*+(?!"{name}"){_STRING}\s*+:\s*+{_VALUE}\s*+,)*+'
    token = F.regexp_extract(text, rf'(?s)^\s*+\{{{others}\s*+"{name}"\s*+:\s*+({_VALUE})', 1)
    return F.when(rewritten, F.when(token.rlike('^[^"]'), token).otherwise(value)).otherwise(value)


def decode_events(messages: DataFrame, value_col: str = "msg_value",
                  keep: list[str] | None = None) -> DataFrame:
    """Broker messages -> Bronze rows, one per message, nothing filtered.

    A text field holds a JSON string's text, or the text of any other value as
    the client wrote it. ``keep`` names message columns carried in front of the nine fields (for
    example the partition and offset that identify a message). The payload
    is parsed once per message: the decoded struct is expanded by a
    generator, which keeps the optimizer from splitting the parse into one
    parse per field.
    """
    keep = keep or []
    text = F.col(value_col).cast("string")
    decoded = messages.select(*keep, text.alias("_payload"), F.inline(_one_object(text)))
    fixed = F.when(~F.coalesce(_not_a_price(F.col("_payload"), F.col("price")), F.lit(False)),
                   F.col("price"))
    return decoded.select(*keep, *[(fixed if n == "price" else _as_written(F.col("_payload"), n)).alias(n) for n in EVENT_FIELDS])


def undecodable_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Messages that never reach Silver, since they carry no event id, with the ``reason``.

    ``no_payload``: null or no bytes; ``not_an_object``: anything but one JSON
    object; ``no_event_id``: an object whose ``event_id`` is missing or null.
    All columns of the message stay, the payload byte for byte.
    """
    only_id = T.StructType([BRONZE_SCHEMA["event_id"]])
    found = F.transform(_one_object(F.col(value_col).cast("string"), only_id),
                        lambda event: F.struct(event.isNotNull().alias("is_object"), event["event_id"].isNotNull().alias("has_id")))
    judged = messages.select("*", F.inline(found)).where(~F.col("has_id"))
    reason = F.when(F.coalesce(F.octet_length(value_col), F.lit(0)) == 0, "no_payload").when(~F.col("is_object"), "not_an_object").otherwise("no_event_id")
    return judged.withColumn("reason", reason).drop("is_object", "has_id")


def drop_null_event_ids(bronze: DataFrame) -> DataFrame:
    """Keep rows that carry an event id (empty or blank text counts as present)."""
    return bronze.where(F.col("event_id").isNotNull())


def parse_event_times(bronze: DataFrame) -> DataFrame:
    """Event-time text -> UTC timestamp in place; unparseable text gives null."""
    return bronze.withColumn("event_timestamp", parse_event_time("event_timestamp"))


def default_missing_prices(df: DataFrame, default: float = 0.0) -> DataFrame:
    """A null price becomes ``default``; NaN, negative and huge prices stay."""
    return df.withColumn("price", F.coalesce(F.col("price"), F.lit(default)))


def stamp_processed_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``processed_at``: the run's time (or micro-batch time in a stream).

    ``current_timestamp()`` is fixed once per query, so every row of a run
    shares it. Tests may pass a fixed ``at``.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("processed_at", value)


def dedup_events(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One whole row per event id (null ids form one group of their own).

    Planned as a sort aggregate with a map-side partial step (whole rows have
    no hash buffer), so repeated ids -- including a hot id or the null group --
    are collapsed inside each task before the shuffle on the key.
    """
    return df.dropDuplicates(keys or ["event_id"])


def clean_events(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Bronze -> Silver rows: drop null ids, parse times, default prices,
    stamp processing time, one row per id.

    Deduplication runs last; it keeps any one whole input row per id.
    """
    cleaned = drop_null_event_ids(bronze)
    cleaned = parse_event_times(cleaned)
    cleaned = default_missing_prices(cleaned)
    cleaned = stamp_processed_at(cleaned, at)
    return dedup_events(cleaned)


def valid_prices(silver: DataFrame) -> DataFrame:
    """Rows whose price is not negative (0.0 and NaN kept, as NaN sorts high)."""
    return silver.where(F.col("price") >= F.lit(0.0))


def events_on_day(bronze: DataFrame, day: dt.date | str) -> DataFrame:
    """Bronze rows whose event-time text starts with calendar day ``day``.

    The comparison is on the text's date; a zone offset is ignored.
    """
    return bronze.where(event_date_from_text("event_timestamp") == F.lit(day).cast("date"))
