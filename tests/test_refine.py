"""Bronze decoding and cleaning on small hand-built rows."""

import datetime as dt
import math


from cartwheel.functions.times import event_date_from_text, feed_time_text, parse_event_time
from cartwheel.operators import refine
from cartwheel.sources.schemas import BRONZE_SCHEMA, EVENT_FIELDS


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def event(event_id, price=None, user="u", ts="2026-04-03T10:11:12.123456Z", kind="purchase"):
    return (event_id, ts, user, "s1", kind, "P_aB-0001", "Books", price, "web")


def test_dedup_keeps_one_copy_and_defaults_missing_price(spark):
    rows = [event("mug", 7.25, "ann")] * 3 + [event("lamp", None, "ben"), event("rug", 61.5, "ben")]
    silver = refine.clean_events(bronze(spark, rows)).collect()
    assert sorted((r.event_id, r.price) for r in silver) == [("lamp", 0.0), ("mug", 7.25), ("rug", 61.5)]


def test_cleaning_keeps_negative_prices_and_the_filter_drops_them(spark):
    rows = [event("refund", -0.01), event("free", 0.0), event("sold", 3.4)]
    silver = refine.clean_events(bronze(spark, rows))
    assert silver.count() == 3
    assert sorted(r.event_id for r in refine.valid_prices(silver).collect()) == ["free", "sold"]


def test_null_ids_are_dropped_but_blank_ids_stay(spark):
    rows = [event(None, 1.0), event("", 2.0), event("  ", 3.0), event("x", 4.0)]
    kept = refine.drop_null_event_ids(bronze(spark, rows)).collect()
    assert sorted(r.event_id for r in kept) == ["", "  ", "x"]


def test_dedup_null_ids_form_one_group_and_copies_are_whole_rows(spark):
    rows = [event(None, 1.0, "a"), event(None, 2.0, "b"), event("k", 5.0, "a"), event("k", 6.0, "b"),
            event("K", 7.0, "c")]
    out = refine.dedup_events(bronze(spark, rows)).collect()
    ids = sorted((r.event_id or "<null>") for r in out)
    assert ids == ["<null>", "K", "k"]
    whole = {tuple(r) for r in rows}
    assert all(tuple(r) in whole for r in out)


def test_nan_survives_defaulting_and_counts_as_valid(spark):
    rows = [event("n", float("nan")), event("z", 0.0)]
    df = refine.default_missing_prices(bronze(spark, rows))
    prices = {r.event_id: r.price for r in df.collect()}
    assert math.isnan(prices["n"]) and prices["z"] == 0.0
    assert refine.valid_prices(df).count() == 2


TIME_CASES = [
    ("2026-04-03T10:11:12.123456Z", dt.datetime(2026, 4, 3, 10, 11, 12, 123456)),
    ("2026-04-03T10:11:12Z", dt.datetime(2026, 4, 3, 10, 11, 12)),
    ("2026-04-03T10:11:12.5+02:00", dt.datetime(2026, 4, 3, 8, 11, 12, 500000)),
    ("2026-04-01T23:30:00-05:00", dt.datetime(2026, 4, 2, 4, 30)),
    ("2026-04-01", dt.datetime(2026, 4, 1)),
    ("2026-04-01 10:11", dt.datetime(2026, 4, 1, 10, 11)),
    ("2026-04-01 10:11:12", dt.datetime(2026, 4, 1, 10, 11, 12)),
    ("  2026-04-01T10:00:00Z\t", dt.datetime(2026, 4, 1, 10)),
    ("2026-04-31T10:00:00Z", None),
    ("2026-04-31T10:00:00.000000Z", None),
    ("2026-04-03 10:11:12.123456Z", dt.datetime(2026, 4, 3, 10, 11, 12, 123456)),
    ("+2026-04-03T10:11:12.12345Z", None),
    ("2026-13-01T00:00:00Z", None),
    ("2026-04-01T24:00:00", None),
    ("2026-02-29", None),
    ("1712345678", None),
    ("not-a-time", None),
    ("yesterday", None),
    ("04/07/2026 10:15", None),
    ("", None),
    (None, None),
]


def test_event_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r.p for r in df.select(parse_event_time("t").alias("p")).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_event_date_is_the_written_date(spark):
    cases = [("2026-04-15T23:30:00-05:00", dt.date(2026, 4, 15)), ("2026-04-15", dt.date(2026, 4, 15)),
             ("2026-04-15 01:00", dt.date(2026, 4, 15)), (" 2026-04-15T00:00:00Z ", dt.date(2026, 4, 15)),
             ("2026-04-31T10:00:00Z", None), ("2026-04-15X", None), ("junk", None), (None, None),
             ("+202-04-15T00:00:00Z", None), ("2026-4-151T00:00:00Z", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.d for r in df.select(event_date_from_text("t").alias("d")).collect()]
    assert got == [want for _, want in cases]


def test_feed_time_text_drops_trailing_zeros(spark):
    cases = [(dt.datetime(2026, 4, 3, 10, 11, 12, 500000), "2026-04-03 10:11:12.5"),
             (dt.datetime(2026, 4, 3, 10, 11, 12), "2026-04-03 10:11:12"),
             (dt.datetime(2026, 4, 3, 10, 11, 12, 123456), "2026-04-03 10:11:12.123456"),
             (dt.datetime(2026, 4, 3, 10, 11, 12, 120), "2026-04-03 10:11:12.00012"),
             (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t timestamp")
    got = [r.s for r in df.select(feed_time_text("t").alias("s")).collect()]
    assert got == [want for _, want in cases]


def test_decoding_follows_the_fixed_schema(spark):
    # Made-up broker payloads, including deliberately broken ones.
    payloads = [
        '{"event_id":"a","price":1.5,"extra":"' + "x" * 5000 + '"}',
        '{"event_id":"b","price":"NaN"}',
        '{"event_id":"c","price":"12.50"}',
        '{"event_id":"d","price":true}',
        '{"event_id":7,"user_id":{"x": [1, 2]},"price":3}',
        '{"event_id":"e","price":"abc","user_id":"u"}',
        '{"event_id":"f","price":"Infinity"}',
        '{"Event_ID":"g","price":2}',
        '[{"event_id":"h"}]',
        '{"event_id":"i","price":',
        '', '{}', 'null', None, '{"event_id":"j"} trailing', '{"event_id":"k"}\n',
    ]
    msgs = spark.createDataFrame([(i, p.encode() if p is not None else None) for i, p in enumerate(payloads)],
                                 "n int, msg_value binary")
    out = {r.n: r for r in refine.decode_events(msgs, keep=["n"]).collect()}
    assert (out[0].event_id, out[0].price) == ("a", 1.5)
    assert out[1].event_id == "b" and math.isnan(out[1].price)
    assert (out[2].event_id, out[2].price) == ("c", None)
    assert (out[3].event_id, out[3].price) == ("d", None)
    assert (out[4].event_id, out[4].user_id, out[4].price) == ("7", '{"x": [1, 2]}', 3.0)
    assert (out[5].event_id, out[5].user_id, out[5].price) == ("e", "u", None)
    assert (out[6].event_id, out[6].price) == ("f", None)
    assert out[7].event_id is None and out[7].price == 2.0
    for n in range(8, 15):
        assert all(getattr(out[n], f) is None for f in EVENT_FIELDS), n
    assert out[15].event_id == "k"


def test_stamp_is_one_time_for_the_run(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = refine.stamp_processed_at(bronze(spark, [event(str(i)) for i in range(50)])).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    stamps = {r.processed_at for r in rows}
    assert len(stamps) == 1 and before <= stamps.pop() <= after


def test_events_on_day_ignores_the_zone(spark):
    rows = [event("a", ts="2026-04-15T23:30:00-05:00"), event("b", ts="2026-04-16T01:00:00+05:00"),
            event("c", ts="2026-04-15"), event("d", ts="bad")]
    got = sorted(r.event_id for r in refine.events_on_day(bronze(spark, rows), "2026-04-15").collect())
    assert got == ["a", "c"]
