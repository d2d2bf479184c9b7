"""Broker messages as clients send them: odd values, lost messages and late arrivals. Payloads of small tests are made up."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.times import parse_event_time
from cartwheel.operators import refine
from cartwheel.operators.quantiles import exact_quantiles
from cartwheel.plans import lake_jobs
from cartwheel.sources.lake import read_table


@pytest.mark.parametrize(("written", "text"), [
    ("1.50", "1.50"), ("1e3", "1e3"), ("-0.0", "-0.0"), ("7", "7"), ("true", "true"), ("null", None), ('{"x": 1}', '{"x": 1}'), ("[ ]", "[ ]"),
    ('[1,  "]\\"", {"user_id": [2.0]}]', '[1,  "]\\"", {"user_id": [2.0]}]'), ('"1.5"', "1.5"), ('"{\\"a\\": 1.0}"', '{"a": 1.0}'), ('""', ""), ("[" * 15 + "1.0" + "]" * 15, "[" * 15 + "1.0" + "]" * 15)])
def test_text_fields_hold_values_as_written(spark, written, text):
    payloads = [f'{{"user_id":{written},"price":1}}', f' {{"more": {{"user_id": 9.90}}, "note":"\\"user_id\\": 8.80, {"x" * 9000}\\n", "price":1 , "user_id" : {written} }}']
    found = refine.decode_events(spark.createDataFrame([(p,) for p in payloads], "msg_value string")).collect()
    assert [r["user_id"] for r in found] == [text, text]
    assert [r["price"] for r in found] == [1.0, 1.0]


def reason(payload):
    if not payload:
        return "no_payload"
    try:
        event = json.loads(payload.decode(errors="replace"))
    except ValueError:
        return "not_an_object"
    if not isinstance(event, dict):
        return "not_an_object"
    return "no_event_id" if event.get("event_id") is None else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_holds_every_message_without_an_event_id(spark, request, folder):
    lake = request.getfixturevalue(folder)
    messages = read_table(spark, lake, "event_messages").collect()
    expected = {(r["topic_partition"], r["msg_offset"]): (reason(r["msg_value"]), r["msg_value"], r["broker_time"]) for r in messages if reason(r["msg_value"])}
    found = {(r["topic_partition"], r["msg_offset"]): (r["reason"], r["msg_value"], r["broker_time"]) for r in lake_jobs.undecodable_messages(spark, lake).collect()}
    assert found == expected and len({x[0] for x in found.values()}) == 3


def test_reasons(spark):
    payloads = [None, b"", b" ", b"null", b"[]", b'{"event_id":"a"}{}', b'\xef\xbb\xbf{"event_id":"a"}', b"{}", b'{"event_id":null}', b'{"Event_id":"a"}', b'{"event_id":"a', b'{"event_id":""}', b'{"event_id":[]}']
    found = refine.undecodable_messages(spark.createDataFrame(list(enumerate(payloads)), "n int, msg_value binary")).collect()
    assert [r["reason"] for r in sorted(found)] == ["no_payload"] * 2 + ["not_an_object"] * 5 + ["no_event_id"] * 3 + ["not_an_object"]
    assert all(r["msg_value"] == payloads[r["n"]] for r in found)


def quantile(values, percent):
    return sorted(values)[(len(values) * percent + 99) // 100 - 1]


def test_exact_quantiles(spark, tmp_path):
    rng = random.Random(3)
    groups = {("a", 1): [rng.randrange(-10**12, 10**12) for _ in range(3000)], ("a", None): [5] * 100 + [6] * 100, (None, 2): [-(2**61), 2**61, 0], ("b", 1): [7], ("hot", 1): [rng.randrange(100) ** 5 for _ in range(20_000)]}
    rows = [(*key, value) for key, values in groups.items() for value in values] + [("a", 1, None), ("none", 1, None)]
    spark.createDataFrame(rows, "k string, n int, v long").repartition(6).write.parquet(f"{tmp_path}/rows")
    found = exact_quantiles(spark.read.parquet(f"{tmp_path}/rows"), ["k", "n"], "v", [1, 50, 95, 100]).collect()
    assert {(r["k"], r["n"]): tuple(r)[2:] for r in found} == {key: (len(v), max(v), *(quantile(v, p) for p in (1, 50, 95, 100))) for key, v in groups.items()}
    assert exact_quantiles(spark.createDataFrame([], "k string, v long"), ["k"], "v", [50]).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_lag(spark, request, folder):
    lake = request.getfixturevalue(folder)
    decoded = refine.decode_events(read_table(spark, lake, "event_messages"), keep=["broker_time"])
    groups = defaultdict(list)
    for at, platform, event_time in decoded.select("broker_time", "platform", parse_event_time("event_timestamp")).collect():
        groups[at.date(), platform].append(None if event_time is None else (at - event_time) // dt.timedelta(microseconds=1))
    expected = {}
    for key, lags in groups.items():
        timed = [x for x in lags if x is not None]
        expected[key] = (len(lags), len(timed), *([quantile(timed, 50) / 1e6, quantile(timed, 95) / 1e6, max(timed) / 1e6] if timed else [None] * 3))
    assert {(r["broker_day"], r["platform"]): tuple(r)[2:] for r in lake_jobs.ingest_lag(spark, lake).collect()} == expected
