"""decode_events against a plain-Python decoder of the same rules, message by message."""

import json
import math
import os

import pytest

from cartwheel.operators import refine
from cartwheel.sources.schemas import EVENT_FIELDS


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def brute_force_decode(payload: bytes | None):
    """Nine fields of one payload: a JSON object, exact names, typed price."""
    nothing = dict.fromkeys(EVENT_FIELDS)
    if payload is None:
        return nothing
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return nothing
    if not isinstance(obj, dict):
        return nothing
    out = {name: _text(obj.get(name)) for name in EVENT_FIELDS if name != "price"}
    price = obj.get("price")
    if isinstance(price, bool) or price is None:
        out["price"] = None
    elif isinstance(price, int | float):
        out["price"] = float(price)
    else:
        out["price"] = float("nan") if price == "NaN" else None
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force_on_every_message(spark, folder):
    from tests.conftest import data_root
    messages = spark.read.parquet(os.path.join(data_root(), folder, "event_messages.parquet"))
    raw = {(r.topic_partition, r.msg_offset): r.msg_value for r in messages.collect()}
    decoded = refine.decode_events(messages, keep=["topic_partition", "msg_offset"]).collect()
    assert len(decoded) == len(raw)
    checked = 0
    for row in decoded:
        payload = raw[(row.topic_partition, row.msg_offset)]
        if payload is not None and payload.startswith(b"\xef\xbb\xbf"):
            continue  # a leading byte-order mark is not pinned down either way
        want = brute_force_decode(payload)
        for name in EVENT_FIELDS:
            assert same(getattr(row, name), want[name]), (payload[:200] if payload else None, name)
        checked += 1
    assert checked > 0.9 * len(raw)
