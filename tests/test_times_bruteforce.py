"""Event-time parsing against a plain-Python brute-force version on random text."""

import datetime as dt
import random
import re

from cartwheel.functions.times import event_date_from_text, parse_event_time

SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?")


def brute_force_time(text):
    if text is None:
        return None
    m = SHAPE.fullmatch(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zm > 59:
            return None
        value -= sign * dt.timedelta(hours=zh, minutes=zm)
    return value


def brute_force_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ].*)?", text.strip(" \t\n\r\f\v"), re.S)
    if not m:
        return None
    try:
        return dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def random_text(rng: random.Random) -> str:
    def two(lo, hi):
        return f"{rng.randint(lo, hi):02d}"
    text = f"{rng.choice([1999, 2024, 2026, 2100])}-{two(0, 13)}-{two(0, 32)}"
    if rng.random() < 0.85:
        text += rng.choice(["T", " ", "T", "x", "t"]) + f"{two(0, 25)}:{two(0, 61)}"
        if rng.random() < 0.8:
            text += f":{two(0, 61)}"
            if rng.random() < 0.6:
                text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))
        text += rng.choice(["", "Z", "Z", f"+{two(0, 14)}:{two(0, 59)}", f"-{two(0, 12)}:{two(0, 45)}", "z"])
    if rng.random() < 0.1:
        text = rng.choice([" ", "\t", "  "]) + text + rng.choice(["", " ", "\n"])
    if rng.random() < 0.03:
        text = text[: rng.randint(0, len(text))]
    return text


def test_parsing_matches_brute_force_on_random_text(spark):
    rng = random.Random(20260401)
    texts = [random_text(rng) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_event_time("t").alias("ts"), event_date_from_text("t").alias("d")).collect()
    parsed = 0
    for row in got:
        assert row.ts == brute_force_time(row.t), row.t
        assert row.d == brute_force_date(row.t), row.t
        parsed += row.ts is not None
    assert 300 < parsed < 2900
