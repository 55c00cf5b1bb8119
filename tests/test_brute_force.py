"""The parsers against plain-Python versions of the same rules, on generated input,
and invariants between rollups of different grains."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import functions as F

from stratus.operators import precipitation, temperature
from stratus.schemas import FEED_SCHEMA, MESSAGE_NAMES, READING_COLUMNS
from stratus.sources import archive, feed

INT_GOOD = ["07", "+3", " 12 ", "-0", "2020", "0013", "5"]
INT_BAD = ["7.0", "", "NaN", "1e2", "x", "99999999999", " ", "1 2", "--1", "\t3"]
DEC_GOOD = ["1.5", "-0.6", " 3 ", ".5", "1.", "1e3", "-999.9", "+2.25", "0", "1E-2"]
DEC_BAD = ["NaN", "Infinity", "", "1d", "abc", "1e999", "1_0", ".", "e5", "0x10", "inf"]
INT_POS = {1, 2, 3, 4, 8, 10}


def _python_int(text):
    s = text.strip(" ")
    body = s[1:] if s[:1] in ("+", "-") else s
    if not body.isascii() or not body.isdigit():
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _python_decimal(text):
    s = text.strip(" ")
    if not s or any(c not in "0123456789+-.eE" for c in s):
        return None
    try:
        v = float(s)
    except ValueError:
        return None
    return v if math.isfinite(v) else None


def _python_line(line):
    f = line.split(",")
    if len(f) < 13:
        return None
    out = [f[0]]
    for i in range(1, 13):
        v = _python_int(f[i]) if i in INT_POS else _python_decimal(f[i])
        if v is None:
            return None
        out.append(v)
    return tuple(out)


def test_archive_parser_matches_python(spark):
    rnd = random.Random(11)
    lines = []
    for _ in range(600):
        n = rnd.choice([11, 12, 13, 13, 13, 13, 14, 15])
        fields = ["451230:00017"]
        for i in range(1, n):
            good = rnd.random() < 0.93
            pool = (INT_GOOD if good else INT_BAD) if i in INT_POS else (DEC_GOOD if good else DEC_BAD)
            fields.append(rnd.choice(pool))
        lines.append(",".join(fields))
    df = spark.createDataFrame([("f.csv.gz", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in archive.parse_lines(df).collect()}
    cols = ["wsid", "year", "month", "day", "hour", "temperature", "dewpoint", "pressure", "wind_direction",
            "wind_speed", "sky_condition", "one_hour_precip", "six_hour_precip"]
    accepted = 0
    for i, line in enumerate(lines):
        expected = _python_line(line)
        row = got[i + 2]
        assert (row["reason"] is None) == (expected is not None), (line, row["reason"])
        if expected is not None:
            accepted += 1
            assert tuple(row[c] for c in cols) == expected, line
    assert 50 < accepted < 600


def _python_message(value):
    if value is None or value.strip() == "":
        return None
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for column in READING_COLUMNS:
        v = obj.get(MESSAGE_NAMES[column])
        if v is None or isinstance(v, bool):
            return None
        if column in ("wsid", "sky_condition_text"):
            if not isinstance(v, str):
                return None
        elif column in ("year", "month", "day", "hour", "wind_direction", "sky_condition"):
            if not isinstance(v, int) or not -(2**31) <= v < 2**31:
                return None
        else:
            if not isinstance(v, (int, float)) or not math.isfinite(float(v)):
                return None
            v = float(v)
        out.append(v)
    return tuple(out)


def _random_message(rnd):
    # Made-up readings, perturbed at random to exercise every rule.
    base = {
        "wsid": rnd.choice(["451230:00017", "000001:00002 ", "x"]),
        "year": rnd.choice([2019, 2021, 13]),
        "month": rnd.randint(0, 13),
        "day": rnd.randint(0, 32),
        "hour": rnd.randint(0, 24),
        "temperature": rnd.choice([18.4, -999.9, 0.1 + 0.2, 25, -0.0, 1e-7]),
        "dewpoint": round(rnd.uniform(-30, 30), 1),
        "pressure": rnd.choice([1008.6, 1000]),
        "windDirection": rnd.randint(0, 359),
        "windSpeed": round(rnd.uniform(0, 30), 2),
        "skyCondition": rnd.randint(0, 20),
        "skyConditionText": rnd.choice(["", "brume légère", "霧雨 \\ \"q\""]),
        "oneHourPrecip": rnd.choice([0.0, 0.29, -0.1, 2.5]),
        "sixHourPrecip": rnd.choice([0.0, 1.25]),
    }
    kind = rnd.random()
    if kind < 0.1:
        base.pop(rnd.choice(list(base)))
    elif kind < 0.2:
        base[rnd.choice(list(base))] = None
    elif kind < 0.3:
        k = rnd.choice(list(base))
        base[k] = str(base[k])
    elif kind < 0.35:
        base[rnd.choice(["year", "hour", "skyCondition"])] = rnd.choice([7.0, 2.5, 2**40])
    elif kind < 0.4:
        base[rnd.choice(["wsid", "skyConditionText"])] = rnd.choice([5, True, [1]])
    elif kind < 0.45:
        base["extra"] = {"year": "nested"}
    text = json.dumps(base, ensure_ascii=rnd.random() < 0.5)
    if kind > 0.95:
        text = text.replace(str(base["dewpoint"]), rnd.choice(["NaN", "Infinity"]), 1)
    elif kind > 0.92:
        text = text[: rnd.randint(0, len(text) - 1)]
    return text


def test_feed_decoder_matches_python(spark):
    rnd = random.Random(5)
    values = [_random_message(rnd) for _ in range(600)] + [None, "", "[]", "7", "null", '"s"']
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    got = {r["offset"]: r for r in feed.decode(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    admitted = 0
    for i, value in enumerate(values):
        expected = _python_message(value)
        row = got[i]
        assert (row["reason"] is None) == (expected is not None), (value, row["reason"])
        if expected is not None:
            admitted += 1
            assert tuple(row[c] for c in READING_COLUMNS) == expected, value
    assert 100 < admitted < 600


def test_rollups_of_different_grains_agree(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/hourly_readings.parquet")
    daily = temperature.daily_temperature(readings)
    monthly = temperature.monthly_temperature(readings)
    from_days = daily.groupBy("wsid", "year", "month").agg(F.max("high").alias("h"), F.min("low").alias("l"))
    diff = monthly.join(from_days, ["wsid", "year", "month"], "full").where(
        ~F.col("high").eqNullSafe(F.col("h")) | ~F.col("low").eqNullSafe(F.col("l"))
    )
    assert diff.count() == 0
    month_tenths = precipitation.precipitation_totals(readings, "month")
    year_from_months = month_tenths.groupBy("wsid", "year").agg((F.sum("precip_tenths") / 10.0).alias("p"))
    annual = precipitation.annual_precipitation(precipitation.daily_precipitation(readings))
    joined = annual.join(year_from_months, ["wsid", "year"], "full")
    assert joined.where(~F.col("precipitation").eqNullSafe(F.col("p"))).count() == 0
    assert precipitation.precipitation_totals(readings, "year").exceptAll(annual).count() == 0
    every = precipitation.daily_precipitation_all_deliveries(readings).select(
        "wsid", "year", "month", "day", F.col("precip_tenths").alias("all_t"))
    current = precipitation.daily_precipitation(readings)
    below = every.join(current, ["wsid", "year", "month", "day"]).where(F.col("all_t") < F.col("precip_tenths"))
    assert below.count() == 0
