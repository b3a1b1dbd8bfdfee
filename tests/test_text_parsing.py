"""Number, percent and date parsing on the JVM against plain Python readings
of the same rules, over generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotecast.functions.text import (
    parse_day_month_or_iso_date, parse_grouped_number, parse_signed_percent, trim_unicode,
)

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
# Characters Unicode counts as white space at the ends of a value.
SPACES = " \t\n   "


def py_number(text):
    if text is None:
        return None
    t = text.replace(",", "")
    return float(t) if DECIMAL.fullmatch(t) else None


def py_percent(text):
    if text is None:
        return None
    t = text.strip(SPACES).replace(" ", "")
    if t.endswith("%"):
        t = t[:-1]
    return float(t) if DECIMAL.fullmatch(t) else None


def py_date(text):
    if text is None:
        return None
    t = text.strip(SPACES)
    for pattern, fmt in ((r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"), (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def test_utc_dates_ignore_the_session_time_zone(spark):
    from quotecast.functions.numeric import utc_date

    stamp = dt.datetime(2024, 3, 5, 2, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Kolkata", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(stamp,)], "ts timestamp")
            assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2024, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.+-% n/a", max_size=12),
    st.builds(lambda x: f"{x:,.2f}", st.floats(-1e7, 1e7, allow_nan=False)),
)
percent_text = st.one_of(
    st.none(),
    st.builds(lambda s, x, sp: f"{sp}{s}{x:.2f}{sp}%", st.sampled_from(["", "+", "-"]),
              st.floats(0, 50, allow_nan=False), st.sampled_from(["", " ", " "])),
    st.text(alphabet="0123456789.+-% ", max_size=8),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda d, sp: sp + d.strftime(("%d-%m-%Y", "%Y-%m-%d")[d.day % 2]) + sp,
              st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)), st.sampled_from(["", " ", "\t"])),
    st.text(alphabet="0123456789-/ tbd", max_size=11),
)


@settings(max_examples=8, deadline=None)
@given(numbers=st.lists(number_text, min_size=1, max_size=30),
       percents=st.lists(percent_text, min_size=1, max_size=30),
       dates=st.lists(date_text, min_size=1, max_size=30))
def test_parsers_agree_with_python(spark, numbers, percents, dates):
    size = max(len(numbers), len(percents), len(dates))
    rows = [(numbers[i % len(numbers)], percents[i % len(percents)], dates[i % len(dates)])
            for i in range(size)]
    df = spark.createDataFrame(rows, "n string, p string, d string")
    got = df.select(parse_grouped_number(trim_unicode("n")).alias("n"),
                    parse_signed_percent("p").alias("p"),
                    parse_day_month_or_iso_date("d").alias("d")).collect()
    for (n, p, d), r in zip(rows, got):
        assert r.n == py_number(n.strip(SPACES) if n is not None else None), n
        assert r.p == py_percent(p), p
        assert r.d == py_date(d), d
