"""Every quote field read off landed pages agrees with a brute-force reading
by Python's html.parser, on the regular and the untidy table sets."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import data_dir
from html_reading import class_texts, quote_fields
from quotecast.functions.html import QUOTE_TEXTS, read_quote_texts
from quotecast.plans import ingest


def test_intraday_volatility_matches_html_parser(spark):
    import pandas as pd

    root = os.path.join(data_dir(), "sf0.01")
    pages = duckdb.sql(f"select symbol, fetched_at, html from '{root}/quote_pages.parquet'").df()
    rows = []
    for symbol, fetched_at, markup in pages.itertuples(index=False):
        close, _, low, high, _, _ = quote_fields(markup)
        if close is not None:
            outside = low is not None and high is not None and (close < low or close > high)
            rows.append((symbol, fetched_at.tz_convert("UTC").date(), close, outside))
    q = pd.DataFrame(rows, columns=["symbol", "bar_date", "quote", "outside"])
    want = q.groupby(["symbol", "bar_date"]).agg(n=("quote", "size"), lo=("quote", "min"),
                                                 hi=("quote", "max"), avg_q=("quote", "mean"),
                                                 out=("outside", "sum"))
    got = ingest.intraday_page_volatility(spark, root).toPandas().set_index(["symbol", "bar_date"])
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got.loc[key]
        assert (g.n_quotes, g.lowest, g.highest, g.n_outside) == (w.n, w.lo, w.hi, w.out)
        assert g.mean_quote == pytest.approx(w.avg_q, rel=1e-12)
        assert g.spread_pct == pytest.approx((w.hi - w.lo) / w.avg_q * 100, rel=1e-9)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_all_fields_match_html_parser(spark, table_set):
    root = os.path.join(data_dir(), table_set)
    got = {r.page_id: r for r in ingest.quote_page_fields(spark, root).collect()}
    pages = duckdb.sql(f"select page_id, html from '{root}/quote_pages.parquet'").fetchall()
    assert len(got) == len(pages)
    for page_id, markup in pages:
        r = got[page_id]
        have = (r.close, r.prev_close, r.day_low, r.day_high, r.open, r.change_percent_text)
        assert have == quote_fields(markup), page_id


# Made-up markup with what pages may hold around a quote.
MARKUP = [
    '<img class="px-last"> 17 <b>x</b>', '<div class=px-last>1<br>2<br/>3</div>4', '<p class="px-last">1<p>2</div>3',
    '<div><b><i class="px-last">1</b>2</i></div>3', '<div><span class="px-last">17</div>x</span>',
    """<a title="class=px-last">no</a><a class='x px-last'>yes &amp; &#49;&#x32 &nbsp3</a>""",
    '<!-- <b class="px-last">no</b> --><b class="px-last">7<!-- 8 -->9</b>', '<b class="px-last">&apos;1&#44;0&nbsp;</b>',
    """<script>var a="<b class='px-last'>1</b>"</script><b class="px-last">5 < 6 <3</b>""",
    '<b class="px-last"/>12<i class="px-last">3</i>', '<B CLASS="px-last">Q</B>', '<b data-class="px-last">Q</b>',
    '<b class="px-last"><script>x</b></script>1</b>2', '<b class="px-last">unclosed', '</b><b class="px-last">1</i>2</b>',
    '<ul><li class="px-stat">1<li class="px-stat">2</ul>3', "", None, "no tags", "<b class = px-last >1</b>",
    '<b class="a\npx-last\tb">1</b>', "<a href=/x/ class=px-last>8</a>9", '<b x="1>2" class="px-last">3</b>',
    '<b class="">1</b><b class>2</b><b class="px-last px-stat px-pct">3</b>', '<b class="px-last-x">1</b>',
    '<div class="px-last">' + "<i>1</i>" * 5000 + "</div>2",
]


def test_markup_matches_html_parser(spark):
    pages = spark.createDataFrame(list(enumerate(MARKUP)), "page int, html string")
    for row in read_quote_texts(pages).collect():
        texts = {token: class_texts(MARKUP[row.page] or "", token) for token, _ in QUOTE_TEXTS}
        assert row.quote_texts == [(texts[token][n:] or [None])[0] for token, n in QUOTE_TEXTS], MARKUP[row.page]


def test_pages_stay_in_the_jvm(spark, sf0001):
    plan = ingest.quote_page_fields(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
