"""Properties: amounts survive formatting, date text follows its rule, and
digests do not depend on how the input is partitioned."""

from __future__ import annotations

import calendar
import re
from datetime import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import data_dir
from txn_digest.config import RunConfig, Schedule
from txn_digest.functions.text import format_amount, parse_amount_text, parse_date_text
from txn_digest.operators import digests as D
from txn_digest.sources.tables import read_table

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def python_date_rule(text):
    """The date-text rule written plainly, to compare the Spark expression with."""
    if text is None:
        return None
    t = text.strip(" ")
    forms = [(r"(\d{1,2})-(\d{1,2})-(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?", "dmy"),
             (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"), (r"(\d{2})-([A-Za-z]{3})-(\d{4})", "dMy"),
             (r"(\d{4})-(\d{2})-(\d{2})", "ymd")]
    for pattern, order in forms:
        m = re.fullmatch(pattern, t)
        if not m:
            continue
        g = m.groups()
        if order == "ymd":
            y, mo, d = int(g[0]), int(g[1]), int(g[2])
        elif order == "dMy":
            if g[1].upper() not in MONTHS:
                return None
            d, mo, y = int(g[0]), MONTHS.index(g[1].upper()) + 1, int(g[2])
        else:
            d, mo, y = int(g[0]), int(g[1]), int(g[2])
        hh, mm, ss = (int(g[3]), int(g[4]), int(g[5])) if len(g) > 3 and g[3] else (0, 0, 0)
        if not (1 <= y and 1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]
                and hh < 24 and mm < 60 and ss < 60):
            return None
        return datetime(y, mo, d, hh, mm, ss)
    return None


def date_texts():
    day, month = st.integers(0, 33), st.integers(0, 13)
    year = st.integers(2020, 2026)
    clock = st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))
    dash = st.builds(lambda d, m, y, pad: f"{d:0{pad}d}-{m:0{pad}d}-{y}", day, month, year,
                     st.sampled_from([1, 2]))
    timed = st.builds(lambda s, c: f"{s} {c[0]:02d}:{c[1]:02d}:{c[2]:02d}", dash, clock)
    slash = st.builds(lambda d, m, y: f"{d}/{m}/{y}", day, month, year)
    named = st.builds(lambda d, m, y: f"{d:02d}-{m}-{y}", day,
                      st.sampled_from(MONTHS + ["apr", "Sep", "Foo"]), year)
    iso = st.builds(lambda d, m, y: f"{y}-{m:02d}-{d:02d}", day, month, year)
    junk = st.sampled_from(["TBD", "N/A", "45123", "", "  ", "2024/01/02", "1-1-24", "1-1-2024\n"])
    spaced = st.builds(lambda s: f"  {s} ", dash)
    return st.one_of(dash, timed, slash, named, iso, junk, spaced, st.none())


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=60))
def test_date_text_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_date_text("t").alias("v")).collect()]
    assert got == [python_date_rule(t) for t in texts]


@SETTINGS
@given(st.lists(st.decimals(min_value=Decimal("-9999999999.99"),
                            max_value=Decimal("9999999999.99"), places=2,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=60))
def test_parsing_a_formatted_amount_gives_it_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = df.select("v", parse_amount_text(format_amount("v")).alias("w")).collect()
    assert all(r.v == r.w for r in back)


@SETTINGS
@given(st.integers(1, 12), st.integers(1, 12))
def test_digests_do_not_depend_on_partitioning(spark, n_clients, n_sips):
    root = data_dir("sf0.001")
    as_of = datetime(2024, 4, 15, 10, 30)
    clients = read_table(spark, root, "client_master")
    sips = read_table(spark, root, "sip_registrations")

    def run(c, s):
        out = D.sip_digests(c, s, Schedule.single(as_of), RunConfig(as_of=as_of))
        return sorted((r.account, r.investor or "", r.to_address or "", r.body)
                      for r in out.collect())
    assert run(clients.repartition(n_clients), sips.repartition(n_sips)) == run(clients, sips)
