"""Edge cases of grouping, matching, the zero guard, windows and escaping,
on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from rows import accounts, clients, lumpsums, sips
from txn_digest.config import RunConfig, Schedule
from txn_digest.functions.text import (format_day_first, normalize_key, parse_amount_text,
                                       parse_date_text)
from txn_digest.operators import activity
from txn_digest.operators import digests as D
from txn_digest.plans import runs as R

AS_OF = datetime(2024, 3, 15, 10, 0, 0)
RUN = Schedule.single(AS_OF)
CFG = RunConfig(as_of=AS_OF)


def _sip_digests(spark, master, sip_rows, compat=False):
    return D.sip_digests(clients(spark, master), sips(spark, sip_rows), RUN, CFG, compat).collect()


def _lump_digests(spark, master, lump_rows, compat=False):
    return D.lumpsum_digests(clients(spark, master), lumpsums(spark, lump_rows), RUN, CFG,
                             compat).collect()


def test_namesakes_with_two_addresses_get_two_messages_by_default(spark):
    master = [("A", "U1", "Ann", "a1@x.example", 2), ("A", "U2", "Ann", "a2@x.example", 3)]
    sip_rows = [(1, "A", "U1", "S1", "100", "12-03-2024", 2),
                (2, "A", "U2", "S2", "200", "12-03-2024", 3)]
    default = _sip_digests(spark, master, sip_rows)
    assert sorted(r.to_address for r in default) == ["a1@x.example", "a2@x.example"]
    compat = _sip_digests(spark, master, sip_rows, compat=True)
    assert len(compat) == 1 and compat[0].to_address == "a2@x.example"
    assert compat[0].n_items == 2 and compat[0].kind == "sip_multi"


def test_same_name_and_address_on_two_codes_is_one_digest(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2), ("A", "U2", "Ann", "a@x.example", 3)]
    sip_rows = [(1, "A", "U1", "S1", "100", "12-03-2024", 2),
                (2, "A", "U2", "S2", "200", "12-03-2024", 3)]
    out = _sip_digests(spark, master, sip_rows)
    assert len(out) == 1 and out[0].n_items == 2


def test_accounts_never_share_a_message(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2), ("B", "U1", "Ann", "a@x.example", 2)]
    sip_rows = [(1, "A", "U1", "S1", "100", "12-03-2024", 2),
                (2, "B", "U1", "S1", "100", "12-03-2024", 2)]
    for compat in (False, True):
        out = _sip_digests(spark, master, sip_rows, compat)
        assert sorted(r.account for r in out) == ["A", "B"]


def test_blank_codes_match_only_in_compat(spark):
    master = [("A", None, "Ann", "a@x.example", 2)]
    sip_rows = [(1, "A", None, "S1", "100", "12-03-2024", 2)]
    assert _sip_digests(spark, master, sip_rows) == []
    assert len(_sip_digests(spark, master, sip_rows, compat=True)) == 1


def test_codes_compare_as_exact_text(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    assert _sip_digests(spark, master, [(1, "A", "u1", "S1", "100", "12-03-2024", 2)]) == []
    assert _sip_digests(spark, master, [(1, "A", " U1", "S1", "100", "12-03-2024", 2)]) == []


def test_zero_placeholder_first_row(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    rows = [(1, "A", "U1", "ANN", "S1", "0", "12-03-2024", 3),
            (2, "A", "U1", "ANN", "S2", "500", "12-03-2024", 4),
            (3, "A", "U1", "ANN", "S3", "20,000", "12-03-2024", 5)]
    default = _lump_digests(spark, master, rows)
    assert [i.amount for i in default[0].items] == ["20,000.00"]
    compat = _lump_digests(spark, master, rows, compat=True)
    assert [i.amount for i in compat[0].items] == ["500", "20,000"]


def test_placeholder_twins_lose_only_one_copy(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    rows = [(1, "A", "U1", "ANN", "S1", None, "12-03-2024", 3),
            (1, "A", "U1", "ANN", "S1", None, "12-03-2024", 3),
            (3, "A", "U1", "ANN", "S3", "abc", "12-03-2024", 5)]
    compat = _lump_digests(spark, master, rows, compat=True)
    assert [i.amount for i in compat[0].items] == ["0", "abc"]


def test_no_lump_sums_still_sends_sip_messages(spark, scratch):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    out = R.weekly_outbox_run(clients(spark, master),
                              sips(spark, [(1, "A", "U1", "S1", "100", "12-03-2024", 2)]),
                              lumpsums(spark, []), accounts(spark, ["A"]), scratch, CFG).collect()
    assert [r.kind for r in out] == ["sip_single"]


def test_window_includes_both_ends(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    rows = [(1, "A", "U1", "S1", "100", "08-03-2024 10:00:00", 2),
            (2, "A", "U1", "S2", "100", "15-03-2024 10:00:00", 3),
            (3, "A", "U1", "S3", "100", "08-03-2024 09:59:59", 4),
            (4, "A", "U1", "S4", "100", "15-03-2024 10:00:01", 5)]
    out = _sip_digests(spark, master, rows)
    assert [i.scheme for i in out[0].items] == ["S1", "S2"]


def test_threshold_is_per_row_and_inclusive(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2)]
    rows = [(1, "A", "U1", "ANN", "S1", "9,999.99", "12-03-2024", 3),
            (2, "A", "U1", "ANN", "S2", "10,000.00", "12-03-2024", 4)]
    out = _lump_digests(spark, master, rows)
    assert [i.scheme for i in out[0].items] == ["S2"]


def test_missing_names_are_dropped_or_filled(spark):
    master = [("A", "U1", None, None, 2)]
    rows = [(1, "A", "U1", "ANN", "S1", "20,000", "12-03-2024", 3)]
    assert _lump_digests(spark, master, rows) == []
    compat = _lump_digests(spark, master, rows, compat=True)
    assert compat[0].investor == "0" and compat[0].to_address == "0"
    assert not compat[0].deliverable


def test_missing_address_is_undeliverable(spark):
    out = _sip_digests(spark, [("A", "U1", "Ann", None, 2)],
                       [(1, "A", "U1", "S1", "100", "12-03-2024", 2)])
    assert out[0].to_address is None and out[0].deliverable is False


def test_day_first_dates_and_bad_values(spark):
    df = spark.createDataFrame(
        [("03-04-2024", "abc"), ("31-02-2024", "1,23,456.50"), ("3/4/2024", " 12 "),
         ("03-apr-2024", "-5.5"), ("2024-04-03", "1,OOO.00"), ("45123", "Rs. 5000"),
         ("  03-04-2024 13:45:10 ", "5.555"), (None, None)], "d string, a string")
    got = df.select(parse_date_text("d").alias("t"), parse_amount_text("a").cast("string")
                    .alias("v")).collect()
    assert [r.t for r in got] == [datetime(2024, 4, 3), None, datetime(2024, 4, 3),
                                  datetime(2024, 4, 3), datetime(2024, 4, 3), None,
                                  datetime(2024, 4, 3, 13, 45, 10), None]
    assert [r.v for r in got] == [None, "123456.50", "12.00", "-5.50", None, None, None, None]


def test_duplicated_master_row_doubles_the_items(spark):
    master = [("A", "U1", "Ann", "a@x.example", 2), ("A", "U1", "Ann", "a@x.example", 7)]
    out = _sip_digests(spark, master, [(1, "A", "U1", "S1", "100", "12-03-2024", 2)])
    assert len(out) == 1 and out[0].n_items == 2


def test_scheme_text_is_escaped_in_bodies(spark):
    out = _sip_digests(spark, [("A", "U1", "Ann & Co <Ltd>", "a@x.example", 2)],
                       [(1, "A", "U1", 'A&B <Growth> "x"', "100", "12-03-2024", 2)])
    body = out[0].body
    assert "A&amp;B &lt;Growth&gt; &quot;x&quot;" in body
    assert "Ann &amp; Co &lt;Ltd&gt;" in body
    assert out[0].items[0].scheme == 'A&B <Growth> "x"'


def test_same_run_written_twice_keeps_rows_and_ids(spark, scratch):
    master = clients(spark, [("A", "U1", "Ann", "a@x.example", 2)])
    s = sips(spark, [(1, "A", "U1", "S1", "100", "12-03-2024", 2)])
    lump = lumpsums(spark, [(1, "A", "U1", "ANN", "S1", "20,000", "12-03-2024", 3)])
    acc = accounts(spark, ["A"])
    first = R.weekly_outbox_run(master, s, lump, acc, scratch, CFG).collect()
    second = R.weekly_outbox_run(master, s, lump, acc, scratch, CFG).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert spark.read.parquet(scratch).where(F.col("run_date") == AS_OF.date()).count() == 2


def test_client_codes_typed_as_numbers_read_as_their_digits(spark):
    codes = spark.createDataFrame([(12345678.0,), (1.5,), (None,)], "code double")
    assert [r[0] for r in codes.select(normalize_key("code", numeric=True)).collect()] == [
        "12345678", "1.5", None]
    texts = spark.createDataFrame([(" 007a",), (None,)], "code string")
    assert [r[0] for r in texts.select(normalize_key("code")).collect()] == [" 007a", None]


def test_dates_print_day_first(spark):
    days = spark.createDataFrame([(datetime(2024, 3, 9, 23, 59),), (None,)], "day timestamp")
    assert [r[0] for r in days.select(format_day_first("day")).collect()] == ["09-03-2024", None]


def test_digest_counts_equal_the_digests(spark):
    master = clients(spark, [("A", "U1", "Ann Example", "ann@example.com", 2),
                             ("A", "U2", "Bo Example", None, 3)])
    sip_rows = sips(spark, [(1, "A", "U1", "Alpha", "500", "15-03-2024", 2),
                            (2, "A", "U1", "Beta", "500", "14-03-2024", 3),
                            (3, "A", "U2", "Alpha", "500", "15-03-2024", 4)])
    lump_rows = lumpsums(spark, [(1, "A", "U1", "ANN", "Alpha", "20,000.00", "14-03-2024", 3),
                                 (2, "A", "U2", "BO", "Alpha", "9,999.99", "14-03-2024", 4)])
    columns = ["account", "run_date", "kind", "investor", "to_address", "n_items", "deliverable"]
    args = (master, sip_rows, lump_rows, RUN, CFG)
    counted = D.run_digest_counts(*args).select(columns).collect()
    assert len(counted) == 3
    assert sorted(counted, key=str) == sorted(D.run_digest_table(*args).select(columns).collect(), key=str)


def test_registrations_are_late_after_more_than_seven_days(spark):
    rows = sips(spark, [(1, "A", "U1", "Alpha", "500", "05-03-2024", 2),
                        (2, "A", "U1", "Alpha", "500", "08-03-2024 08:00:00", 3),  # seven days to the second
                        (3, "A", "U1", "Alpha", "500", "31-02-2024", 4)])
    found = activity.late_sip_registrations(rows).collect()
    assert [(str(r.week_start)[:10], r.n_registrations, r.n_late, r.late_share) for r in found] == [
        ("2024-03-04", 2, 1, 0.5)]
