"""What successive exports and purchases tell about clients: purchases split below the
confirmation minimum, registrations that exports drop, mistyped client codes, and how
many people an account dealt with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import PURCHASE_TYPE
from ..functions.text import email_key, parse_amount_text, parse_date_day

MONEY_TOTAL = "decimal(38,2)"
SKETCH_SIZE = 14  # as a power of two: estimates err by about 0.8 percent


def split_purchases(orders: DataFrame, minimum=10000, gap: int = 3) -> DataFrame:
    """Groups of a client's purchases, each below ``minimum`` and at most ``gap`` days after
    the one before, that reach ``minimum`` together.

    Purchases are added up by day first, so a client has no more rows to put in order than
    there are days, however much they buy.
    """
    day, amount = parse_date_day("txn_date"), parse_amount_text("investment_amt")
    daily = (orders.where(F.col("ucc").isNotNull() & (F.col("txn_type") == PURCHASE_TYPE))
             .withColumns({"day": day, "amount": amount})
             .where(F.col("day").isNotNull() & (F.col("amount") > 0) & (F.col("amount") < F.lit(minimum)))
             .groupBy("account", "ucc", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
                                                   F.collect_list("order_no").alias("orders")))
    days = Window.partitionBy("account", "ucc").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(days)) > gap, F.lit(True))
    return (daily.withColumn("starts", starts.cast("int")).withColumn("grp", F.sum("starts").over(days))
            .groupBy("account", "ucc", "grp").agg(
                F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_purchases"),
                F.sum("amount").cast(MONEY_TOTAL).alias("total"),
                F.sort_array(F.flatten(F.collect_list("orders"))).alias("order_nos"))
            .where(F.col("total") >= F.lit(minimum)).drop("grp"))


def dropped_registrations(sips: DataFrame) -> DataFrame:
    """Registrations missing from the export after one that lists them, and the first later
    export that lists them again.

    An account's exports are numbered by time. A gap in the numbers of those that list a
    registration is where it was missing.
    """
    exports = sips.groupBy("account", "source_file").agg(F.max("exported_at").alias("at"))
    numbered = exports.withColumn("no", F.row_number().over(Window.partitionBy("account").orderBy("at", "source_file")))
    following = numbered.select("account", (F.col("no") - 1).alias("no"), F.col("source_file").alias("missing_from"))
    row = F.struct("row_no", "ucc", "scheme", "sip_status")
    listed = (sips.groupBy("account", "sip_reg_no", "source_file").agg(F.max(row).alias("row"))
              .join(numbered.drop("at"), ["account", "source_file"]))
    later = Window.partitionBy("account", "sip_reg_no").orderBy("no")
    listed = listed.withColumns({"next_no": F.lead("no").over(later), "returned_in": F.lead("source_file").over(later)})
    return (listed.where(F.col("next_no").isNull() | (F.col("next_no") > F.col("no") + 1))
            .join(following, ["account", "no"])  # none follows an account's last export
            .select("account", "sip_reg_no", F.col("source_file").alias("last_file"), "missing_from", "returned_in",
                    "row.ucc", "row.scheme", "row.sip_status"))


def _spellings(code: Column, kinds: tuple[str, str]) -> Column:
    """Keys that two codes share exactly if one typing error or none tells them apart: the
    code, the code with a place left open, and the code without one character. ``kinds``
    name the first and the last, so that a code meets the other's shortened forms."""
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(code), F.lit(1))), lambda _: F.char_length(code) > 0)
    key = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    before, after = lambda i: F.substring(code, F.lit(1), i - 1), lambda i: F.substring(code, i + 1, F.char_length(code))
    return F.array_distinct(F.concat(
        F.array(key("same", code), key(kinds[0], code)),
        F.transform(places, lambda i: key("open", F.concat(before(i), F.lit("\0"), after(i)))),
        F.transform(places, lambda i: key(kinds[1], F.concat(before(i), after(i))))))


def client_code_suggestions(clients: DataFrame, txns: DataFrame) -> DataFrame:
    """For each code of ``txns(account, ucc)`` that its account's master lacks, the master
    codes that one typing error explains; case and surrounding blanks don't count.

    Codes meet through equal keys, so no code is compared with a whole account's.
    """
    known = clients.where(F.col("ucc").isNotNull()).select("account", "ucc").distinct()
    unknown = (txns.where(F.trim("ucc") != "").groupBy("account", "ucc").agg(F.count(F.lit(1)).alias("n_rows"))
               .join(known, ["account", "ucc"], "left_anti"))
    plain = F.upper(F.trim("ucc"))
    asked = unknown.select("account", "ucc", "n_rows", F.explode(_spellings(plain, ("longer", "shorter"))).alias("key"))
    offered = known.select("account", F.col("ucc").alias("suggestion"), F.explode(_spellings(plain, ("shorter", "longer"))).alias("key"))
    # Sizes are estimated before the keys are exploded: without the hint Spark would
    # broadcast a table many times larger than it looks.
    found = (asked.hint("merge").join(offered, ["account", "key"]).groupBy("account", "ucc", "suggestion", "n_rows")
             .agg(F.min(F.when(F.col("key.kind") == "same", 0).otherwise(1)).cast("long").alias("distance")))
    return found.select("account", "ucc", "suggestion", "distance", "n_rows",
                        F.count(F.lit(1)).over(Window.partitionBy("account", "ucc")).alias("n_suggestions"))


def people_by_day(clients: DataFrame, txns: DataFrame) -> DataFrame:
    """``(account, day, people)``: a mergeable sketch of the addresses of the clients with a
    row in ``txns(account, ucc, day)`` that day."""
    people = (clients.where(F.col("ucc").isNotNull()).select("account", "ucc", email_key("email").alias("person"))
              .where(F.col("person").isNotNull()).distinct())
    return (txns.where(F.col("day").isNotNull()).select("account", "ucc", "day").distinct().join(people, ["account", "ucc"])
            .groupBy("account", "day").agg(F.hll_sketch_agg("person", F.lit(SKETCH_SIZE)).alias("people")))


def recipients_by_period(sketches: DataFrame) -> DataFrame:
    """The number of different people in each week, month, quarter and year, estimated from
    the sketches of :func:`people_by_day` alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "day").cast("date").alias("period_start"))
                        for p in ("week", "month", "quarter", "year")])
    return (sketches.select("account", "people", F.explode(periods).alias("p"))
            .groupBy("account", "p.period", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("long").alias("n_recipients")))
