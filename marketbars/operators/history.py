"""What was known when: past states of feed bars, stored closes before a day, and quantiles of any range of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketbars.functions.dates import calendar_date
from marketbars.schemas import PRICE_COLUMNS

SKETCH_SIZE = 2048  # keeps the rank error of merged sketches well below 0.01
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def bar_history(updates: DataFrame) -> DataFrame:
    """Every state the feed gave a bar, with the span of time (valid_from, valid_to) in which it held.

    A bar's state is its last update, ties in received_at going to the larger
    update_id.  Updates that change no value lengthen the span; the last span has no
    end.  Repeats and arrival order cannot change the result.
    """
    bar, values = ["stockcode", "date"], [*PRICE_COLUMNS, "volume"]
    states = updates.groupBy(*bar, "received_at").agg(F.max_by(F.struct(*values), "update_id").alias("state"))
    in_time = Window.partitionBy(*bar).orderBy("received_at")
    place = F.row_number().over(in_time)
    changed = states.withColumn("same", (place > 1) & F.lag("state").over(in_time).eqNullSafe(F.col("state"))).where("not same")
    return changed.select(*bar, "state.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))


def day_changes(updates: DataFrame, prices: DataFrame) -> DataFrame:
    """Each update once, beside the symbol's last stored close before the update's day.

    The day before is looked up once for each symbol and day that the feed names, in
    one ordered pass over the symbol's days.  Stored rows are merged by day first, so
    the calendar bounds a pass however many rows a busy symbol has.
    """
    once = updates.select("update_id", "stockcode", "date", F.col("close").cast("double").alias("close")).distinct()
    stored = (
        prices.select("stockcode", calendar_date("date").alias("day"), F.col("close").cast("double").alias("close"))
        .where("day is not null and close > 0 and close < double('infinity')")
        .groupBy("stockcode", "day").agg(F.max("close").alias("close"))
    )
    asked = updates.select("stockcode", calendar_date("date").alias("day")).where("day is not null").distinct()
    days = stored.select("stockcode", "day", F.lit(1).alias("kind"), F.struct("day", "close").alias("stored"))
    days = days.unionByName(asked.withColumn("kind", F.lit(0)), allowMissingColumns=True)  # a day's question comes before its own bar
    earlier = Window.partitionBy("stockcode").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("previous", F.last("stored", ignorenulls=True).over(earlier)).where("kind = 0 and previous is not null")
    known = known.select("stockcode", "day", F.col("previous.day").cast("string").alias("previous_date"), F.col("previous.close").alias("previous_close"))
    rows = once.withColumn("day", calendar_date("date")).join(known, ["stockcode", "day"], "left")
    return rows.select("update_id", "stockcode", "date", "close", "previous_date", "previous_close", (F.col("close") / F.col("previous_close") - 1).alias("change"))


def quotes_at_request(requests: DataFrame, updates: DataFrame, prices: DataFrame) -> DataFrame:
    """Each distinct request with the (date, close) of its symbol that was known at that moment, both null if none was.

    Known are the feed's closes received by then and the stored closes of earlier UTC
    days.  The latest date counts; on one date the feed goes before the price table,
    with its last update, and there the greatest close.

    What is best known never gets worse, so it is a running maximum.  It is taken over
    whole days first and then within each day that has a request: a busy symbol is
    split by day, and nothing learnt later can change an answer.
    """
    def known(rows: DataFrame, at, *order) -> DataFrame:
        close, day = F.col("close").cast("double"), calendar_date("date")
        best = F.struct(day.alias("date"), *(c.alias(f"o{k}") for k, c in enumerate(order)), close.alias("close"))
        return rows.where(close.isNotNull() & day.isNotNull()).select("stockcode", at.alias("at"), best.alias("best"))

    none = F.lit(None)
    stored = known(prices, F.date_add(calendar_date("date"), 1).cast("timestamp"), F.lit(0), none.cast("timestamp"), none.cast("long"))
    facts = known(updates, F.col("received_at"), F.lit(1), F.col("received_at"), F.col("update_id")).unionByName(stored)
    facts = facts.groupBy("stockcode", "at").agg(F.max("best").alias("best")).withColumn("day", F.to_date("at"))

    asked = requests.select("request_id", "requested_at", "stockcode").distinct()
    moments = asked.where("stockcode IS NOT NULL").select("stockcode", F.col("requested_at").alias("at"), F.to_date("requested_at").alias("day")).distinct()
    days = facts.groupBy("stockcode", "day").agg(F.max("best").alias("best")).unionByName(moments.select("stockcode", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("stockcode", "day").agg(F.max("best").alias("best"))
    before = Window.partitionBy("stockcode").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("stockcode", "day", F.max("best").over(before).alias("earlier"))

    of_day = facts.join(moments.select("stockcode", "day").distinct(), ["stockcode", "day"], "left_semi")
    both = of_day.withColumn("asks", F.lit(False)).unionByName(moments.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("stockcode", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = both.withColumn("today", F.max("best").over(so_far)).where("asks").join(days, ["stockcode", "day"])
    best = F.greatest("today", "earlier")  # ignores nulls
    answers = answers.select("stockcode", F.col("at").alias("requested_at"), best["date"].cast("string").alias("date"), best["close"].alias("close"))
    return asked.join(answers, ["stockcode", "requested_at"], "left").select("request_id", "requested_at", "stockcode", "date", "close")


def price_sketches(bars: DataFrame) -> DataFrame:
    """(year, prices, sketch, stockcode): a mergeable summary of the adjusted closes of each symbol and year."""
    price = F.col("adjclose").cast("double")
    dated = bars.select("stockcode", F.year(calendar_date("date")).alias("year"), price.alias("price"))
    finite = dated.where("year is not null and abs(price) < double('infinity')")
    return finite.groupBy("stockcode", "year").agg(F.count("*").alias("prices"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")).select(
        "year", "prices", "sketch", "stockcode"
    )


def quantiles_of_years(sketches: DataFrame) -> DataFrame:
    """Quantiles of every range of years that starts and ends with a priced year, from `price_sketches` alone."""
    years = sketches.groupBy("stockcode").agg(F.array_sort(F.collect_list(F.struct("year", "prices", "sketch"))).alias("years"))
    first = years.select("stockcode", F.posexplode("years").alias("low", "first"), "years")
    ranges = first.select("stockcode", "first", F.posexplode(F.expr("slice(years, low + 1, size(years))")).alias("more", "last"), F.expr("slice(years, low + 1, size(years))").alias("years"))
    inside = F.expr("slice(years, 2, more)")
    total = F.aggregate(inside, F.col("first.prices"), lambda n, y: n + y["prices"])
    merged = F.aggregate(inside, F.col("first.sketch"), lambda s, y: F.kll_sketch_merge_double(s, y["sketch"]))
    ranges = ranges.select("stockcode", F.col("first.year").alias("first_year"), F.col("last.year").alias("last_year"), total.alias("prices"), merged.alias("sketch"))
    return ranges.select("stockcode", "first_year", "last_year", "prices", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
