"""Mixing text sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, Window as W

from marketbars.llm.frames import hashed_share, kept, spread_if_small, whole_text, word_count


def _ranked(sources: DataFrame) -> DataFrame:
    """`sources` plus rank, from 0 in code point order with the null source last, without one task that sorts them all."""
    ordered = sources.select("*", F.col("source").isNull().alias("_last"))
    ranges = kept(ordered.repartitionByRange("_last", F.col("source").asc_nulls_last()).withColumn("_part", F.spark_partition_id()))
    counts = ranges.groupBy("_part").agg(F.count("*").alias("_n"))  # one row for each partition
    offsets = counts.select("_part", (F.sum("_n").over(W.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(W.partitionBy("_part").orderBy("_last", "source")) - 1
    return ranges.withColumn("_place", place).join(offsets, "_part").select("source", "source_size", (F.col("_before") + F.col("_place")).alias("rank"))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row a source.

    Sources in code point order, null last, take the weights in turn and share the
    total size by weight.  No target exceeds `most` times its source's size: what is
    above goes to the other sources by weight until none is above.
    """
    weight = F.get(F.array(*map(F.lit, map(float, weights))), (F.col("rank") % len(weights)).cast("int"))
    sources = kept(_ranked(sizes).select("source", "source_size", (most * F.col("source_size")).alias("cap"), weight.alias("weight")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:  # each turn caps at least one more source, or ends
        capped = F.col("cap") <= per_weight * F.col("weight")
        fixed, free = sources.agg(F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))).first()
        level = (total - (fixed or 0.0)) / free if free else per_weight
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    return sources.select("source", "source_size", F.least("cap", F.lit(per_weight) * F.col("weight")).alias("target"))


def mix_sources(
    df: DataFrame, weights: Sequence[float], id: str = "doc_id", text: str = "text", source: str = "source", most: float = 3.0, seed: int = 0, draws: int = 32
) -> DataFrame:
    """Every row of `df` without its text, plus size, source_size, target and copies.

    size counts the text's words, 0 for null.  A document is to appear copies times:
    its source's rate (target / source_size) rounded down, plus one more with a
    probability equal to the fraction.  Of `draws` such draws over a source's documents,
    the one that comes nearest to the source's target holds, so that sources of few or
    very uneven documents meet theirs too.  A draw depends on the id, the seed and its
    number only, so reruns agree and rows of one source that share an id share the draw.
    Sources without words have a target of 0 and no copies.  Columns with the new names
    are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    rest = [c for c in df.columns if c != text and c not in made]
    rows = kept(df.select(*rest, F.col(source).alias("_source"), word_count(whole_text(text)).alias("size")))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = spread_if_small(targets.withColumn("_whole", F.floor(rate)).withColumn("_fraction", rate - F.floor(rate)))

    def extra(draw):
        return hashed_share(F.col(id), F.lit(seed), draw) < F.col("_fraction")

    in_source = F.col("_source").eqNullSafe(F.col("_of"))
    words = [F.sum(F.when(extra(F.lit(k)), F.col("size")).otherwise(0)) for k in range(draws)]
    drawn = rows.join(targets.select("_of", "_fraction"), in_source).groupBy(F.col("_of").alias("_drawn")).agg(F.array(*words).alias("_words"))
    misses = F.transform("_words", lambda x: F.abs(x + F.col("_whole") * F.col("source_size") - F.col("target")))
    nearest = (F.array_position(misses, F.array_min(misses)) - 1).cast("int")
    chosen = spread_if_small(targets.join(drawn, F.col("_of").eqNullSafe(F.col("_drawn"))).withColumn("_draw", nearest).drop("_words", "_drawn"))
    copies = F.col("_whole") + extra(F.col("_draw")).cast("long")
    return rows.join(chosen, in_source).select(*rest, "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(df: DataFrame, copies: DataFrame, id: str = "doc_id", source: str = "source") -> DataFrame:
    """`df` with each row as often as `copies`, made by `mix_sources`, says, with all its columns.

    Rows of one source that share an id, null included, have the same number of copies,
    so each is repeated by itself.  Rows that `copies` lacks are left out.
    """
    times = copies.where("copies > 0").select(F.col(id).alias("_id"), F.col(source).alias("_source"), F.col("copies").alias("_copies")).distinct()
    met = df.join(times, F.col(id).eqNullSafe(F.col("_id")) & F.col(source).eqNullSafe(F.col("_source")))
    return met.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*df.columns)
