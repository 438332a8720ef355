"""Groups of texts that share most of their five-word shingles, without comparing all pairs.

Two texts link when their shingle sets have a Jaccard similarity of at least 0.75.
Then at least 75% of either set lies in the other, which gives three exact filters:

1. Of the first 40% of a set in hash order, at least 15% of the set's size lies in
   the first 40% of the partner's.  Texts without that many shared shingles are out.
2. Among the remaining texts, at least 75% of the whole set is shared with others.
3. Any partner shares one of the shingles left after dropping the (15% - 1) most
   common ones, so what these rarer shingles connect is searched as one block.

In a block the partners of a text are found by T-occurrence search over inverted
lists.  Equal sets count as one text throughout, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, Window as W

from marketbars.llm.bloom import filter_of, may_be_in
from marketbars.llm.components import components
from marketbars.llm.frames import kept, shuffle_partitions, spread_if_small, whole_text
from marketbars.llm.words import mixed, shingle_sets

SIMILAR = 75  # per cent of the union that two linked sets share
PREFIX, PREFIX_SHARED = 40, 15  # per cent of a set; follow from SIMILAR as said above
POSTINGS_A_PACK = 1 << 19
SHINGLES_A_CELL = 1 << 17
CENTRAL_TEXTS = 32
PROBE_COST = 0.01  # of looking up a long list against merging it


def signature(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set that is the same for equal sets only."""
    if not len(shingles):
        return 0
    total = mixed(shingles.view(np.uint64)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


class InvertedLists:
    """For each shingle the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        order = np.lexsort((owner, shingles))
        self.owners = owner[order]
        self.shingles, self.at, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.entries = np.repeat(np.arange(len(self.shingles)), self.lengths) * len(sets) + self.owners

    def having(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(sets that share at least `least` shingles with the query, how many).

        As in DivideSkip, short lists are merged and the longest ones only probed for
        sets that the merge has not ruled out.
        """
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        k = np.searchsorted(self.shingles, query)
        k, query = k[k < len(self.shingles)], query[k < len(self.shingles)]
        k = k[self.shingles[k] == query]
        if len(k) < least or not len(k):
            return none
        k = k[np.argsort(self.lengths[k], kind="stable")]
        n_long = min(least - 1, int(least / (PROBE_COST * np.log2(self.lengths[k[-1]] + 1) + 1)))
        while n_long and self.lengths[k[-n_long]] < 8:
            n_long //= 2  # short lists are cheaper to merge
        short, long = k[: len(k) - n_long], k[len(k) - n_long :]
        ends = np.cumsum(self.lengths[short])
        places = np.arange(ends[-1]) + np.repeat(self.at[short] - ends + self.lengths[short], self.lengths[short])
        count = np.bincount(self.owners[places], minlength=len(self.sizes))
        found = np.flatnonzero(count >= least - n_long)
        count = count[found]
        if n_long and len(found):
            wanted = long[:, None] * len(self.sizes) + found
            spot = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            count = count + (self.entries[spot] == wanted).sum(axis=0)
        enough = count >= least
        return found[enough], count[enough]


def linking_pairs(ids: list[int], sets: list[np.ndarray], listed: list[bool], asks: list[bool]) -> list[tuple[int, int]]:
    """Links from asking to listed sets that connect all that any link between them connects."""
    group = list(range(len(ids)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    index = [i for i, yes in enumerate(listed) if yes]
    lists, apart, out = InvertedLists([sets[i] for i in index]), len(ids) - 1, []
    for i in (i for i, yes in enumerate(asks) if yes):
        if not apart:
            break
        size = len(sets[i])
        found, shared = lists.having(sets[i], -(-SIMILAR * size // 100))
        linked = 100 * shared >= SIMILAR * (size + lists.sizes[found] - shared)
        for j in found[linked].tolist():
            a, b = root(i), root(index[j])
            if a != b:
                group[a] = b
                apart -= 1
                out.append((ids[i], ids[index[j]]))
    return out


def _packed(sets: Iterator[tuple[int, int, np.ndarray]], slices: int) -> Iterator[pa.RecordBatch]:
    """Shingles of (signature, size, shingles) rows dealt to slices by hash, four bytes each.

    Within its slice a shingle is known by half of its hash.  Different ones that agree
    in it look shared, so a filter may pass a set too many, never one too few.
    """

    def dealt(rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(rows)), [len(s) for _, _, s in rows])
        shingles = np.concatenate([s for _, _, s in rows])
        to = (shingles.view(np.uint64) % np.uint64(slices)).astype(np.int64)
        shingles = (shingles.view(np.uint64) >> np.uint64(24)).astype(np.uint32)
        order = np.argsort(to, kind="stable")
        ids, at = np.unique(to[order], return_index=True)
        about = np.array([(g, n) for g, n, _ in rows], np.int64)
        columns: list[list] = [[], [], []]
        for part in np.split(order, at[1:]):
            who, n = np.unique(owner[part], return_counts=True)
            for c, x in zip(columns, (about[who], n, shingles[part])):
                c.append(x.tobytes())
        return pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c, pa.binary()) for c in columns)], names=["slice", "sets", "counts", "shingles"])

    rows, size = [], 0
    for row in sets:
        if len(row[2]):
            rows.append(row)
            size += len(row[2])
        if size >= POSTINGS_A_PACK:
            yield dealt(rows)
            rows, size = [], 0
    if rows:
        yield dealt(rows)


def _shared_counts(packs: DataFrame) -> DataFrame:
    """(sig, n, shared, popularity): how many packed shingles of a set other sets have too, and in how many sets in all."""

    def counted(table: pa.Table) -> pa.Table:
        about = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 2) for x in table["sets"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        shingles = np.concatenate([np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()])
        _, first, set_of = np.unique(about[:, 0], return_index=True, return_inverse=True)
        once = np.zeros(len(about), bool)
        once[first] = True  # copies of a set count once
        owner, shingles = np.repeat(set_of[once], counts[once]), shingles[np.repeat(once, counts)]
        _, run, n = np.unique(shingles, return_inverse=True, return_counts=True)
        n = n[run]
        shared, popularity = np.bincount(owner, n > 1), np.bincount(owner, np.where(n > 1, n, 0))
        some = np.flatnonzero(shared)
        about = about[first][some]
        return pa.table({"sig": about[:, 0], "n": about[:, 1], "shared": shared[some].astype(np.int64), "popularity": popularity[some].astype(np.int64)})

    by_slice = packs.groupBy("slice").applyInArrow(counted, "sig long, n long, shared long, popularity long")
    return by_slice.groupBy("sig", "n").agg(F.sum("shared").alias("shared"), F.sum("popularity").alias("popularity"))


PACK = "slice long, sets binary, counts binary, shingles binary"


def _candidates(df: DataFrame, id: str, text: str, sets: DataFrame) -> DataFrame:
    """(sig, n, shingles, popularity) of the sets that pass the first two filters, each once."""
    slices = 4 * shuffle_partitions(df)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(((signature(s), len(s), s[: -(-PREFIX * len(s) // 100)].copy()) for b in batches for s in shingle_sets(b.column(0))), slices)

    def wholes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for b in batches:
                for sig, s in zip(b.column(0).to_pylist(), b.column(1)):
                    s = s.values.to_numpy()
                    yield sig, len(s), s

        yield from _packed(rows(), slices)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(pa.array(wanted.value.may_have(b.column(0).to_numpy())))
            found = list(shingle_sets(b.column(1)))
            sigs = pa.array([signature(s) for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), sigs, pa.array(found, pa.list_(pa.int64()))], names=["row_hash", "sig", "shingles"])

    some = _shared_counts(df.select(whole_text(text)).mapInArrow(prefixes, PACK)).where(100 * F.col("shared") >= PREFIX_SHARED * F.col("n"))
    one_each = kept(sets.join(some.select("sig"), "sig").groupBy("sig").agg(F.min("row_hash").alias("row_hash")))
    wanted = df.sparkSession.sparkContext.broadcast(filter_of(one_each, "row_hash"))
    texts = df.select(F.xxhash64(id).alias("row_hash"), whole_text(text).alias("text")).mapInArrow(described, "row_hash long, sig long, shingles array<long>")
    full = kept(texts.dropDuplicates(["sig"]).select("sig", "shingles"))  # with a few sets that the filter lets through by chance
    again = _shared_counts(full.mapInArrow(wholes, PACK)).where(100 * F.col("shared") >= SIMILAR * F.col("n"))
    return kept(full.join(again.select("sig", "n", "popularity"), "sig"))


def _blocks(found: DataFrame) -> DataFrame:
    """`found` plus block: sets in different blocks cannot link."""
    prefix = F.slice("shingles", 1, F.ceil(F.col("n") * PREFIX / 100).cast("int"))
    postings = found.select("sig", "n", F.explode(prefix).alias("shingle"))
    lists = postings.groupBy("shingle").agg(F.count("*").alias("length"), F.min("sig").alias("first")).where("length > 1")
    nth = F.row_number().over(W.partitionBy("sig").orderBy(F.desc("length"), "shingle"))
    rare = postings.join(lists, "shingle").withColumn("nth", nth).where(F.col("nth") >= F.ceil(F.col("n") * PREFIX_SHARED / 100))
    return found.join(components(rare.select("sig", "first")).toDF("sig", "block"), "sig")


def _search(cells: DataFrame) -> DataFrame:
    """Links within each (block, cell) of (sig, shingles, listed, asks) rows."""

    def searched(table: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy() for s in table["shingles"]]
        pairs = linking_pairs(table["sig"].to_pylist(), sets, table["listed"].to_pylist(), table["asks"].to_pylist())
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return cells.groupBy("block", "cell").applyInArrow(searched, "a long, b long")


def _dealt(sets: DataFrame, listed_parts: str, asking_parts: str) -> DataFrame:
    """Every set in each cell where it is needed: listed in its part, asking in its own, so that all pairs of parts meet."""
    cell = F.concat_ws("-", "part", "own")
    part, own = (F.pmod(F.xxhash64("sig", F.lit(k)), F.col(n)).cast("int") for k, n in ((1, listed_parts), (0, asking_parts)))
    listed = sets.where("is_listed").withColumn("part", part).withColumn("own", F.explode(F.sequence(F.lit(0), F.col(asking_parts) - 1)))
    asking = sets.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col(listed_parts) - 1)))
    return listed.select("block", cell.alias("cell"), "sig", "shingles", F.lit(True).alias("listed"), F.lit(False).alias("asks")).union(
        asking.select("block", cell.alias("cell"), "sig", "shingles", F.lit(False).alias("listed"), F.lit(True).alias("asks"))
    )


def _placed(found: DataFrame, cell_shingles: int) -> tuple[DataFrame, DataFrame]:
    """(sets of blocks that fit into one cell, the others with the number of cells they need)."""
    cells = found.groupBy("block").agg(F.ceil(F.sum("n") / cell_shingles).cast("int").alias("cells")).where("cells > 1")
    sets = kept(found.join(spread_if_small(cells), "block", "left"))
    alone = sets.where("cells is null").select("block", F.lit("").alias("cell"), "sig", "shingles", F.lit(True).alias("listed"), F.lit(True).alias("asks"))
    return alone, sets.where("cells is not null")


def _links(found: DataFrame, cell_shingles: int) -> DataFrame:
    """(a, b) links that connect every two sets that any chain of links connects.

    A block of up to `cell_shingles` is one cell.  A larger one is cut: first all its
    sets ask the few whose shingles are the most popular, which gathers copies of one
    text around them.  Then only sets outside the block's largest group are listed, in
    parts, and every part is asked by all sets of the block.
    """
    alone, large = _placed(found, cell_shingles)
    links = _search(alone)
    if large.isEmpty():
        return links
    # sets of equal popularity are common, so a hash decides between them; each task passes on its first few only
    place = F.row_number().over(W.partitionBy("block").orderBy(F.desc(F.col("popularity") / F.col("n")), F.xxhash64("sig", F.lit(2)), "sig"))
    central = large.select("block", "sig", "popularity", "n").withColumn("place", place).where(F.col("place") <= CENTRAL_TEXTS)
    central = spread_if_small(central.select("sig", F.lit(True).alias("is_listed")))
    asking = large.join(central, "sig", "left").fillna(False, "is_listed")
    asking = asking.withColumns({"parts": F.lit(1), "cells": 2 * F.col("cells")})  # the central sets take room in every cell
    first = kept(_search(_dealt(asking, "parts", "cells")))
    grouped = kept(large.join(components(first).toDF("sig", "group"), "sig", "left").withColumn("group", F.coalesce("group", "sig")))
    sizes = grouped.groupBy("block", "group").agg(F.count("*").alias("in_group"), F.sum("n").alias("n"))
    largest = F.max_by("group", F.struct("in_group", "group")).alias("main")
    blocks = sizes.groupBy("block").agg(largest, (F.sum("n") - F.max_by("n", F.struct("in_group", "group"))).alias("rest"))
    blocks = blocks.where("rest > 0").select("block", "main", F.ceil(F.col("rest") / cell_shingles).cast("int").alias("parts"))
    left = grouped.join(spread_if_small(blocks), "block").withColumn("is_listed", F.col("group") != F.col("main"))
    return links.union(first).union(_search(_dealt(left, "parts", "cells")))


def similar_groups(df: DataFrame, id: str = "doc_id", text: str = "text", cell_shingles: int = SHINGLES_A_CELL) -> DataFrame:
    """(id, n_shingles, component_id) for every row of `df`.

    Words are what stands between blanks, with A-Z in small letters.  component_id is
    the smallest id that links reach from the row, itself included.  Texts of fewer
    than five words have one shingle, all their words; null, empty and blank texts
    have none and link with nothing.  Rows with equal sets link, repeats included.
    The result is exact but for collisions of 64-bit hashes.
    """

    @F.arrow_udf("n long, sig long")
    def measured(texts: pa.Array) -> pa.Array:
        found = np.array([(len(s), signature(s)) for s in shingle_sets(texts)], np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["n", "sig"])

    sets = kept(df.select(F.col(id).alias("id"), F.xxhash64(id).alias("row_hash"), measured(whole_text(text)).alias("d")).select("id", "row_hash", "d.*"))
    groups = components(_links(_blocks(_candidates(df, id, text, sets.where("n > 0"))), cell_shingles)).toDF("sig", "group")
    placed = kept(sets.where("n > 0").join(groups, "sig", "left").select("id", "n", F.coalesce("group", "sig").alias("group")))
    least = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    alone = sets.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return placed.join(least, "group").select("id", "n", "component_id").union(alone).toDF(id, "n_shingles", "component_id")


def drop_similar(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of `df` for each group of similar texts, the one with the smallest id, with all its columns.

    A null id comes last, and rows that share an id are told apart by their text.
    Only rows that share both stay or go together.  Only rows that may have to go are
    shuffled, all others pass straight through.
    """
    row = F.struct(F.col(id).isNull().alias("no_id"), F.col(id).alias("id"), F.xxhash64(whole_text(text)).alias("text_hash"))
    rows = df.withColumn("_row", row)
    gone = kept(similar_groups(rows, "_row", text).where("_row != component_id").select("_row", F.xxhash64("_row").alias("_hash")).distinct())
    rows = rows.withColumn("_maybe", may_be_in(gone, "_hash")(F.xxhash64("_row")))
    staying = rows.where("_maybe").join(gone, "_row", "left_anti")
    return rows.where("not _maybe").select(*df.columns).union(staying.select(*df.columns))
