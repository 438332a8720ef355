"""Passages that occur more than once in a corpus, byte by byte, without sorting whole suffixes.

Two suffixes begin a repeated passage exactly when their first `length` bytes are equal,
so suffixes are ordered by these bytes only, with a radix sort that takes the most
significant digit first and drops a suffix as soon as it is alone in its group.  What
is left after the last digit are the repeated windows.

The first digit is chosen by content: of the strings of a quarter of the length inside
a window, the one with the least fingerprint.  Equal windows choose the same string, and
neighbouring windows mostly share theirs, so one row stands for a piece of about a
hundred suffixes.  Pieces whose string occurs nowhere else are dropped, equal pieces
count as one, and only what remains is sorted by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.bloom import filter_of
from marketbars.llm.frames import kept, whole_text
from marketbars.llm.words import by_size, mixed, text_bytes

DIGITS = 4  # a window's bytes are sorted in so many steps
STARTS_AT_ONCE = 1 << 18
PLACE_BITS = np.uint64(20)  # numbers the starts of such a part
SORTED_BYTES = 1 << 21
SLICE_BYTES = 1 << 23
CROWD = 1 << 14
_rng = np.random.default_rng(20250611)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=4)
def _powers(step: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, step, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Fingerprints:
    """64-bit fingerprints of any parts of some bytes."""

    def __init__(self, data: np.ndarray):
        bits = max(1, int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, bits)[: len(data)], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 2**64), bits)

    def of(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return mixed((self.sums[start + size] - self.sums[start]) * self.back[start] + np.uint64(1) * np.asarray(size).astype(np.uint64))

    def all_of(self, size: int) -> np.ndarray:
        """Of every part of `size` bytes in order."""
        return mixed((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size] + np.uint64(size))


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def pieces_of(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, windows, each, gram, whole) arrays of the pieces of some texts.

    A piece is a run of `windows` starting places that chose the same string, whose
    fingerprint is `gram`; `whole` is that of all their bytes.  Pieces that repeat one
    after another, as in a text of one letter, are joined: `each` is the first one's number
    of starting places.
    """
    gram = max(1, length // DIGITS)
    data, at = text_bytes(column)
    for low in range(0, len(data) - length + 1, STARTS_AT_ONCE):
        starts = min(STARTS_AT_ONCE, len(data) - length + 1 - low)
        prints = Fingerprints(data[low : low + starts + length - 1])
        grams = prints.all_of(gram)
        places = np.arange(len(grams), dtype=np.uint64)
        chosen = least_in_windows((grams >> PLACE_BITS << PLACE_BITS) | places, length - gram + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))
        chosen = chosen.astype(np.int64)
        here = at[(at > low) & (at < low + starts + length - 1)] - low
        for end in here:  # windows that go across the end of a text count for nothing
            chosen[max(0, end - length + 1) : end] = -1 - end
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        windows = np.diff(np.append(first, starts))
        inside = chosen[first] >= 0
        first, windows = first[inside], windows[inside]
        if not len(first):
            continue
        name = mixed(grams[chosen[first]])  # least values have few high bits, by which filters deal
        whole = prints.of(first, windows + length - 1)
        text = np.searchsorted(at, first + low, "right") - 1
        again = (name[1:] == name[:-1]) & (whole[1:] == whole[:-1]) & (first[1:] == first[:-1] + windows[:-1]) & (text[1:] == text[:-1])
        head = np.flatnonzero(np.append(True, ~again))
        yield text[head], first[head] + low - at[text[head]], np.add.reduceat(windows, head), windows[head], name[head].view(np.int64), whole[head].view(np.int64)


def repeated_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows that begin at `starts` occur again in their group, by radix passes from the first bytes to the last."""
    prints, step = Fingerprints(data), max(1, length // DIGITS)
    left = np.arange(len(starts))
    key = group.astype(np.uint64)
    for digit in range(0, length, step):
        key = mixed(key) + prints.of(starts[left] + digit, min(step, length - digit))
        order = np.argsort(key, kind="stable")
        now = key[order]
        same = now[1:] == now[:-1]
        met = np.append(False, same) | np.append(same, False)
        left, key = left[order[met]], now[met]
    out = np.zeros(len(starts), bool)
    out[left] = True
    return out


def _runs(yes: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) places of unbroken runs of `yes` that stay in one piece."""
    broken = piece[1:] != piece[:-1]
    first = yes & np.append(True, ~yes[:-1] | broken)
    last = yes & np.append(~yes[1:] | broken, True)
    return np.flatnonzero(first), np.flatnonzero(last)


def _sorted_slice(table: pa.Table, length: int) -> pa.Table:
    """Repeated passages among pieces, of which those with equal grams lie in this slice together."""
    gram = table["gram"].to_numpy()
    table = table.take(pa.array(np.argsort(gram, kind="stable")))
    gram, start = (table[c].to_numpy() for c in ("gram", "start"))
    size = np.fromiter((len(x.as_buffer()) for x in table["bytes"]), np.int64, len(gram))
    bounds = np.append(np.flatnonzero(np.append(True, gram[1:] != gram[:-1])), len(gram))
    ends = np.append(0, np.cumsum(size))
    texts, begins, stops, k = [], [], [], 0
    while k < len(bounds) - 1:  # whole groups of about SORTED_BYTES
        k_end = max(k + 1, int(np.searchsorted(ends[bounds], ends[bounds[k]] + SORTED_BYTES, "right")) - 1)
        low, high = bounds[k], bounds[k_end]
        data = np.frombuffer(b"".join(x.as_buffer() for x in table["bytes"][low:high]), np.uint8)
        count = size[low:high] - length + 1
        piece = np.repeat(np.arange(high - low), count)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        windows = offset + (ends[low:high] - ends[low])[piece]
        first, last = _runs(repeated_windows(data, windows, gram[low:high][piece].view(np.uint64), length), piece)
        texts.append(low + piece[first])
        begins.append(start[low:high][piece[first]] + offset[first])
        stops.append(start[low:high][piece[last]] + offset[last] + length)
        k = k_end
    return pa.table({"key": table["key"].take(pa.array(np.concatenate(texts))), "start": np.concatenate(begins), "stop": np.concatenate(stops)})


def _in_crowds(pieces: DataFrame, length: int) -> DataFrame:
    """As `_sorted_slice`, for strings that so many different pieces share that one task should not hold them all.

    Each window goes by itself, by the fingerprint of all its bytes.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, data in zip(*(batch.column(c) for c in ("key", "start", "bytes"))):
                found = Fingerprints(np.frombuffer(data.as_buffer(), np.uint8)).all_of(length)
                at = start.as_py() + np.arange(len(found))
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(found), pa.binary()), pa.array(at), pa.array(found.view(np.int64))], names=["key", "start", "window"])

    rows = pieces.mapInArrow(windows, "key binary, start long, window long")
    again = rows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return rows.join(again, "window").select("key", "start", (F.col("start") + length).alias("stop"))


def _keyed(df: DataFrame, id: str, text: str) -> tuple[Column, ...]:
    return F.unhex(F.md5(whole_text(text).cast("binary"))).alias("key"), F.xxhash64(id).alias("row"), whole_text(text).alias("text")


def _pieces(df: DataFrame, id: str, text: str, length: int) -> DataFrame:
    """(key, start, windows, each, gram, whole) of pieces whose string may occur elsewhere."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch.column(0)):
                for found in pieces_of(part, length):
                    yield pa.RecordBatch.from_arrays([pa.array(found[4])], names=["gram"])

    wanted = df.sparkSession.sparkContext.broadcast(filter_of(df.select(whole_text(text)).mapInArrow(grams, "gram long"), "gram", repeated=True))
    names = ["key", "start", "windows", "each", "gram", "whole"]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in by_size(batch.column(1)):
                keys = batch.column(0).slice(done, len(part))
                done += len(part)
                for text, *rest in pieces_of(part, length):
                    maybe = wanted.value.may_have(rest[3])
                    yield pa.RecordBatch.from_arrays([keys.take(pa.array(text[maybe])), *(pa.array(x[maybe]) for x in rest)], names=names)

    key, _, whole = _keyed(df, id, text)
    return df.select(key, whole).mapInArrow(shared, "key binary, start long, windows long, each long, gram long, whole long")


def _repeats(df: DataFrame, firsts: DataFrame, id: str, text: str, length: int, crowd: int) -> DataFrame:
    """(key, start, stop) of repeated passages in texts, each text taken once; passages may overlap."""
    pieces = kept(_pieces(df, id, text, length).withColumn("place", F.xxhash64("key", "start")))
    classes = pieces.groupBy("gram", "whole").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.max(F.col("windows") > F.col("each")).alias("runs"))
    crowds = classes.groupBy("gram").agg(F.count("*").alias("crowd"))
    classes = classes.withColumn("again", F.col("runs") | (F.col("low") < F.col("high"))).join(crowds, "gram").where("again or crowd > 1")
    marked = pieces.join(classes, ["gram", "whole"]).dropDuplicates(["key", "start"])
    marked = kept(marked.select("key", "start", "windows", "each", "gram", "again", "crowd", ((F.col("place") == F.col("low")) & (F.col("crowd") > 1)).alias("compared")))
    whole = marked.where("again").select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))
    compared = marked.where("compared")
    total, largest = compared.agg(F.sum(F.col("each") + length), F.max("crowd")).first()
    if not total:
        return whole

    places = compared.groupBy("key").agg(F.collect_list(F.struct("start", "each", "gram", "crowd")).alias("places")).join(firsts.select("key", "row"), "key")
    names = ["key", "start", "gram", "crowd", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            start, gram, crowd = (pa.concat_arrays([p.field(k) for p in places]) for k in (0, 2, 3))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), start, gram, crowd, pa.array(parts, pa.binary())], names=names)

        keys, places, parts, size = [], [], [], 0
        for batch in batches:
            for key, text, its in zip(*(batch.column(c) for c in ("key", "text", "places"))):
                text, its = text.as_buffer(), its.values
                for start, each in zip(its.field(0).to_pylist(), its.field(1).to_pylist()):
                    parts.append(text[start : start + each + length - 1].to_pybytes())
                    size += len(parts[-1])
                keys += [key.as_py()] * len(its)
                places.append(its)
                if size > SLICE_BYTES:
                    yield told()
                    keys, places, parts, size = [], [], [], 0
        if parts:
            yield told()

    cuts = df.select(*_keyed(df, id, text)).join(places, ["key", "row"]).select("key", "text", "places")
    cuts = cuts.mapInArrow(cut, "key binary, start long, gram long, crowd long, bytes binary")
    slices = int(-(-total // SLICE_BYTES))
    found = cuts.where(F.col("crowd") <= crowd).groupBy(F.pmod("gram", F.lit(slices)).alias("slice")).applyInArrow(lambda t: _sorted_slice(t, length), "key binary, start long, stop long")
    if largest > crowd:
        found = found.union(_in_crowds(cuts.where(F.col("crowd") > crowd), length))
    return whole.union(found)


def repeated_passages(df: DataFrame, length: int, id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """(id, n_bytes, spans, kept) for every row of `df`: where it repeats a passage, and its bytes without those.

    A byte goes when it lies in a string of `length` bytes that also begins at any other
    place of the corpus, in the same text or another, overlapping or not.  So no copy of
    a repeated passage stays.  Texts count as UTF-8 bytes, null as empty; spans are the
    maximal runs that go, with `stop` as the first byte after one.  Rows with equal texts
    are repeats of each other, those that share an id too.  Strings whose first digit more
    than `crowd` different pieces share are compared one by one instead of piece by piece.
    An empty table gives no rows; the result is exact but for collisions of 64-bit hashes.
    """
    firsts = kept(df.select(*_keyed(df, id, text)[:2]).groupBy("key").agg(F.min("row").alias("row"), F.count("*").alias("copies")))
    spans = _repeats(df, firsts, id, text, length, crowd).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    known = firsts.join(spans, "key", "left")

    @F.arrow_udf("spans array<struct<start: long, stop: long>>, kept binary")
    def parted(texts: pa.Array, copies: pa.Array, found: pa.Array) -> pa.Array:
        starts, stops, counts, rest = [], [], [0], []
        for text, n, its in zip(texts, copies.to_pylist(), found):
            text = text.as_buffer()
            low = high = np.zeros(0, np.int64)
            if n != 1:  # another row has this text
                low, high = (np.array([0]), np.array([len(text)])) if len(text) >= length else (low, high)
            elif its.is_valid:
                low, high = (its.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(low)
                low, reached = low[order], np.maximum.accumulate(high[order])
                first = np.flatnonzero(np.append(True, low[1:] > reached[:-1]))
                low, high = low[first], reached[np.append(first[1:], len(low)) - 1]
            starts.append(low)
            stops.append(high)
            counts.append(len(low))
            rest.append(b"".join(text[a:b].to_pybytes() for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)])))
        runs = pa.StructArray.from_arrays([pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (starts, stops)], ["start", "stop"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs), pa.array(rest, pa.binary())], ["spans", "kept"])

    rows = df.select(F.col(id).alias("id"), *_keyed(df, id, text)).join(known, ["key", "row"], "left")
    rows = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), parted("text", "copies", "found").alias("p"))
    return rows.select(F.col("id").alias(id), "n_bytes", "p.spans", "p.kept")
