"""Bloom filters over 64-bit hashes, built by Spark tasks and broadcast at a fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.frames import shuffle_partitions

FILTER_BYTES = 8 << 20
HASHES_A_PACK = 1 << 20

PROBES = 4


class BloomFilter:
    """Says of a hash either "certainly never added" or "maybe added".

    The array's size is fixed by the caller.  When more hashes are added than it
    was meant for, more answers are "maybe"; none is ever wrongly "never".
    """

    def __init__(self, bits: int, words: np.ndarray | None = None):
        self.bits = max(64, 1 << (int(bits) - 1).bit_length())
        self.words = np.zeros(self.bits // 64, np.uint64) if words is None else words

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        h = hashes.view(np.uint64)
        step = (h >> np.uint64(32)) | np.uint64(1)
        return (h[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(self.bits - 1)

    def add(self, hashes: np.ndarray) -> None:
        places = self._places(hashes).ravel()
        np.bitwise_or.at(self.words, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        places = self._places(hashes)
        return ((self.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)


class SectionedFilter:
    """Bloom filters side by side, one for each range of the hash's top bits."""

    def __init__(self, shift: np.uint64, words: np.ndarray):
        self.shift, self.words = shift, words

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        h = hashes.view(np.uint64)
        section = (h >> self.shift).astype(np.int64) if len(self.words) > 1 else np.zeros(len(h), np.int64)
        out = np.zeros(len(h), bool)
        order = np.argsort(section, kind="stable")
        ids, at = np.unique(section[order], return_index=True)
        for k, mine in zip(ids, np.split(order, at[1:])):
            out[mine] = BloomFilter(self.words.shape[1] * 64, self.words[k]).may_have(h[mine])
        return out


def filter_of(rows: DataFrame, column: str, repeated: bool = False, filter_bytes: int = FILTER_BYTES) -> SectionedFilter:
    """A filter that has every value of a long column, or every `repeated` one, and few others.

    The filter consists of one equal section per hash range, so its size is
    `filter_bytes` (rounded to powers of two) whatever the number of rows.
    """
    sections = 1 << max(0, (4 * shuffle_partitions(rows) - 1).bit_length())
    section_bits = max(64, (filter_bytes * 8) // sections)
    shift = np.uint64(64 - (sections.bit_length() - 1))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(parts: list[np.ndarray]) -> pa.RecordBatch:
            h, n = np.unique(np.concatenate(parts), return_counts=True)  # sorted, so sections are runs
            section = (h >> shift).astype(np.int64) if sections > 1 else np.zeros(len(h), np.int64)
            ids, at = np.unique(section, return_index=True)
            ends = np.append(at[1:], len(h))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids),
                    pa.array([h[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                    pa.array([h[a:b][n[a:b] > repeated].tobytes() for a, b in zip(at, ends)], pa.binary()),
                ],
                names=["section", "once", "again"],
            )

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            size += len(waiting[-1])
            if size >= HASHES_A_PACK:
                yield dealt(waiting)
                waiting, size = [], 0
        if size:
            yield dealt(waiting)

    def second_sightings(table: pa.Table) -> pa.Table:
        packs = [np.frombuffer(x, np.uint64) for x in table["once"].to_pylist()]
        seen = BloomFilter(16 * sum(map(len, packs)))
        again = BloomFilter(section_bits)
        for once, twice in zip(packs, table["again"].to_pylist()):
            again.add(once[seen.may_have(once)])
            again.add(np.frombuffer(twice, np.uint64))
            seen.add(once)
        return pa.table({"section": table["section"][:1], "bits": pa.array([again.words.tobytes()], pa.binary())})

    found = (
        rows.select(F.col(column).cast("long"))
        .where(F.col(column).isNotNull())
        .mapInArrow(packs, "section long, once binary, again binary")
        .groupBy("section")
        .applyInArrow(second_sightings, "section long, bits binary")
    )
    words = np.zeros((sections, len(BloomFilter(section_bits).words)), np.uint64)
    for section, bits in found.collect():  # one fixed-size section each
        words[section] = np.frombuffer(bits, np.uint64)
    return SectionedFilter(shift, words)


def may_be_in(rows: DataFrame, column: str, repeated: bool = False, filter_bytes: int = FILTER_BYTES) -> Callable[[Column], Column]:
    """A test for other long columns: false where a value is certainly not in `rows`, or not `repeated` there."""
    held = rows.sparkSession.sparkContext.broadcast(filter_of(rows, column, repeated, filter_bytes))

    @F.pandas_udf("boolean")
    def asked(hashes: pd.Series) -> pd.Series:
        return pd.Series(held.value.may_have(hashes.to_numpy(np.int64)))

    return asked
