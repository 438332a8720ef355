"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Where a token of each ends at the same byte, the text is cut into groups.  All tokens
of a group are linked, and how many documents link two ids tells what one vocabulary's
id mostly becomes in the other.

All texts of a batch are merged in lockstep: one numpy state holds where each text
stands in both of its token rows, every step moves the row that is behind (both at a
common end, which is a cut), and finished texts leave the state.  A long text takes
several places in the state, since neither tokenizer joins what a space separates.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import whole_text
from marketbars.session import scratch_path

# The only cuts are before a space that follows a visible character: there both tokenizers start a new token.
WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z)?|\s+")
CUT = re.compile(r"(?<=\S)(?= )")
PORTION_CHARS = 1 << 20
WORDS_A_LANE = 256
HELD_CHARS = 1 << 22
LINKS_AT_ONCE = 1 << 21
PAIRS_SHARED = 1 << 22


def spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] numbers), first[1], ..."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


def in_one_row(rows: Iterable[list[int]], count: np.ndarray) -> np.ndarray:
    """The numbers of all rows in one array, given how many each row has."""
    return np.fromiter(chain.from_iterable(rows), np.int32, int(count.sum()))


def sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The sum of the first count[0] values, of the next count[1], ..."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.cumsum(count)], prepend=0)


class Ids:
    """Ids of many words in one array."""

    def __init__(self):
        self.ids, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, count: np.ndarray) -> None:
        self.ids, self.count = np.append(self.ids, ids), np.append(self.count, count)
        self.first = np.cumsum(self.count) - self.count

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all the words in a row, how many each has)."""
        count = self.count[words]
        return self.ids[spans(self.first[words], count)], count


class TwoTokenizers:
    """A byte-level tokenizer and a SentencePiece model, side by side."""

    def __init__(self, vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = p = SentencePieceProcessor(model_proto=model)
        self.lead = len(p.encode("\n"))
        self.size_a = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in self.a.get_vocab().items():
            self.size_a[i] = len(token)  # one character for each byte
        spelt = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.spelt_b = [bytes([int(s[1:-1], 16)]) if p.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(spelt)]
        self.size_b = np.array([len(s) for s in self.spelt_b], np.int64)
        if len(self.size_a) * len(self.size_b) > 1 << 32:
            raise ValueError("the vocabularies are too large for pairs of ids in 32 bits")
        ids = max(len(self.size_a), len(self.size_b))
        self.digits = np.zeros((ids, len(str(ids)) + 1), np.uint8)  # decimal numbers, with a last place for a separator
        for i in range(ids):
            self.digits[i, : len(str(i))] = np.frombuffer(str(i).encode(), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids_a, self.ids_b, self.same, self.held = Ids(), Ids(), np.zeros(0, bool), 0

    def numbered(self, words: list[str]) -> np.ndarray:
        """A number for each word, by which its tokens are found."""
        if new := list(set(words).difference(self.numbers)):
            encoded = self.a.encode_batch_fast(new, add_special_tokens=False)
            count_a = np.fromiter(map(len, encoded), np.int64, len(new))
            a = in_one_row((e.ids for e in encoded), count_a)
            pieces = self.b.encode(["\n" + w for w in new], num_threads=1)  # nothing joins a line feed
            count_b = np.fromiter(map(len, pieces), np.int64, len(new))
            b = np.delete(in_one_row(pieces, count_b), spans(np.cumsum(count_b) - count_b, np.full(len(new), self.lead)))
            count_b -= self.lead
            self.same = np.append(self.same, self.spelt_exactly(new, a, count_a, b, count_b))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.ids_a.add(a, count_a)
            self.ids_b.add(b, count_b)
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def spelt_exactly(self, words: list[str], a: np.ndarray, count_a: np.ndarray, b: np.ndarray, count_b: np.ndarray) -> np.ndarray:
        """For each word whether the tokens of both sides have its bytes; all words are compared at once."""
        text = np.frombuffer("".join(words).encode(), np.uint8)
        begins = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))  # of each character
        size = np.diff(begins[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))], prepend=0)
        self.held += len(text)
        size_b = sums(self.size_b[b], count_b)
        same = size_b == size
        spelt = np.frombuffer(b"".join(map(self.spelt_b.__getitem__, b.tolist())), np.uint8)
        differs = text[np.repeat(same, size)] != spelt[np.repeat(same, size_b)]
        same[same] = sums(differs, size[same]) == 0
        return same & (sums(self.size_a[a], count_a) == size)


def common_ends(end_a: np.ndarray, end_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both sides whether a group ends there, given all tokens' end bytes and where each lane begins.

    Lanes follow one another and end at the same byte on both sides.
    """
    cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
    state = np.stack([first_a, first_b, np.append(first_a[1:], len(end_a))])
    while state.shape[1]:
        at_a, at_b, stop = state
        ahead = end_a[at_a] - end_b[at_b]
        cut = ahead == 0
        cut_a[at_a[cut]] = cut_b[at_b[cut]] = True
        at_a += ahead <= 0
        at_b += ahead >= 0
        done = at_a == stop
        if done.any():
            state = state[:, ~done]
    return cut_a, cut_b


class Document:
    """What is known of one text so far."""

    def __init__(self):
        self.n = np.zeros(4, np.int64)  # tokens of either side, groups, links
        self.written, self.valid = hashlib.sha256(), True
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def result(self) -> tuple:
        if not self.valid or not self.n[2]:
            return 0, 0, 0, 0, "", b"", b""
        pairs, times = np.concatenate(self.pairs), np.concatenate(self.times)
        if len(self.pairs) > 1:
            pairs, which = np.unique(pairs, return_inverse=True)
            times = np.bincount(which, times).astype(np.int64)
        return *self.n.tolist(), self.written.hexdigest(), pairs.astype(np.uint32).tobytes(), times.astype(np.uint32).tobytes()


def align(tokenizers: TwoTokenizers, parts: list[tuple[Document, str]]) -> None:
    """Adds the tokens, groups and links of parts of texts to their documents."""
    t = tokenizers
    if t.held > HELD_CHARS:
        t.forget()
    found = [(doc, WORDS.findall(part)) for doc, part in parts]
    number = t.numbered([w for _, words in found for w in words])
    counts = np.array([len(words) for _, words in found], np.int64)
    right = np.logical_and.reduceat(t.same[number], np.cumsum(counts) - counts)
    for (doc, _), ok in zip(found, right):
        doc.valid &= bool(ok)
    number, counts = number[np.repeat(right, counts)], counts[right]
    docs = [doc for (doc, _), ok in zip(found, right) if ok]
    if not docs:
        return
    (a, words_a), (b, words_b) = t.ids_a.of(number), t.ids_b.of(number)
    before = np.append(0, np.cumsum(words_a)), np.append(0, np.cumsum(words_b))
    first = np.cumsum(counts) - counts
    lanes = -(-counts // WORDS_A_LANE)
    lane = np.repeat(first, lanes) + WORDS_A_LANE * spans(np.zeros(len(lanes), np.int64), lanes)
    cut_a, cut_b = common_ends(np.cumsum(t.size_a[a]), np.cumsum(t.size_b[b]), before[0][lane], before[1][lane])

    stop_a, stop_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1  # of each group
    start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
    in_a, in_b = stop_a - start_a, stop_b - start_b
    text = np.zeros((len(a) + len(b), t.digits.shape[1]), np.uint8)
    place_a = np.arange(len(a)) + np.repeat(start_b, in_a)
    place_b = np.arange(len(b)) + np.repeat(stop_a, in_b)
    for place, ids, cut, mark in ((place_a, a, cut_a, b"|"), (place_b, b, cut_b, b";")):
        text[place] = t.digits[ids]
        text[place, -1] = np.where(cut, mark[0], b","[0])
    shown = text != 0
    written = np.append(0, np.cumsum(np.count_nonzero(shown, axis=1)))
    text = text[shown].tobytes()

    ends = first + counts
    token = [(x[first], x[ends]) for x in before]  # of each document
    group = np.searchsorted(stop_a, token[0][0], "right"), np.searchsorted(stop_a, token[0][1], "right")
    links = np.append(0, np.cumsum(in_a * in_b))
    partners = np.repeat(in_b, in_a)  # of each token of the first side
    linked = np.append(0, np.cumsum(partners))
    for k, doc in enumerate(docs):
        (a0, a1), (b0, b1), (g0, g1) = ((int(x[k]), int(y[k])) for x, y in (*token, group))
        part = text[written[a0 + b0] : written[a1 + b1] - 1]
        doc.written.update(b";" + part if doc.n[2] else part)
        doc.n += (a1 - a0, b1 - b0, g1 - g0, links[g1] - links[g0])

    owner = np.repeat(np.arange(len(docs)), token[0][1] - token[0][0])
    low = 0
    while low < len(a):  # whole tokens with about LINKS_AT_ONCE links
        high = max(low + 1, int(np.searchsorted(linked, linked[low] + LINKS_AT_ONCE, "right")) - 1)
        mine = partners[low:high]
        other = b[spans(np.repeat(start_b, in_a)[low:high], mine)]
        pair = (np.repeat((owner[low:high] << 32) | (a[low:high].astype(np.int64) * len(t.size_b)), mine)) + other
        pair, times = np.unique(pair, return_counts=True)
        who, at = np.unique(pair >> 32, return_index=True)
        for k, p, n in zip(who, np.split(pair & 0xFFFFFFFF, at[1:]), np.split(times, at[1:])):
            docs[k].pairs.append(p)
            docs[k].times.append(n)
        low = high


def _parts(text: str) -> Iterator[str]:
    """The text with a space put in front, in parts of about PORTION_CHARS that may be encoded by themselves."""
    text, at = " " + text, 0
    while len(text) - at > 2 * PORTION_CHARS and (m := CUT.search(text, at + PORTION_CHARS)):
        yield text[at : m.start()]
        at = m.start()
    yield text[at:]


@lru_cache(maxsize=1)
def tokenizers_for(vocabulary: str, model: bytes) -> TwoTokenizers:
    """The worker's tokenizers, which remember words from one task to the next."""
    return TwoTokenizers(vocabulary, model)


MEASURES = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")
LINKED = ("pairs", "times")


def _pair_counts(aligned: DataFrame, ids_b: int) -> DataFrame:
    """(a, b, docs): how many rows link two ids."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            pair, docs = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pair // ids_b, pa.int32()), pa.array(pair % ids_b, pa.int32()), pa.array(docs, pa.int64())], names=["a", "b", "docs"])

        waiting, size = [], 0
        for batch in batches:
            for pairs in batch.column(0):
                waiting.append(np.frombuffer(pairs.as_buffer(), np.uint32))
                size += len(waiting[-1])
                if size > 1 << 23:
                    yield told()
                    waiting, size = [], 0
        if size:
            yield told()

    return aligned.select("pairs").mapInArrow(counted, "a int, b int, docs long").groupBy("a", "b").agg(F.sum("docs").alias("docs"))


def _with_counts(aligned: DataFrame, counts: DataFrame, ids_b: int) -> DataFrame:
    """`aligned` with n_best and count_sum raised by what the links in `counts` add; it has all links of the first ids it has."""
    table = counts.toArrow()
    pair = table["a"].to_numpy().astype(np.int64) * ids_b + table["b"].to_numpy()
    order = np.argsort(pair)
    pair, docs = pair[order], table["docs"].to_numpy()[order]
    _, first, who = np.unique(pair // ids_b, return_index=True, return_inverse=True)
    best = docs == np.maximum.reduceat(docs, first)[who] if len(docs) else docs > 0
    shared = aligned.sparkSession.sparkContext.broadcast((pair.astype(np.uint32), docs, best))
    schema = aligned.schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = shared.value
        for batch in batches:
            raised = []
            for pairs, times in zip(*(batch.column(c) for c in LINKED)):
                pairs, times = np.frombuffer(pairs.as_buffer(), np.uint32), np.frombuffer(times.as_buffer(), np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                times = np.where(known[at] == pairs, times, 0) if len(known) else times[:0]
                raised.append((int(times @ best[at]), int(times @ docs[at])) if len(times) else (0, 0))
            for k, name in enumerate(("n_best", "count_sum")):
                place = batch.schema.get_field_index(name)
                total = batch.column(place).to_numpy() + np.array([r[k] for r in raised], np.int64)
                batch = batch.set_column(place, batch.schema.field(place), pa.array(total))
            yield batch

    return aligned.mapInArrow(scored, schema)


def align_tokens(df: DataFrame, vocabulary_file: str, model_file: str, text: str = "text", pairs_shared: int = PAIRS_SHARED) -> DataFrame:
    """`df` without its text, plus how its tokens A (of the vocabulary file) and B (of the SentencePiece model) align.

    A space is put in front of every text.  n_a and n_b count tokens, n_groups the groups
    between common ends, n_links the pairs of an A and a B token in one group.  A pair
    of ids counts as often as documents link it: n_best is the number of links whose
    count no other of their A id exceeds, count_sum the sum over all links.
    groups_sha256 is the hash of the groups written as `a1,a2|b1;a3|b2,b3`.  Null and
    empty texts, and those that the tokens do not spell exactly, have no tokens: zeros
    and an empty groups_sha256.  Every row gives one row, repeats included; columns of `df` with the new columns'
    names are replaced.  The pair counts travel to all tasks in turns of about `pairs_shared`.
    """
    spark = df.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        files = spark.sparkContext.broadcast((json.dumps(json.load(f)), g.read()))
    from sentencepiece import SentencePieceProcessor

    ids_b = SentencePieceProcessor(model_proto=files.value[1]).get_piece_size()
    made = (*MEASURES, *LINKED, "n_best", "count_sum")
    rest = [c for c in df.columns if c != text and c not in made]
    rows = df.select(*rest, whole_text(text).alias("n_a"))
    measured = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    schema = spark.createDataFrame([], measured).schema
    for field in reversed(rows.drop("n_a").schema.fields):
        schema.fields.insert(0, field)
        schema.names.insert(0, field.name)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_for(*files.value)
        for batch in batches:
            docs: list[Document] = []
            done, waiting, size = 0, [], 0
            for k, value in enumerate(batch.column(batch.num_columns - 1), 1):
                docs.append(Document())
                for part in _parts(value.as_py()) if len(value.as_buffer() or b"") else ():
                    waiting.append((docs[-1], part))
                    size += len(part)
                    if size >= PORTION_CHARS:
                        align(tokenizers, waiting)
                        waiting, size = [], 0
                if k == batch.num_rows or not waiting and len(docs) > 1:
                    if waiting:
                        align(tokenizers, waiting)
                        waiting, size = [], 0
                    columns = [pa.array(c, f) for c, f in zip(zip(*(d.result() for d in docs)), (*[pa.int64()] * 4, pa.string(), pa.binary(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays([*batch.slice(done, k - done).columns[:-1], *columns], names=schema.names)
                    docs, done = [], k

    stored = scratch_path(spark, "aligned")
    rows.mapInArrow(aligned, schema).write.parquet(stored)
    found = spark.read.schema(schema).parquet(stored)
    counts_path = scratch_path(spark, "pair-counts")
    _pair_counts(found, ids_b).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    turns = max(1, -(-counts.count() // pairs_shared))
    found = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for turn in range(turns):
        found = _with_counts(found, counts.where(F.pmod("a", F.lit(turns)) == turn), ids_b)
        if turn + 1 < turns:
            path = scratch_path(spark, "aligned")
            found.write.parquet(path)
            found = spark.read.schema(found.schema).parquet(path)
    return found.drop(*LINKED)
