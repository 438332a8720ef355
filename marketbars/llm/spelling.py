"""Spelling variants: words that one inserted, deleted or replaced letter turns into a far more common word.

A word's letter counts form a vector, and one edit moves it by at most two in L1
distance, by one where a letter is inserted.  So the near words of a word lie in a
small ball around its vector.  A k-d tree finds them: its boxes are pruned by their
distance, and only the words of boxes within reach are compared letter by letter.

The upper part of the tree deals the vocabulary to tasks.  It is fitted on a bounded
sample, and every word is listed in its own box and asks in every box within reach, so
the sample shapes the sizes of boxes but never the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import kept, whole_text

LETTERS = re.compile("[a-zÀ-ÿ]+")
DIMENSIONS = 32  # a to z, and six that the other letters share
REACH = {0: 2, 1: 1}  # L1 distance of near words by how much longer the listed one is
WORDS_A_BOX = 1 << 14
SAMPLED_WORDS = 1 << 15
ASKING_A_TASK = 1 << 17
WORDS_A_LEAF = 24
WORDS_HELD = 1 << 17
LETTERS_COMPARED = 1 << 22
LONG_TEXT = 1 << 20


def lower_ascii(text: str) -> str:
    """The text with A to Z, and nothing else, in small letters."""
    return text.encode().lower().decode()


def letter_runs(text: str) -> Iterable[str]:
    """The runs of letters in a text, small ones only; those of a long text one at a time."""
    return LETTERS.findall(text) if len(text) < LONG_TEXT else map(re.Match.group, LETTERS.finditer(text))


def word_counts(df: DataFrame, text: str = "text", least_letters: int = 1) -> DataFrame:
    """(word, n): how often each run of Latin letters of `least_letters` or more occurs in all texts, A-Z in small letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= least_letters]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([seen[w] for w in words], pa.int64())})

        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(letter_runs(lower_ascii(value.as_py())))
                if len(seen) > WORDS_HELD:
                    yield told()
                    seen.clear()
        yield told()

    return df.select(whole_text(text)).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str]) -> np.ndarray:
    """One row of letters for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each dimension with one count for each word; counts above 255 read 255, which only lessens distances."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    dimension = np.where(letters < 128, letters - 97, 26 + letters % 6)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    counts = np.bincount(dimension * np.int64(len(words)) + owner, minlength=DIMENSIONS * len(words))
    return np.minimum(counts, 255).astype(np.int16).reshape(DIMENSIONS, len(words))


class LetterTree:
    """A k-d tree over letter counts.  A leaf is a box, with the words it was built from."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._built(counts, np.arange(counts.shape[1]), leaf_size)

    def _built(self, counts: np.ndarray, words: np.ndarray, leaf_size: int):
        if len(words) > leaf_size:
            some = counts[:, words[:: -(-len(words) // 512)]]
            most = np.stack([middle := np.median(some, axis=1).astype(np.int16), middle - 1])
            uneven = np.abs((some <= most[:, :, None]).mean(axis=2) - 0.5)
            which, dimension = np.unravel_index(np.argmin(uneven), uneven.shape)
            limit = int(most[which, dimension])
            low = counts[dimension, words] <= limit
            if low.any() and not low.all():
                return int(dimension), limit, self._built(counts, words[low], leaf_size), self._built(counts, words[~low], leaf_size)
        self.leaves.append(words)
        return len(self.leaves) - 1

    def within(self, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, the given words whose distance to its box is at most `reach`)."""
        inf = 1 << 14
        open_ = [(self.root, np.arange(counts.shape[1]), np.zeros(counts.shape[1], np.int16), {})]
        while open_:
            node, words, far, box = open_.pop()
            if not len(words):
                continue
            if isinstance(node, int):
                yield node, words
                continue
            dimension, limit, *halves = node
            low, high = box.get(dimension, (-inf, inf))
            at = counts[dimension, words]
            others = far - np.maximum(np.maximum(low - at, at - high), 0)
            for half, sides in zip(halves, ((low, limit), (limit + 1, high))):
                now = others + np.maximum(np.maximum(sides[0] - at, at - sides[1]), 0)
                near = now <= reach
                open_.append((half, words[near], now[near], {**box, dimension: sides}))


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words in the same rows differ by one replaced letter or, where `long` has one more, by one inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.shape[1]


def near_pairs(asking: list[str], listed: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two lists: all words of the first have one length, those of the second the same or one more."""
    if not asking or not listed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = letters_of(asking), letters_of(listed)
    size, half = a.shape[1], a.shape[1] // 2
    codes = np.random.default_rng(7).integers(1, 2**63, size, dtype=np.uint64)

    def coded(letters: np.ndarray, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(letters), np.uint64)
        for column, code in zip(letters.T, codes):
            out += column * code
        return out

    # one edit leaves the first or the last half of the letters as it was
    heads = coded(a[:, :half], codes), coded(b[:, :half], codes)
    tails = coded(a[:, half:], codes), coded(b[:, b.shape[1] - size + half :], codes)
    tree = LetterTree(letter_counts(listed), WORDS_A_LEAF)
    found = []
    for leaf, who in tree.within(letter_counts(asking), REACH[b.shape[1] - size]):
        box = tree.leaves[leaf]
        i, j = np.nonzero((heads[0][who, None] == heads[1][box]) | (tails[0][who, None] == tails[1][box]))
        found.append((who[i], box[j]))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    step = max(1, LETTERS_COMPARED // b.shape[1])
    right = [one_edit_apart(a[i[k : k + step]], b[j[k : k + step]]) for k in range(0, len(i), step)]
    right = np.concatenate([*right, np.zeros(0, bool)])
    return i[right], j[right]


def _near_in_box(table: pa.Table) -> pa.Table:
    """For each word how many near ones this box shows, and the most common of them."""
    words, n, listed = (table[c].to_numpy() for c in ("word", "n", "listed"))
    words, first, place = np.unique(words, return_index=True, return_inverse=True)  # in code point order
    n = n[first]
    size = np.fromiter(map(len, words), np.int64, len(words))
    is_listed, asks = np.zeros(len(words), bool), np.zeros(len(words), bool)
    is_listed[place[listed]], asks[place[~listed]] = True, True
    owners, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for letters in np.unique(size[asks]):
        who = np.flatnonzero(asks & (size == letters))
        for more in REACH:
            whom = np.flatnonzero(is_listed & (size == letters + more))
            i, j = near_pairs(words[who].tolist(), words[whom].tolist())
            owners += [who[i], whom[j]] if more else [who[i]]  # of two words of one length either asks for the other
            others += [whom[j], who[i]] if more else [whom[j]]
    owner, other = np.concatenate(owners), np.concatenate(others)
    order = np.lexsort((other, -n[other], owner))
    owner, first, count = np.unique(owner[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pa.table({"word": pa.array(words[owner], pa.string()), "near": count, "form_n": n[best], "form": pa.array(words[best], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, form_n, form) for each of the (word, n) rows that has near words: their number and the most common one.

    Of equally common ones the first in code point order counts.  Words consist of
    small a-z and letters from U+00C0 to U+00FF, and none comes twice.
    """
    spark = words.sparkSession
    total = words.count()
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLED_WORDS).collect()]
    boxes = min(-(-total // WORDS_A_BOX), SAMPLED_WORDS // 16)
    tree = LetterTree(letter_counts(sample), -(-len(sample) // max(1, boxes)))
    shared = spark.sparkContext.broadcast(tree)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = letter_counts(batch.column(0).to_pylist())
            for reach, listed in ((0, True), (max(REACH.values()), False)):
                for box, who in shared.value.within(counts, reach):
                    rows = batch.take(pa.array(who))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(who), box, np.int32)), *rows.columns, pa.array(np.full(len(who), listed))], names=["box", "word", "n", "listed"])

    rows = kept(words.select("word", "n").mapInArrow(dealt, "box int, word string, n long, listed boolean"))
    asking = rows.where("not listed")
    parts = asking.groupBy("box").agg(F.ceil(F.count("*") / ASKING_A_TASK).cast("int").alias("parts"))
    rows = rows.join(parts, "box")
    listed = rows.where("listed").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = rows.where("not listed").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    found = listed.unionByName(asking).groupBy("box", "part").applyInArrow(_near_in_box, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("near"), best).select("word", "near", (-F.col("best.less")).alias("form_n"), "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form) rows; every turn halves the chains."""
    now = kept(forms.select("word", F.col("form").alias("root")))
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = kept(now.join(on, "root", "left"))
        now = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return now


def spelling_variants(df: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the vocabulary of all texts.

    A word is a run of letters from a to z and U+00C0 to U+00FF, A-Z in small letters,
    with at least `least_letters` letters and `least_count` occurrences (n).  Near words
    differ from it by one letter inserted, deleted or replaced; n_near is their number.
    form is the most common near word if it is at least `times` as common as the word,
    else null; ties go to the first in code point order.  root is where following the
    forms ends, the word itself where it has none.  Null texts have no words, repeated
    rows count each time, an empty table gives no rows, and other columns do not matter.
    """
    words = kept(word_counts(df, text, least_letters).where(F.col("n") >= least_count))
    known = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= times * F.col("n")
    known = kept(known.select("word", "n", F.coalesce("near", F.lit(0)).alias("n_near"), *(F.when(common, F.col(c)).alias(c) for c in ("form", "form_n"))))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
