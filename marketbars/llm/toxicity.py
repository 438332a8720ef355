"""Toxic passages, found as maximum-scoring segments over per-word log-odds.

A word's score is how much likelier it is in texts marked toxic, as a log-odds
ratio under a Dirichlet prior, less a margin for its uncertainty.  Ordinary words
score a little below 0, so a run of words adds up to a high score only where marked
words crowd.  One pass over a text finds all such runs.  Their scores are compared
with what texts of that length reach by chance, which follows an extreme-value
distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import whole_text
from marketbars.llm.words import LETTERS_AND_DIGITS, by_size, word_hashes

SLOTS = 1 << 18  # words are counted by hash, so the model has a fixed size
DRIFT = 0.02  # what an ordinary word takes off a segment
MARGIN = 2.5  # standard deviations taken off a word's log-odds
MOST_LABELLED = 20_000
PASSAGES = "array<struct<first_word:int,end_word:int,score:double>>"


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Scores from how many texts of either kind have each word; a word without signal gets -DRIFT."""
    n_toxic, n_clean = toxic.sum() + 1.0, clean.sum() + 1.0
    prior_toxic, prior_clean = n_toxic / (n_toxic + n_clean), n_clean / (n_toxic + n_clean)
    a, b = toxic + prior_toxic, clean + prior_clean
    odds = np.log(a / n_toxic) - np.log(b / n_clean)
    sure = odds - MARGIN * np.sqrt(1 / a + 1 / b)
    return np.where(sure > 0, sure, -DRIFT)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, score) of a list of scores, in linear time.

    Only places with a positive score can begin or end one, so only they are visited.
    """
    places = np.flatnonzero(scores > 0)
    if not len(places):
        return []
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float]] = []  # begin, end, sum before it, sum at its end
    lower: list[int] = []  # for each of them the nearest earlier one that starts lower, or -1
    for p in places.tolist():
        begin, before, at = p, float(total[p] - scores[p]), float(total[p])
        k = len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = lower[k]
        while k >= 0 and found[k][3] < at:  # it also ends lower: join all from there on
            begin, before, at_lower = found[k][0], found[k][2], lower[k]
            del found[k:], lower[k:]
            k = at_lower
        found.append((begin, p + 1, before, at))
        lower.append(k)
    return [(b, e, end - start) for b, e, start, end in found]


@dataclass
class ToxicityModel:
    scores: np.ndarray  # of each word slot
    decay: float  # how fast chance segments get rarer with their score
    rate: float  # how many start per word
    slope: float
    offset: float

    def evidence(self, found: list[tuple[int, int, float]], n_words: int) -> float:
        """Sum over segments of by how much they beat chance, in nats."""
        return sum(max(0.0, self.decay * s - np.log1p(self.rate * n_words)) for _, _, s in found)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = word_hashes(texts, LETTERS_AND_DIGITS)
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64), at


def _chance(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over words of clean texts."""
    p = (clean + 0.5) / (clean + 0.5).sum()
    lo, hi = 0.0, 1.0
    while hi < 64 and (p * np.exp(np.minimum(hi * scores, 600))).sum() < 1:
        lo, hi = hi, hi * 2
    for _ in range(50):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if (p * np.exp(np.minimum(mid * scores, 600))).sum() < 1 else (lo, mid)
    return max(hi, 1e-3)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a light penalty so that separable rows stay finite."""
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        h = (a * (p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2)
        step = np.linalg.solve(h, a.T @ (y - p) - 0.05 * w)
        w += np.clip(step, -2, 2)
    return max(float(w[0]), 1e-6), float(w[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = MOST_LABELLED) -> ToxicityModel:
    """Fits on the texts of at most `most` labelled rows, chosen by a hash of the id.

    Only those labels are broadcast, so the texts are not shuffled.  Without any
    toxic row every text scores below one half.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_y"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = docs.join(F.broadcast(chosen), F.col(id) == F.col("_id")).select(whole_text(text).alias("text"), "_y")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for part in by_size(batch.column(0)):
                slots, at = _slots(part)
                for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
                    n[int(next(labels) > 0)][np.unique(slots[lo:hi])] += 1
        used = np.flatnonzero(n.any(axis=0))
        yield pa.RecordBatch.from_pydict({"slot": used, "clean": n[0][used], "toxic": n[1][used]})

    counts = rows.mapInArrow(counted, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = np.zeros((2, SLOTS))
    table = counts.toArrow()  # at most SLOTS rows
    n[0][table["slot"].to_numpy()], n[1][table["slot"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    scores = word_scores(n[1], n[0])
    model = ToxicityModel(scores, _chance(scores, n[0]), 0.0, 1.0, -1.0)
    scored = find_passages(rows, model, "text").select(F.col("_y") > 0, "n_words", F.array_max(F.transform("passages", lambda p: p["score"])), "passages.score")
    seen = scored.toPandas()  # a few numbers for each of at most `most` rows
    seen.columns = ["y", "n", "best", "all"]
    clean = seen[~seen["y"]]
    if len(seen) == 0 or len(clean) == len(seen):
        return ToxicityModel(scores, model.decay, 1.0, 1.0, -5.0)
    chance = (clean["n"] * np.exp(-model.decay * clean["best"].fillna(0))).sum()
    model.rate = float((len(clean) + 1) / (chance + 1))
    x = np.array([model.evidence([(0, 0, s) for s in all_], n) for all_, n in zip(seen["all"], seen["n"])])
    model.slope, model.offset = _logistic(x, seen["y"].to_numpy(float))
    return model


def find_passages(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`df` plus n_words, passages and toxicity, from the whole text.

    passages lists every maximal segment as (first_word, end_word, score); toxicity
    is from 0 to 1.  Null and empty texts have no passage and the score of a text
    without one.  Every row gives one row; columns with the new names are replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"n_words int, passages {PASSAGES}, toxicity double")
    def scanned(texts: pa.Array) -> pa.Array:
        m = held.value
        n_words, passages, evidence = [], [], []
        for part in by_size(texts):
            slots, at = _slots(part)
            scores = m.scores[slots]
            some = np.concatenate([[0], np.cumsum(scores > 0)])
            for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
                found = segments(scores[lo:hi]) if some[hi] > some[lo] else []
                n_words.append(hi - lo)
                evidence.append(m.evidence(found, hi - lo))
                passages.append([{"first_word": b, "end_word": e, "score": s} for b, e, s in found])
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))
        columns = [pa.array(n_words, pa.int32()), pa.array(passages, kind), pa.array(m.score(np.array(evidence, float)))]
        return pa.StructArray.from_arrays(columns, ["n_words", "passages", "toxicity"])

    made = ("n_words", "passages", "toxicity")
    return df.drop(*made).withColumn("_said", scanned(whole_text(text))).select("*", *[F.col(f"_said.{c}") for c in made]).drop("_said")
