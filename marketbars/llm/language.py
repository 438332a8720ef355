"""Language identification with a sparse linear model on character n-grams.

Multinomial logistic regression on TF-IDF weights of one to three characters, each
hashed to one of `SLOTS` slots.  It is trained with follow-the-regularised-leader
and elastic-net penalties, which leave most weights at exactly 0, and its
probabilities are calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.frames import hashed_share, whole_text

SLOTS = 1 << 16
LONGEST = 3
PIECE_CHARS = 1 << 19
PER_LANGUAGE = 400  # rows of each language to learn from
UNKNOWN = "und"


def _parts(text: str) -> Iterator[tuple[str, int]]:
    """The text in small letters, in parts that bound the memory used, each with how many characters of the last part it repeats."""
    text = text.lower()
    for lo in range(0, max(1, len(text)), PIECE_CHARS):
        repeats = min(lo, LONGEST - 1)
        yield text[lo - repeats : lo + PIECE_CHARS], repeats


def _gram_slots(text: str) -> list[np.ndarray]:
    """For n from 1 to `LONGEST` the slot of each n-gram; the first one ends at character n - 1."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    h, out = np.zeros(len(codes), np.uint32), []
    for n in range(min(LONGEST, len(codes))):
        h = (h[: len(codes) - n] + codes[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        out.append((h & np.uint32(SLOTS - 1)).astype(np.int32))
    return out


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(slots, how many n-grams of the whole text each has)."""
    total = np.zeros(SLOTS, np.int64)
    for part, repeats in _parts(text):
        for n, slots in enumerate(_gram_slots(part)):
            total += np.bincount(slots[max(0, repeats - n) :], minlength=SLOTS)
    at = np.flatnonzero(total)
    return at, total[at]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (SLOTS + 1, languages), IDF included; the last row is the bias
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row for each text.  Texts are scored together, in runs of about `PIECE_CHARS`."""
        total, grams = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        run: list[tuple[int, str, int]] = []
        size = 0
        for k, text in enumerate(texts):
            for part, repeats in _parts(text):
                run.append((k, part, repeats))
                size += len(part)
                if size >= PIECE_CHARS:
                    self._add(run, total, grams)
                    run, size = [], 0
        self._add(run, total, grams)
        return softmax((total / np.maximum(1, grams)[:, None] + self.weights[-1]) / self.temperature)

    def _add(self, run: list[tuple[int, str, int]], total: np.ndarray, grams: np.ndarray) -> None:
        owner = np.array([k for k, _, _ in run], np.int64)
        ends = np.cumsum([len(part) for _, part, _ in run], dtype=np.int64)
        starts = ends - [len(part) for _, part, _ in run]
        repeats = np.array([r for _, _, r in run], np.int64)
        for n, slots in enumerate(_gram_slots("".join(part for _, part, _ in run))):
            lo, hi = starts + np.maximum(0, repeats - n), ends - n  # grams that lie in one part and are new in it
            some = np.flatnonzero(lo < hi)
            scores = np.concatenate([self.weights[:-1].take(slots, axis=0), np.zeros((1, total.shape[1]))])
            sums = np.add.reduceat(scores, np.stack([lo[some], hi[some]], 1).ravel())[::2] if len(some) else scores[:0]
            np.add.at(total, owner[some], sums)
            np.add.at(grams, owner[some], (hi - lo)[some])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> LanguageModel:
    """Trains on four fifths of the rows and sets the temperature on the rest."""
    languages = sorted(set(labels))
    rows = []
    for text in texts:
        slots, counts = gram_counts(text)
        rows.append((slots, counts / max(1, counts.sum())))
    seen = np.bincount(np.concatenate([s for s, _ in rows]), minlength=SLOTS)
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    scale = 50.0  # term frequencies are small numbers; this brings gradients near 1
    y = np.array([languages.index(x) for x in labels])
    z, n = np.zeros((2, SLOTS + 1, len(languages)))

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    features = [(np.append(s, SLOTS), np.append(tf * idf[s] * scale, 1.0)) for s, tf in rows]
    train = [k for k in range(len(rows)) if k % 5 or len(rows) < 10]
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for k in rng.permutation(train):
            at, x = features[k]
            w = weights(at)
            error = softmax(x @ w)
            error[y[k]] -= 1
            g = x[:, None] * error
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    w = weights(np.arange(SLOTS + 1))
    held = [k for k in range(len(rows)) if k not in set(train)] or train
    scores = np.array([features[k][1] @ w[features[k][0]] for k in held])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    temperature = min(np.geomspace(0.5, 20, 81), key=loss)
    w[:-1] *= (idf * scale)[:, None]
    return LanguageModel(languages, w, float(temperature))


def train_language_model(labelled: DataFrame, id: str, text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fits on about `per_language` rows of each language, chosen by a hash of the id.

    Rows without a language or text are passed over.  The fit runs in one task,
    which gets those rows only.
    """
    rows = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    counts = rows.groupBy(lang).agg(F.count("*").alias("n")).collect()  # one row for each language
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS + 1, 1)), 1.0)
    share = F.element_at(F.create_map(*[F.lit(v) for r in counts for v in (r[0], per_language / r["n"])]), F.col(lang))
    sample = rows.where(hashed_share(F.col(id)) < share).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(id).alias("order"))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [b for b in batches if len(b)]
        if got:
            all_ = pd.concat(got).sort_values(["order", "text"])
            m = fit(all_["text"].tolist(), all_["lang"].tolist())
            at = np.flatnonzero(m.weights.any(axis=1))
            yield pd.DataFrame({"languages": [m.languages], "slots": [at], "weights": [m.weights[at].ravel()], "temperature": [m.temperature]})

    found = sample.repartition(1).mapInPandas(fitted, "languages array<string>, slots array<int>, weights array<double>, temperature double").first()
    if not found:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS + 1, 1)), 1.0)
    weights = np.zeros((SLOTS + 1, len(found["languages"])))
    weights[found["slots"]] = np.array(found["weights"]).reshape(len(found["slots"]), len(found["languages"]))
    return LanguageModel(found["languages"], weights, found["temperature"])


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """`df` plus lang_pred and score, the model's probability for it, from the whole text.

    Texts that are null or have no letter get `und` and a score of 0.  Every row
    gives one row; columns with the new names are replaced.
    """
    held = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        m = held.value
        p = m.probabilities(texts.tolist())
        best = p.argmax(axis=1)
        return pd.DataFrame({"lang_pred": [m.languages[k] for k in best], "score": p[np.arange(len(p)), best]})

    known = has_letter(whole_text(text))
    return (
        df.drop("lang_pred", "score")
        .withColumn("_said", predicted(whole_text(text)))
        .withColumns({"lang_pred": F.when(known, F.col("_said.lang_pred")).otherwise(UNKNOWN), "score": F.when(known, F.col("_said.score")).otherwise(0.0)})
        .drop("_said")
    )
