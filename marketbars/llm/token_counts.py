"""How many tokens each text has, for a vocabulary file of the `tokenizers` library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import whole_text

# A word with the white space before it.  Only a space, tab or line break right after
# a visible character is a safe boundary: rarer white space stays inside its piece.
PIECES = re.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S+)*|\s+")
BATCH_BYTES = 1 << 18
REMEMBERED = 1 << 20


class TokenCounter:
    """Token counts of texts, taken piece by piece.

    No token of the supported vocabularies spans a piece's boundary, so a text's
    count is the sum of its pieces'.  Each different piece is encoded once while
    it is remembered, in batches of about `BATCH_BYTES`, and only lengths are kept.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.splits = not any(t.lstrip or t.rstrip or re.search(r"\s", t.content) for t in added)
        self.lengths: dict[str, int] = {}

    def _learn(self, pieces: list[str]) -> None:
        batch: list[str] = []
        size = 0
        for k, piece in enumerate(pieces, 1):
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES or k == len(pieces):
                found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.lengths.update(zip(batch, map(len, found)))
                batch, size = [], 0

    def count(self, text: str) -> int:
        pieces = PIECES.findall(text) if self.splits else [text] * bool(text)
        if len(self.lengths) > REMEMBERED:
            self.lengths.clear()
        if new := set(pieces).difference(self.lengths):
            self._learn(list(new))
        return sum(map(self.lengths.__getitem__, pieces))


@lru_cache(maxsize=1)
def counter_for(vocabulary: str) -> TokenCounter:
    """The worker's counter, which remembers pieces from one task to the next."""
    return TokenCounter(vocabulary)


def count_tokens(df: DataFrame, vocabulary_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """`df` without its text, plus n_bytes, n_tokens and over_limit (n_tokens > limit).

    The counts equal the library's for the whole text without added begin or end
    tokens; null counts as empty and has 0 tokens.  Every row gives one row, repeats
    included.  Columns of `df` with the new columns' names are replaced.  The vocabulary file is read
    where the job is started and travels with it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = df.sparkSession.sparkContext.broadcast(json.dumps(json.load(f)))
    made = ("n_bytes", "n_tokens", "over_limit")
    rest = [c for c in df.columns if c != text and c not in made]
    rows = df.select(*rest, F.octet_length(whole_text(text)).cast("long").alias("n_bytes"), whole_text(text).alias("n_tokens"))
    schema = rows.drop("n_tokens").withColumn("n_tokens", F.lit(0).cast("long")).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(vocabulary.value)
        for batch in batches:
            n = [counter.count(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.array(n, np.int64))], names=batch.schema.names)

    return rows.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
