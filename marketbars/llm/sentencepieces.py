"""SentencePiece encoding and decoding of whole texts, giant ones in parallel chunks.

In a byte-pair model a row of pieces is a text's encoding exactly when every two
neighbours in it are: encoding the two pieces' joint text gives those two pieces
back.  So the encoding is the one path of weight 0 through a graph in which every
other step weighs minus infinity, and the best path can be found with a max-plus
scan.  A giant text is cut into chunks.  Each chunk yields a transfer matrix: from
which piece across its left border can which piece across its right border be
reached.  Neighbouring matrices are combined pairwise, which settles the piece across
every border, and then each chunk is encoded by itself between its borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketbars.llm.frames import kept, whole_text

CHUNK_CHARS = 1 << 16
REMEMBERED_CHARS = 1 << 20
Border = tuple[int, int]  # characters that the piece across a border has before and after it
Transfer = list[tuple[Border, Border]]  # which piece across the right border follows which across the left one
NO_PIECE: Border = (0, 0)


class PieceModel:
    """A byte-pair SentencePiece model that leaves texts unchanged but for a space put in front."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = p = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(p.get_piece_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
        self.pieces = {p.id_to_piece(i).replace("▁", " "): i for i in ids}
        self.longest = max(map(len, self.pieces))
        probe = "ﬁ  Á "
        if "\n" in self.pieces or p.decode(p.encode(probe)) != probe or any(" " in x.lstrip(" ") for x in self.pieces):
            raise ValueError("the model rewrites texts or has pieces that go across a word's start")
        self.lead = len(p.encode("\n"))
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.held = 0
        self.spelt = [b""] * p.get_piece_size()
        for piece, i in self.pieces.items():
            self.spelt[i] = piece.encode()
        for i in filter(p.is_byte, range(p.get_piece_size())):
            self.spelt[i] = bytes([int(p.id_to_piece(i)[1:-1], 16)])
        self.is_pair = lru_cache(1 << 16)(self._is_pair)

    def _raw(self, parts: list[str]) -> list[list[int]]:
        """Ids without the space that the library puts in front: nothing merges across a line feed."""
        return [ids[self.lead :] for ids in self.library.encode(["\n" + x for x in parts], num_threads=1)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that starts and ends at borders of pieces."""
        words = _words(text)
        if self.held > REMEMBERED_CHARS:
            self.words.clear()
            self.held = 0
        if new := list(set(words).difference(self.words)):
            self.words.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, self._raw(new)))
            self.held += sum(map(len, new))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that whole encodings spell; the library spells ids that make no valid text."""
        try:
            return b"".join(map(self.spelt.__getitem__, ids.tolist())).decode().removeprefix(" ")
        except UnicodeDecodeError:
            return self.library.decode(ids.tolist())

    def _is_pair(self, a: str, b: str) -> bool:
        """Whether `a` and `b` may follow each other; with `b` empty, whether `a` is a piece by itself."""
        if not b:
            return len(a) == 1 or (a in self.pieces and self._raw([a])[0] == [self.pieces[a]])
        if a not in self.pieces or b not in self.pieces:
            return True  # a character outside the vocabulary, spelled in bytes, merges with nothing
        return self._raw([a + b])[0] == [self.pieces[a], self.pieces[b]]

    def _across(self, text: str, at: int) -> Iterator[tuple[int, int]]:
        """Start and end of every piece that has the character before `at`."""
        for start in range(max(0, at - self.longest), at):
            for end in range(at, min(len(text), start + self.longest) + 1):
                if self.is_pair(text[start:end], ""):
                    yield start, end

    def _reach(self, text: str, begun: dict[tuple[int, int], int], until: int) -> dict[tuple[int, int], int]:
        """From sets of entries (bits) at some pieces to those at the pieces that have the character before `until`."""
        open_, done = dict(begun), {}
        while open_:
            piece = min(open_)
            entries = open_.pop(piece)
            start, end = piece
            if end >= until:
                done[piece] = done.get(piece, 0) | entries
                continue
            for stop in range(end + 1, min(len(text), end + self.longest) + 1):
                after = text[end:stop]
                if self.is_pair(after, "") and self.is_pair(text[start:end], after):
                    open_[end, stop] = open_.get((end, stop), 0) | entries
        return done

    def transfer(self, text: str, begin: int, end: int, first: bool) -> Transfer:
        """The entries of weight 0 of a chunk's matrix.

        `text` is the chunk from `begin` to `end` with `longest` characters around it.
        """
        entries = [NO_PIECE] if first else [(begin - s, e - begin) for s, e in self._across(text, begin)]
        reached = {((begin - b, begin + a) if b else (begin, begin)): 1 << k for k, (b, a) in enumerate(entries)}
        starts = _word_starts(text, begin + self.longest, end - self.longest)
        if starts:  # no piece goes across a word's start, so all that happens between two of them can wait
            at_word = 0
            for (_, stop), bits in self._reach_empty_start(text, reached, starts[0]).items():
                at_word |= bits if stop == starts[0] else 0
            reached = {(starts[1], starts[1]): at_word}
        exits = self._reach_empty_start(text, reached, end)
        return [(entries[k], (end - s, e - end)) for (s, e), bits in exits.items() for k in range(len(entries)) if bits >> k & 1]

    def _reach_empty_start(self, text, reached, until):
        """As `_reach`; an empty piece stands for a border where anything may follow."""
        begun: dict[tuple[int, int], int] = {}
        for (start, end), bits in reached.items():
            if start < end:
                begun[start, end] = begun.get((start, end), 0) | bits
                continue
            for stop in range(end + 1, min(len(text), end + self.longest) + 1):
                if self.is_pair(text[end:stop], ""):
                    begun[end, stop] = begun.get((end, stop), 0) | bits
        return self._reach(text, begun, until)


def _words(text: str) -> list[str]:
    """The text cut before each run of spaces that follows another character."""
    parts = text.split(" ")
    if "" not in parts[1:]:
        return [x for x in (parts[0], *(" " + p for p in parts[1:])) if x]
    out, spaces = ([parts[0]] if parts[0] else []), ""
    for p in parts[1:]:
        spaces += " "
        if p:
            out.append(spaces + p)
            spaces = ""
    return [*out, spaces] if spaces else out


def _word_starts(text: str, lo: int, hi: int) -> list[int]:
    """The first and the last place in [lo, hi) where a space follows another character, or nothing."""
    def found(places: range) -> int | None:
        return next((i for i in places if text[i] == " " and text[i - 1] != " "), None)

    first = found(range(max(1, lo), hi))
    return [] if first is None else [first, found(range(hi - 1, first - 1, -1))]


def _combined(transfers: list[Transfer]) -> tuple:
    """(matrix, left half, right half) of neighbouring chunks; halves are combined in the same way, as max-plus products may be."""
    if len(transfers) == 1:
        return transfers[0], None, None
    left, right = _combined(transfers[: len(transfers) // 2]), _combined(transfers[len(transfers) // 2 :])
    onward: dict[Border, list[Border]] = {}
    for into, out in right[0]:
        onward.setdefault(into, []).append(out)
    return [(into, out) for into, middle in left[0] for out in onward.get(middle, ())], left, right


def _traced(node: tuple, into: Border, out: Border) -> list[Border]:
    """The piece across each chunk's right border on the one path between two borders."""
    matrix, left, right = node
    if left is None:
        return [out]
    ends = {middle for middle, last in right[0] if last == out}
    middle = next(m for first, m in left[0] if first == into and m in ends)
    return _traced(left, into, middle) + _traced(right, middle, out)


def settle_borders(transfers: list[Transfer]) -> list[Border]:
    """The piece across each chunk's right border on the one path through all matrices; the last has nothing after it."""
    whole = _combined(transfers)
    return _traced(whole, NO_PIECE, next(out for into, out in whole[0] if into == NO_PIECE and out[1] == 0))


@lru_cache(maxsize=1)
def model_for(model: bytes) -> PieceModel:
    """The worker's model, which remembers words from one task to the next."""
    return PieceModel(model)


def _as_read(text: str) -> Column:
    """The text as the library reads it: null is empty and a lower block (U+2581), its sign for a space, is one."""
    return F.replace(whole_text(text), F.lit("▁"), F.lit(" "))


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(df: DataFrame, model_file: str, text: str = "text", into: str = "pieces", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """`df` plus an array of SentencePiece ids, equal to the library's for the whole text.

    Texts of more than `chunk_chars` characters are cut into chunks that separate
    tasks encode.  A null or empty text has no pieces.  Every row gives one row,
    repeats included; a column of the new column's name is replaced.  The model file
    must be a byte-pair model; it is read where the job is started.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(_read(model_file))
    df = df.drop(into)
    giant = F.length(whole_text(text)) > chunk_chars

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        m = model_for(model.value)
        found = [m.encode(" " + t) if t else np.zeros(0, np.int32) for t in (x.as_py() for x in texts)]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))

    once = encoded.asNondeterministic()  # else Spark encodes again for every use of the new column
    short = df.where(~giant).withColumn(into, once(_as_read(text)))
    long = kept(df.where(giant).withColumn("_row", F.monotonically_increasing_id()))
    if long.isEmpty():
        return short
    return short.unionByName(long.join(_encode_giants(long, model, text, chunk_chars), "_row").drop("_row").withColumnRenamed("_ids", into))


def _encode_giants(rows: DataFrame, model, text: str, chunk_chars: int) -> DataFrame:
    """(_row, _ids) for giant texts."""
    around = 64  # more than any piece's length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = " " + value.as_py()
                last = len(whole) // chunk_chars - 1  # takes the rest, so no chunk is short
                for k in range(last + 1):
                    at, end = k * chunk_chars, (k + 1) * chunk_chars if k < last else len(whole)
                    low = max(0, at - around)
                    made = {"_row": [row], "k": pa.array([k], pa.int32()), "begin": pa.array([at - low], pa.int32()), "width": pa.array([end - at], pa.int32()), "part": [whole[low : end + around]]}
                    yield pa.RecordBatch.from_pydict(made)

    chunks = rows.select("_row", _as_read(text)).mapInArrow(cut, "_row long, k int, begin int, width int, part string")
    chunks = kept(chunks.repartition("_row", "k"))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model_for(model.value)
        for batch in batches:
            for r in batch.to_pylist():
                end = r["begin"] + r["width"]
                found = m.transfer(r["part"], r["begin"], end, r["k"] == 0)
                flat = np.array([(*a, *b) for a, b in found], np.int32).ravel()
                yield pa.RecordBatch.from_pydict({"_row": [r["_row"]], "k": pa.array([r["k"]], pa.int32()), "matrix": pa.array([flat], pa.list_(pa.int32()))})

    def borders(table: pa.Table) -> pa.Table:
        table = table.sort_by("k")
        flat = [np.array(x).reshape(-1, 4).tolist() for x in table["matrix"].to_pylist()]
        right = settle_borders([[((a, b), (c, d)) for a, b, c, d in x] for x in flat])
        left = [NO_PIECE, *right[:-1]]
        return pa.table(
            {
                "_row": table["_row"],
                "k": table["k"],
                "from": pa.array([after for _, after in left], pa.int32()),
                "back": pa.array([before for before, _ in right], pa.int32()),
                "over": pa.array([after for _, after in right], pa.int32()),
            }
        )

    settled = (
        chunks.mapInArrow(matrices, "_row long, k int, matrix array<int>")
        .groupBy("_row")  # a few numbers for each chunk of one text
        .applyInArrow(borders, "_row long, k int, from int, back int, over int")
    )

    @F.arrow_udf("array<int>")
    def between(part: pa.Array, start: pa.Array, stop: pa.Array, over: pa.Array) -> pa.Array:
        m = model_for(model.value)
        rows = zip(*(x.to_pylist() for x in (part, start, stop, over)))
        return pa.array([np.concatenate([m.encode(p[a:b]), m.encode(p[b:c])]) for p, a, b, c in rows], pa.list_(pa.int32()))

    end = F.col("begin") + F.col("width")
    return (
        chunks.join(settled, ["_row", "k"])
        .select("_row", "k", between("part", F.col("begin") + F.col("from"), end - F.col("back"), end + F.col("over")).alias("ids"))
        .groupBy("_row")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("k", "ids"))), lambda x: x["ids"])).alias("_ids"))
    )


def decode_pieces(df: DataFrame, model_file: str, pieces: str = "pieces", into: str = "text") -> DataFrame:
    """`df` plus the text that an array of SentencePiece ids spells; null and empty arrays give the empty text."""
    model = df.sparkSession.sparkContext.broadcast(_read(model_file))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        m = model_for(model.value)
        return pa.array([m.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())

    return df.withColumn(into, decoded(F.col(pieces)))
