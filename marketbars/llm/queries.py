"""Ready-made queries over a folder of text tables, each one operator on a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm import exact_duplicates as exact
from marketbars.llm import language, mixing, page_text, pseudonyms, repeated_passages, sentencepieces, similar_texts, token_alignment, token_counts, toxicity, vector_search

WEIGHTS = (1, 2, 3)
WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
PASSAGE_BYTES = 400
DEMO_KEY = "pseudonyms of the ready-made query; real data needs a secret key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_in_fold(folds: int, fold: int, id: str = "doc_id"):
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it exceeds a context of 2,048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary_file(WORD_VOCABULARY)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to SentencePiece ids and decoded again: how many ids, a hash of them, and whether the text came back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = vocabulary_file(PIECE_MODEL)
    both = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, model), model, into="decoded")
    return both.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("same_text")
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), DEMO_KEY)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document which copy of its text stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near copies that it belongs to."""
    return similar_texts.similar_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others for every twentieth vector, by the inner product of 64ths."""
    whole = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x.cast("double")).cast("double")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"))
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _is_in_fold(5, 0)
    model = toxicity.train_toxicity_model(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.find_passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 1, 2 and 3 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mix = mixing.mix_sources(docs, WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _is_in_fold(4, 2)
    model = language.train_language_model(docs.where(~held_out), "doc_id")
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands elsewhere in the corpus, and a hash of what remains."""
    found = repeated_passages.repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"), PASSAGE_BYTES)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model align in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = token_alignment.align_tokens(docs, vocabulary_file(BYTE_VOCABULARY), vocabulary_file(PIECE_MODEL))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
