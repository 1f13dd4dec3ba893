"""Training-data jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``).

Each takes the session and the folder, works on every row and whole texts, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import classifier, credentials, infill, language, minhash, packing, pieces, rules, separators, shards, vectors, warc
from tierlake.plans.tables import read_table


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts and places of strong ones, places of linked weak ones."""
    found = credentials.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"),
        credentials.span_list(F.col("all_spans")).alias("spans"),
    )


def shard_placement(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, out of 64; documents without an id are placed by their text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return shards.place_rows(docs, key, [f"shard-{i:02d}" for i in range(64)]).drop("text")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_documents(docs).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return pieces.code_texts(read_table(spark, tables, "documents").select("doc_id", "text"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors with a cosine of at least 0.95, as links counted and components."""
    return vectors.link_vectors(read_table(spark, tables, "embeddings"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word runs, by component."""
    docs = read_table(spark, tables, "documents")
    return minhash.group_near_copies(docs, width=3, threshold=0.85).drop("row_key", "first_key")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score from weak labels, and whether it passes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return classifier.score_quality(docs)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to a web archive, as read back from it."""
    return warc.archive_pages(read_table(spark, tables, "pages"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, counted in flat token files by their separators."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return separators.count_tokens(docs).select("doc_id", "n_tokens", "file", "ordinal", "start")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules and each document's verdict under its group's own limits."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source")
    return rules.judge_quality(docs)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, so that the accuracy on unseen documents can be told.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", held_out.alias("held_out"), "lang", "text")
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.tell_language(docs.drop("lang"), profiles)


def infill_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = infill.make_examples(read_table(spark, tables, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
