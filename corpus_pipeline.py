"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  Its result is written as a table and
read again as the next stage's input, so that a lost executor costs no more than the stage at work.

All stages take any columns beside ``doc_id``, ``text``, ``lang`` and ``source``, whatever their names,
and give back what came in; only masking changes ``text`` and ``n_chars``.  A null text counts as
empty, nothing is cut from long texts, repeated rows are treated alike, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm import classifier, credentials, minhash, packing, rules
from tierlake.llm.storage import discard, materialise, working_tables
from tierlake.plans.tables import read_table

ROW = "_document"  # a whole row in one column, which the operators pass through


def _boxed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` as one column, beside the columns that an operator uses."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(ROW), *used)


def keep_good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised quality classifier rejects.

    Texts under 20 words, null and empty ones among them, stay.
    """
    return classifier.score_quality(_boxed(docs, "text")).where("kept").select(f"{ROW}.*")


def keep_regular_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source.

    Texts under 50 words, null and empty ones among them, go.  A null language or source is a group
    of its own.
    """
    return rules.judge_quality(_boxed(docs, "text", "lang", "source")).where("kept").select(f"{ROW}.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word runs, similarity 0.8 or more.

    The one with the smallest id stays; documents without an id come last.  Of rows with the same id
    and text, the first by its other columns stays.  Null and empty texts are copies of nothing.
    """
    rows = minhash.group_near_copies(docs)
    copies = rows.groupBy("row_key").agg((F.first("row_key") == F.first("first_key")).alias("stays"), F.count("*").alias("times"))
    # Only rows with copies are looked up, and their keys are written first so that their number is known.
    copies = materialise(copies.where("times > 1 OR NOT stays"), "document-copies")
    met = _boxed(docs, minhash.row_key("doc_id", "text").alias("row_key")).join(copies, "row_key", "left")
    repeated = met.where("stays").groupBy("row_key").agg(F.min(ROW).alias(ROW))
    return met.where("stays IS NULL").select(f"{ROW}.*").unionByName(repeated.select(f"{ROW}.*"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mask; the documents stay, and ``n_chars`` follows a changed text.

    Null, empty and clean texts stay as they are.
    """
    found = credentials.find_secrets(_boxed(docs, "text"))
    text = credentials.redact(F.col(ROW)["text"], F.col("all_spans"))
    masked = found.select(ROW, text.alias("_masked"), (F.size("all_spans") > 0).alias("_changed"))
    new = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast("bigint")}
    own = {c: F.col(ROW)[c] for c in docs.columns}
    return masked.select(*[(F.when(F.col("_changed"), new[c]).otherwise(own[c]) if c in new else own[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of at most 2048 tokens.

    One row per piece of a document with the document's other columns; those named like a column of
    the packing are replaced.  A null or empty text is a piece with the separator alone.
    """
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_writing),
    ("quality rules", keep_regular_text),
    ("near copies", keep_one_of_each),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the packed pieces.

    Working tables of a stage, and the documents it read from the stage before, are deleted as soon as
    its result is written.
    """
    docs, earlier = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with working_tables() as made:
            docs = materialise(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
        discard(spark, earlier + made[:-1])
        earlier = made[-1:]
    return docs
