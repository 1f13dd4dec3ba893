"""The stages from raw documents to packed sequences, one by one and in a row."""

import collections
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tierlake.llm import storage
from tierlake.plans.tables import checkpoint_root

NAMES = ["score", "kept", "n_words", "broken", "row_key", "_masked", "stays"]


def counted(df):
    return collections.Counter(map(tuple, df.collect()))


def test_of_rows_with_one_id_and_text_the_first_stays(spark):
    rows = [(1, "the same words", "b"), (1, "the same words", "a"), (1, "the same words", "a"), (2, None, "x")]
    for docs in (spark.createDataFrame(part, "doc_id int, text string, source string") for part in (rows, rows[::-1])):
        assert sorted(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, "").collect())) == [(1, "the same words", "a"), (2, None, "x")]


def test_masking_finds_places_in_long_texts(spark):
    # Invented keys, some of them over the borders of the parts that a text is split into.
    filler = "é\U0001f600 word. " * 1111
    text = "".join(filler[: 997 * k % 9000] + " 0123456789abcdef0123 " for k in range(40))
    found = corpus_pipeline.mask_credentials(spark, spark.createDataFrame([(1, text, 0)], "doc_id int, text string, n_chars int"), "").first()
    assert found.text == text.replace("0123456789abcdef0123", "[secret]") and found.n_chars == len(found.text)


def test_short_texts_pass_all_stages_but_the_rules(spark):
    for rows in ([("only text",)], [("a b",), (None,), ("",), ("a b",)]):
        docs = spark.createDataFrame(rows, "text string")
        assert counted(corpus_pipeline.keep_good_writing(spark, docs, "")) == collections.Counter(rows)


def test_run_packs_what_is_left_and_cleans_up(spark, zone):
    pieces = corpus_pipeline.run(spark, zone)
    docs = spark.read.parquet(f"{zone}/documents.parquet")
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    left = [os.listdir(f"{checkpoint_root(spark).removeprefix('file:')}/tierlake/corpus-{name.replace(' ', '-')}") for name, _ in corpus_pipeline.STAGES]
    assert [len(folders) for folders in left] == [0, 0, 0, 0, 1]
    with storage.working_tables() as made:
        assert not made
