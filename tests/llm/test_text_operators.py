"""Operators on texts against the libraries they must match and against plain Python."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierlake.llm import classifier, credentials, packing, pieces, rules, shards
from tierlake.llm.tokens import END_OF_TEXT, LONG, Encoder, read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_weak_parts_count_only_together(spark):
    # Made-up key, mail address and host.
    key, user, host = "Zx9" + "aB3dE6gH" * 4, "ann@example.org", "https://db.example.org/x"
    far = " filler" * 100
    rows = [(1, f"{user} then {key} at {host}"), (2, key), (3, f"{user} {host}"), (4, f"{user}{far} {key}"), (5, f"{user} {key}"), (5, f"{user} {key}")]
    found = credentials.find_secrets(spark.createDataFrame(rows, "doc_id int, text string"))
    kinds = [(r.doc_id, re.sub(r"[:\d]", "", r.s)) for r in found.select("doc_id", credentials.span_list(F.col("all_spans")).alias("s")).collect()]
    assert sorted(kinds) == [(1, "identifier,secret,endpoint"), (2, ""), (3, ""), (4, ""), (5, "identifier,secret"), (5, "identifier,secret")]


def test_weak_parts_are_linked_at_every_position_and_length(spark):
    # Made-up keys and mail addresses; the gap between the two parts is 190 or 201 characters.
    key, long_key = "Zx9" + "aB3dE6gH" * 4, "Zx9" + "aB3dE6gH" * 80
    user, long_user = "ann@example.org", "ann" * 150 + "@example.org"
    pairs = [(user, key), (long_user, key), (key, user), (long_key, user), (long_user, long_key)]
    rows = [(gap, ". " * (at // 2) + first + " " * gap + second) for first, second in pairs for at in range(0, 220, 10) for gap in (190, 201)]
    found = credentials.find_secrets(spark.createDataFrame(rows, "gap int, text string")).select("gap", F.size("all_spans").alias("n"))
    assert collections.Counter((r.gap, r.n) for r in found.collect()) == {(190, 2): len(rows) // 2, (201, 0): len(rows) // 2}


def test_redaction_replaces_every_span(spark):
    # An invented password.
    docs = spark.createDataFrame([("a é password=abcdefghijkl z", "a é password=abcdefghijkl z"), ("plain", "plain")], "text string, copy string")
    found = credentials.find_secrets(docs).select(credentials.redact(F.col("copy"), F.col("all_spans")).alias("t"))
    assert sorted(r.t for r in found.collect()) == ["a é [secret] z", "plain"]


def test_only_the_first_piece_is_short(spark):
    docs = spark.createDataFrame([(n, " a" * n) for n in (0, 2046, 2047, 2048, 4095, 4096, 5000)], "doc_id int, text string")
    found = collections.defaultdict(list)
    for r in packing.pack_documents(docs).orderBy("doc_id", "piece").collect():
        found[r.doc_id].append((r.start, r.length))
    expected = {0: [1], 2046: [2047], 2047: [2048], 2048: [1, 2048], 4095: [2048, 2048], 4096: [1, 2048, 2048], 5000: [905, 2048, 2048]}
    assert found == {n: [(sum(sizes[:k]), size) for k, size in enumerate(sizes)] for n, sizes in expected.items()}


def test_long_blanks_match_the_library():
    library, ranks = tokenizer(), read_ranks()
    long = 1_000_000
    texts = [" " * long, "a" + "\n" * long, "a" + " " * long + "b", " \n\t\u2003" * (long // 4) + "\n!", "x" + "\n" * long + END_OF_TEXT + " " * long + END_OF_TEXT + "é"]
    texts += [f"a\x1c{' ' * LONG}\x1c{' ' * (LONG - 1)}b{' ' * (LONG + 1)}'s"]
    for special in (True, False):
        library.encode_special_tokens = not special
        encoder = Encoder(ranks, plain=not special)
        assert all(encoder.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)


def test_plan_is_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(3).integers(1, 2049, 5000), minlength=2049)
    kinds = packing.plan_sequences(counts)
    used = np.zeros(2049, int)
    for pieces_of, copies in kinds:
        assert sum(size * n for size, n in pieces_of.items()) <= 2048
        for size, n in pieces_of.items():
            used[size] += n * copies
    assert (used == counts).all()
    bound = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert sum(copies for _, copies in kinds) <= 1.02 * bound


def test_only_equal_hashes_count_as_repeated(spark):
    # Made-up hashes, some of which differ in their lowest bits only.
    rows = [([16, 17, 16, -1, 18, -1, -2, 17 + (1 << 40)],), ([1, 2, 3],), ([],), ([5, 5, 4, 5],)]
    found = rules._repeated_places(spark.createDataFrame(rows, "hashes array<bigint>")).collect()
    assert {tuple(r.hashes): r.starts for r in found} == dict(zip([tuple(h) for h, in rows], [[0, 2, 3, 5], [], [], [0, 1, 3]], strict=True))


def test_small_and_mostly_bad_sources_are_judged(spark):
    # Made-up texts: plain ones, and junk with a symbol in every word.
    plain = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    junk = lambda i: " ".join(f"#w{i}x{k}$" for k in range(60))
    rows = [(f"good{i}", plain(i), "en", "large") for i in range(40)]
    rows += [("one", junk(100), "en", "single"), ("two", junk(101), "de", "single"), ("none", junk(102), None, None)]
    rows += [(f"bad{i}", junk(i), "en", "spam") for i in range(9)] + [("saved", plain(200), "en", "spam")]
    judged = rules.judge_quality(spark.createDataFrame(rows, "name string, text string, lang string, source string")).collect()
    assert len(judged) == len(rows) and {r.name for r in judged if r.kept} == {"saved", *(f"good{i}" for i in range(40))}
    assert all(r.broken == ["symbol_share"] for r in judged if not r.kept)


def test_shards_are_even_stable_and_complete(spark):
    names = [f"s{i}" for i in range(10)]
    table = shards.fill_table(names, 10_007)
    sizes = collections.Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = shards.fill_table(names[:-1], 10_007)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9) < 0.1 * len(table)
    rows = spark.createDataFrame([(i % 50 or None, "x") for i in range(200)], "id int, shard string")
    placed = shards.place_rows(rows, F.col("id"), names).collect()
    assert len(placed) == 200 and all(len({r.shard for r in placed if r.id == i}) == 1 for i in [None, *range(1, 50)])


def test_learned_accuracies_decide_between_votes():
    # Made-up counts.  Order: symbols, capitals, shouts, repeats, same_words, same_lines.
    patterns = {
        (1, 1, 1, 1, 1, 1): 900, (0, 1, 1, 1, 1, 1): 60, (1, 0, 0, 1, 1, 1): 40, (1, 1, 1, 0, 0, 1): 30,
        (1, 1, 1, 1, 1, 0): 20, (1, 1, 1, 0, -1, 1): 5, (-1, -1, -1, -1, -1, -1): 9,
    }
    good = classifier.trust_votes(np.array(list(patterns)), np.array(list(patterns.values()), float))
    assert [round(p) if abs(p - 0.5) > 0.1 else None for p in good] == [1, 0, 0, 0, 1, 0, None]


def test_votes_can_contradict_each_other(spark):
    # A made-up text with repeated short lines among many different words.
    text = "\n".join([" ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}word" for i in range(100)), *["see below"] * 3])
    votes = classifier.describe(spark.createDataFrame([(text,)], "text string")).first().votes
    assert dict(zip(classifier.HEURISTICS, votes, strict=True)) == dict.fromkeys(classifier.HEURISTICS, 1) | {"same_lines": 0}


def test_repeated_ordinary_lines_are_rejected(spark):
    # Made-up texts of small letters only: each word once, or one line again and again.
    word = lambda n: "".join(chr(97 + n // 26**k % 26) for k in range(4))
    line = lambda n: " ".join(word(n * 12 + k) for k in range(12))
    rows = [(True, "\n".join(line(i * 20 + k) for k in range(20))) for i in range(200)]
    rows += [(False, "\n".join([line(i)] * 20)) for i in range(30)]
    scored = classifier.score_quality(spark.createDataFrame(rows, "good boolean, text string")).collect()
    assert len(scored) == len(rows) and all(r.kept == r.good for r in scored)
