"""Near copies, similar vectors and web archives against brute force and round trips."""

import collections
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tierlake.llm import groups, minhash, vectors, warc
from tierlake.plans.tables import work_dir


def components(ids, linked):
    """Smallest id reachable for each id."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_components_stay_whole_if_links_differ_each_time_they_are_computed(spark):
    def stars(batches):
        """Links every ten ids to one of them, another one in each evaluation."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            centre = ids // 10 * 10 + np.random.default_rng().integers(0, 10, len(ids) // 10).repeat(10)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(centre)], ["a", "b"])

    links = spark.range(0, 1000, 1, 4).mapInArrow(stars, "a bigint, b bigint")
    got = groups.connected(links).collect()
    assert sorted((r["id"], r["component"]) for r in got) == [(i, i // 10 * 10) for i in range(1000)]


def test_near_copies_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(12):  # made-up texts with edited copies, so that links form chains
        text = [f"w{rnd.randrange(500)}" for _ in range(150)]
        for _ in range(rnd.choice([1, 2, 9])):
            text = [w if rnd.random() > 0.015 else f"x{rnd.randrange(500)}" for w in text]
            rows.append((len(rows), " ".join(text).upper() if rnd.random() < 0.3 else " ".join(text)))
    rows += [(900 + i, rows[0][1]) for i in range(40)] + [(990, None), (991, " "), (992, "two words"), (993, "Two\tWords")]

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: runs(text) for i, text in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    got = minhash.group_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(got) == len(rows)


def test_one_row_stays_of_near_copies_without_own_ids(spark):
    # Made-up near copies: without ids, with the same id, and with one id among missing ones.
    text = lambda name, i: " ".join(f"{name}{k}" for k in range(100)) + f" end{i}"
    rows = [(None, text("a", i)) for i in range(4)] + [(7, text("b", i)) for i in range(4)] + [(None, text("c", 0)), (7, text("c", 1)), (9, text("c", 2))]
    left = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in left) == [("a", None), ("b", 7), ("c", 7)]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 24))
    rows = [(i, (base[i % 60] + rng.standard_normal(24) * rng.choice([0, 0.05, 0.2])).tolist()) for i in range(240)]
    rows += [(300, None), (301, [0.0] * 24), (302, [math.nan] * 24), (303, []), (304, [1.0, None]), (305, [1.0, 2.0]), (306, [2.0, 4.0])]
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 300 or i > 304}
    linked = [(a, b) for a in sound for b in sound if a < b and len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.95]
    expected, links = components([i for i, _ in rows], linked), collections.Counter(i for pair in linked for i in pair)
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), miss=1e-6).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], expected[i], expected[i] == i) for i, _ in rows}


def test_archive_round_trip(spark):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/x y\r\n", page), (5, "http://b", page), (3, None, page), (2, "http://c", "short"), (4, "http://d", "short"), (6, "http://e", None), (None, "http://f", "lone"), (7, "http://g", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = work_dir(spark, "archive-test")
    manifest = warc.write_archive(pages, folder, file_bytes=500, shard_bytes=2_000)
    got = {r.page_id: r for r in warc.read_archive(spark, folder, manifest, with_html=True).collect()}
    assert len(got) == len(rows) and manifest.count() > 3
    for page_id, _, html in rows:
        r, payload = got[page_id], (html or "").encode()
        again = html == page and page_id != 5
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to, r.html) == (("revisit", 5, None) if again else ("response", None, html or ""))
    second = work_dir(spark, "archive-test")
    assert sorted(manifest.collect()) == sorted(warc.write_archive(pages.repartition(5), second, file_bytes=500, shard_bytes=2_000).collect())
    assert warc.read_archive(spark, folder, warc.write_archive(pages.limit(0), work_dir(spark, "archive-test"))).count() == 0


def test_shards_are_even_whatever_the_ids(spark):
    # Made-up pages: a dense cluster of ids, one far id, one id that a third of the pages have, and some without.
    rows = [(i, f"page {i} " + "x" * 1000) for i in range(3000)] + [(10**15, "far" * 400), *[(-7, f"again {i} " + "y" * 1000) for i in range(1500)], *[(None, f"none {i}") for i in range(50)]]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id bigint, url string, html string")
    folder = work_dir(spark, "archive-test")
    manifest = warc.write_archive(pages, folder, file_bytes=20_000, shard_bytes=400_000)
    shards = collections.Counter()
    for r in manifest.collect():
        shards[r.shard] += r.records
    assert len(shards) >= 12 and max(shards.values()) < 3 * len(rows) / len(shards) and manifest.count() > len(shards)
    got = collections.Counter((r.page_id, r.html) for r in warc.read_archive(spark, folder, manifest, with_html=True).collect())
    assert got == collections.Counter(rows)


def test_rows_without_a_key_are_left_out_before_a_join(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    keys = rows.where("id % 10 = 0").select("key")
    left = {r["id"] for r in groups.perhaps_among(rows, keys, "key").collect()}
    assert left >= set(range(0, 20_000, 10)) and len(left) < 4_000
    assert groups.perhaps_among(rows, keys.limit(0), "key").count() == 0
