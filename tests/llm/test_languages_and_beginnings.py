"""Languages, fill-in-the-middle examples and shared beginnings against plain Python."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from tierlake.llm import infill, language, prefixes, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TALK = "conv_id bigint, turns array<struct<role:string,text:string>>"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_units_match_the_pattern():
    rnd = random.Random(1)
    for _ in range(5000):
        text = "".join(rnd.choice(" \t\n\r\x0b\x0c\x08\x0e\x1f!aé\x85\xa0\U0001f600\x00~\x7f") for _ in range(rnd.randrange(30)))
        units = UNIT.findall(text)
        ends = infill.unit_ends(text.encode())
        expected = [0, *np.cumsum([len(u.encode()) for u in units], dtype=int)]
        assert infill.after_units(ends, list(range(len(units) + 1))) == expected and np.bitwise_count(ends).sum() == len(units)


def expected_example(doc_id, text):
    units = UNIT.findall(text)
    digest = sha(f"42:{doc_id}")
    one, two, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or cut % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_letter_groups_match_python(monkeypatch):
    monkeypatch.setattr(language, "PIECE", 7)
    text = "Straße, straße! İx 12 a-b\nÉté日本 "
    expected = collections.Counter()
    words = "".join(w if w.isalpha() else " " for w in text)
    for word in "".join(c.lower() if len(c.lower()) == 1 else c for c in words).split():
        edged = f" {word} "
        expected.update(edged[i : i + n] for n in (1, 2, 3) for i in range(len(edged) - n + 1) if edged[i : i + n].strip())
    number = lambda group: sum(ord(c) << 21 * i for i, c in enumerate(reversed(group)))
    groups, times = language.count_groups(text)
    assert dict(zip(groups.tolist(), times.tolist(), strict=True)) == {number(g): n for g, n in expected.items()}


def expected_nodes(talks):
    members = collections.defaultdict(list)
    for conv_id, turns in talks:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    rows = {}
    for node, own in members.items():
        ended = ",".join(str(c) for c, n in sorted(own) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows[node] = [min(own)[0], len(node), parent, len(own), 0, 0, 0, sha(ended)]
    for node in rows:
        if node:
            rows[node[:-1]][4] += 1
    for node, row in rows.items():
        for depth in range(len(node) + 1):
            rows[node[:depth]][5] += not row[4]
            rows[node[:depth]][6] += (row[3] - 1) * len(node[-1][1].encode()) if node else 0
    return collections.Counter(map(tuple, rows.values()))


@pytest.mark.parametrize("bits", [0, 2, 16])
def test_nodes_match_brute_force(spark, bits):
    # Made-up chat turns; few different ones, so that beginnings are shared, and many equal conversations.
    rnd = random.Random(bits)
    turns = [("user", "é"), ("user", "hello"), ("", "hello"), ("assistant", "")]
    talks = [(i * 7 % 101, [rnd.choice(turns) for _ in range(rnd.randrange(5))]) for i in range(70)]
    talks += [(1000 - i, [turns[1]] * 3) for i in range(40)]
    got = prefixes.prefix_nodes(spark.createDataFrame(talks, TALK), bits)
    assert collections.Counter(map(tuple, got.collect())) == expected_nodes(talks)


def test_nodes_of_odd_conversations(spark):
    # Made-up turns with nulls, ties and rows without a conversation.
    rows = [(1, None, "user", "b"), (1, 0, None, None), (2, 0, "", ""), (1, None, "user", "a"), (None, 1, "user", "x"), (3, 5, "user", "a")]
    talks = prefixes.gather_turns(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    expected = [(1, [("user", "a"), ("user", "b"), ("", "")]), (2, [("", "")]), (3, [("user", "a")])]
    assert sorted((r.conv_id, [tuple(t) for t in r.turns]) for r in talks.collect()) == expected
    assert collections.Counter(map(tuple, prefixes.prefix_nodes(talks).collect())) == expected_nodes(expected)
    silent = spark.createDataFrame([(5, None), (4, [])], TALK)
    assert [tuple(r) for r in prefixes.prefix_nodes(silent).collect()] == [(4, 0, None, 2, 0, 1, 0, sha("4,5"))]
    assert prefixes.prefix_nodes(silent.limit(0)).count() == 0
