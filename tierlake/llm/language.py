"""Tell the language of a text by the order of its most frequent letter groups.

A language's profile lists its most frequent groups of one to three letters, the most frequent
first.  A text is ranked in the same way, and the language whose profile is least out of place
against the text's own order is its language.
"""

from __future__ import annotations

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
TOP = 400
SAMPLE = 2_000
MOST_LANGUAGES = 250  # keeps the profiles under 50 MB for every task
BLANK, BITS = 32, 21  # a code point takes 21 bits, so that three fit a 64-bit number
PIECE = 1 << 20  # letters counted at a time


@functools.cache
def _letters() -> np.ndarray:
    """For every code point its small letter, or a blank where it isn't a letter."""
    lower = lambda char: ord(char.lower()) if len(char.lower()) == 1 else ord(char)
    return np.array([lower(chr(c)) if chr(c).isalpha() else BLANK for c in range(sys.maxunicode + 1)], np.int64)


def count_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Groups of one to three letters in the words of a whole text, in order, and how often each occurs.

    A group is the number made of its code points.  A blank stands for a word's border, so groups
    don't reach from one word into the next.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")]
    apart = codes != BLANK
    codes = codes[apart | np.append(True, apart[:-1])]  # one blank between words
    codes = np.append(codes, [BLANK, BLANK])
    parts = []
    for at in range(0, len(codes) - 2, PIECE):
        one, two, three = (codes[at + k : at + k + PIECE][: len(codes) - 2 - at] for k in range(3))
        pairs = one << BITS | two
        lone, middle = one != BLANK, two != BLANK
        found = np.concatenate([one[lone], pairs[lone | middle], (pairs << BITS | three)[middle]])
        parts.append(np.unique(found, return_counts=True))
    if len(parts) == 1:
        return parts[0]
    groups, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return groups, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def most_frequent(groups: np.ndarray, times: np.ndarray, top: int) -> np.ndarray:
    """The first ``top`` groups by frequency; of equally frequent ones the smaller number."""
    return groups[np.argsort(-times, kind="stable")[:top]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE, top: int = TOP, seed: int = 1) -> DataFrame:
    """``lang``, ``letters`` (a group's number) and ``rank`` (from 0): each language's ``top`` most frequent groups.

    Learns from about ``sample`` rows of each language, or from all if there are fewer.  Rows
    without a language are left out; a language without any letters gets no profile.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MOST_LANGUAGES} values, so it doesn't name languages")
    chosen = known.sampleBy("lang", {r["lang"]: min(1.0, sample / r["count"]) for r in sizes}, seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(*batch.columns, strict=True):
                texts[lang.as_py()].append(text.as_py())
            for lang, own in texts.items():
                groups, times = count_groups("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(groups), pa.string()), pa.array(groups), pa.array(times)], ["lang", "letters", "times"])

    totals = chosen.mapInArrow(count, "lang string, letters bigint, times bigint").groupBy("lang", "letters").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "letters")
    return totals.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < top).select("lang", "letters", "rank")


def tell_language(docs: DataFrame, profiles: DataFrame, text_col: str = "text", top: int = TOP) -> DataFrame:
    """Every row of ``docs`` without its text, with ``lang_pred`` and ``score``.

    The distance to a language sums, over the text's ``top`` most frequent groups, how far each lies
    from its place in the profile; a group the profile lacks counts ``top``.  ``score`` is 1 for no
    distance and 0 for the largest possible one.  The language first in the alphabet wins a tie.
    Null texts and texts without a letter are ``und`` with score 0, and so are all texts if there are
    no profiles.  Columns named like the added ones are replaced.
    """
    rows = profiles.collect()  # at most ``top`` rows for each of at most MOST_LANGUAGES languages
    langs = sorted({r["lang"] for r in rows})
    known = np.array(sorted({r["letters"] for r in rows}), np.int64)
    places = np.full((len(known) + 1, len(langs)), -1, np.int16)  # the last row stands for unknown groups
    for r in rows:
        places[np.searchsorted(known, r["letters"]), langs.index(r["lang"])] = r["rank"]
    learned = docs.sparkSession.sparkContext.broadcast((langs, known, places))
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    kept = [f for f in docs.schema if f.name not in (text_col, "lang_pred", "score")]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("text"))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, known, places = learned.value

        def nearest(text: str | None) -> tuple[str, float]:
            own = most_frequent(*count_groups(text or ""), top)
            if not len(own) or not langs:
                return UNKNOWN, 0.0
            at = np.searchsorted(known, own)
            ranks = places[np.where(known[at % len(known)] == own, at, len(known))]
            apart = np.where(ranks < 0, top, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
            best = int(apart.argmin())
            return langs[best], 1 - float(apart[best]) / (top * len(own))

        for batch in batches:
            found = [nearest(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            told = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *told], [f.name for f in (*kept, *added)])

    return source.mapInArrow(tell, StructType([*kept, *added]))
