"""A quality classifier that needs no hand-made labels.

Simple heuristics each call a document good or bad by their own measure, or abstain.  Those that look
for the same kind of junk can contradict each other, and how often they agree tells how far each can
be trusted: expectation-maximisation over the counts of vote patterns gives every pattern its
probability of being good.  These weak labels train a linear model over hashed word
shapes, which then scores every document, also those no heuristic has a view on.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.rules import BLANKS, SYMBOLS
from tierlake.llm.storage import materialise
from tierlake.llm.wording import UPPER, window_hashes, words

#: Measure, the value up to which it is usual, and the value from which it speaks for bad.
HEURISTICS = {
    "symbols": (0.005, 0.04), "capitals": (0.1, 0.3), "shouts": (0.002, 0.02),
    "repeats": (0.02, 0.2), "same_words": (0.7, 0.9), "same_lines": (0.05, 0.3),
}
#: Heuristics that look for the same kind of junk.  Only these can outvote each other: that a text
#: doesn't repeat itself says nothing about its symbols.
KINDS = (("symbols",), ("capitals", "shouts"), ("repeats", "same_words", "same_lines"))
TRAIN_ROWS = 20_000
MIN_WORDS = 20
NEUTRAL = 30
ADDED = ("score", "kept")


def _measures(text: Column, tokens: Column, lines: Column, again: Column) -> dict[str, Column]:
    size = F.length(F.translate(text, BLANKS, ""))
    share = lambda part, whole: F.try_divide(part.cast("double"), whole)
    counted = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    return {
        "symbols": share(counted(SYMBOLS), size), "capitals": share(counted(UPPER), size), "shouts": share(counted("!"), size),
        "repeats": share(again, F.size(tokens)), "same_words": 1 - share(F.size(F.array_distinct(tokens)), F.size(tokens)),
        "same_lines": 1 - share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


def describe(docs: DataFrame, text_col: str = "text", buckets: int = 1 << 14) -> DataFrame:
    """Other columns as ``row``, the heuristics' ``votes`` (1 good, 0 bad, -1 none) and ``features``.

    A word's shape has one letter for a run of small letters, capitals or digits, and keeps other
    characters; a word equal to the one before it has a shape of its own.  Repeated lines and repeated
    runs of three words add terms, since their shapes are those of any prose.  Some neutral terms are
    added to every text, so that a few words can't decide alone.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *ADDED)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    shaped = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", r"\p{Ll}+", "a"), r"\p{Lu}+", "A"), r"\p{N}+", "0")
    split = docs.select(F.struct(*kept).alias("row"), text.alias("text")).select(
        "row", "text", words(F.col("text")).alias("words"), words(shaped).alias("shapes"),
        F.filter(F.split("text", "\n"), lambda line: line != "").alias("lines"),
    ).withColumn("again", F.size(F.filter("words", lambda word, i: F.coalesce(word == F.get("words", i - 1), F.lit(False)))))
    measures = _measures(F.col("text"), F.col("words"), F.col("lines"), F.col("again"))
    copies = lambda parts: F.size(parts) - F.size(F.array_distinct(parts))
    runs = split.withColumns({"runs": window_hashes(F.col("words"), 3), "same": copies("lines")})
    measured = runs.select("row", "words", "shapes", "again", "same", copies("runs").alias("phrases"), *[m.alias(name) for name, m in measures.items()])
    long = F.size("words") >= MIN_WORDS
    votes = [
        F.when(long & (F.col(name) >= bad), 0).when(long & (F.col(name) <= most), 1).otherwise(-1)
        for name, (most, bad) in HEURISTICS.items()
    ]
    # The blank keeps the names of the last two apart from every word.
    added = {"=": F.col("again"), "~": F.lit(NEUTRAL), "same line": F.col("same"), "same phrase": F.col("phrases")}
    terms = F.concat("shapes", *[F.array_repeat(F.lit(term), times) for term, times in added.items()])
    ready = measured.select("row", (~long).alias("short"), F.array(*votes).alias("votes"), terms.alias("terms"))
    counted = HashingTF(numFeatures=buckets, inputCol="terms", outputCol="counts").transform(ready)
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(counted).select("row", "short", "votes", "features")


def trust_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation.

    Each heuristic has an accuracy, the chance that its vote is right, which starts at 0.9 and is
    learned from where it agrees with others of its kind of junk.  A text is as good as its worst
    kind.  Good and bad count as equally likely beforehand: the shares of the two must not outvote a
    heuristic that alone sees one kind of junk.
    """
    names, kinds = list(HEURISTICS), []
    for kind in KINDS:
        votes = patterns[:, [names.index(name) for name in kind]]
        right = np.full(len(kind), 0.9)
        for _ in range(rounds):
            weight = np.log(right / (1 - right))
            good = 1 / (1 + np.exp(-((votes == 1) @ weight - (votes == 0) @ weight)))
            agreed = np.where(votes == 1, good[:, None], 1 - good[:, None]) * (votes >= 0)
            cast = (counts[:, None] * (votes >= 0)).sum(0)
            right = np.clip(((counts[:, None] * agreed).sum(0) + 9) / (cast + 10), 0.55, 0.999)
        kinds.append(good)
    return np.min(kinds, axis=0)


def score_quality(docs: DataFrame, text_col: str = "text", train_rows: int = TRAIN_ROWS, least: float = 0.2, seed: int = 1) -> DataFrame:
    """Every row of ``docs`` without its text, with ``score`` (0 to 1) and ``kept`` (score >= ``least``,
    which is low: only what is rather surely bad goes).

    The vote counts cover all documents.  The linear model is fitted on about ``train_rows`` of
    those with a vote, drawn at random.  Texts under 20 words, null and blank ones among them, say too
    little to be rejected: they get a score but are kept.  If the heuristics see only one kind, all
    scores are that kind's; without any vote all scores are 0.5 and all rows are kept.  Columns named
    ``score`` or ``kept`` are replaced.
    """
    known = materialise(describe(docs, text_col), "quality-features")
    found = known.groupBy("votes").count().collect()  # at most 3 to the number of heuristics
    names = [F.col("row")[f.name].alias(f.name) for f in known.schema["row"].dataType]
    patterns, counts = np.array([r["votes"] for r in found]).reshape(-1, len(HEURISTICS)), np.array([r["count"] for r in found], float)
    good = trust_votes(patterns, counts)
    told = np.abs(2 * good - 1) > 1e-9
    if not told.any():
        return known.select(*names, F.lit(0.5).alias("score"), F.lit(True).alias("kept"))
    chances = [(r["votes"], float(p)) for r, p, t in zip(found, good, told, strict=True) if t]
    weak = known.sparkSession.createDataFrame(chances, "votes array<int>, good double")
    share = min(1.0, train_rows / counts[told].sum())
    voted = known.join(F.broadcast(weak), "votes")  # a row per pattern of votes
    train = (voted.sample(share, seed) if share < 1 else voted).select(
        "features", (F.col("good") >= 0.5).cast("double").alias("label"), F.abs(2 * F.col("good") - 1).alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(train)
    if model.numClasses < 2:  # a single class has no second probability
        score = F.lit(1.0 if model.intercept > 0 else 0.0)
        scored = known
    else:
        scored = model.transform(known)
        score = vector_to_array("probability")[1]
    scored = scored.withColumn("score", score)
    return scored.select(*names, "score", (F.col("short") | (F.col("score") >= least)).alias("kept"))
