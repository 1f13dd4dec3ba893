"""Quality rules whose limits follow the data: one set per language and source.

Each document gets counts of words, symbols, repeated lines and repeated word runs.  Mergeable
quantile sketches of the shares in each (language, source) group then give the group's limits, so
that a source with an unusual but regular style is judged by its own habits.  The limits of the
language and of all documents bound them, so that a source that is small or mostly junk is judged too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.storage import materialise
from tierlake.llm.wording import words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Share, and the least room left above the upper quartile.
SHARES = {"symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.3, "shout_share": 0.3}
MIN_WORDS = 50


def _repeated_places(hashed: DataFrame) -> DataFrame:
    """``hashed`` with ``starts``: places in order of those ``hashes`` that occur at least twice.

    A sort of plain numbers, the hash's high bits with the place in the low ones, finds the few
    places that can have an equal.  Only these are sorted again with all 64 bits of their hashes.
    """
    mask = F.pow(F.lit(2), F.length(F.bin(F.size("hashes")))).cast("bigint") - 1
    high = lambda number: F.bitwise_not(F.col("_mask")).bitwiseAND(number)

    def paired(ordered: str, key: Callable[[Column], Column]) -> Column:
        same = lambda x, y: F.coalesce(key(x) == key(y), F.lit(False))
        return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))

    packed = hashed.withColumn("_mask", mask).withColumn(
        "_packed", F.sort_array(F.transform("hashes", lambda h, i: high(h).bitwiseOR(i.cast("bigint")))),
    )
    place = lambda x: x.bitwiseAND(F.col("_mask")).cast("int")
    exact = F.transform(paired("_packed", high), lambda x: F.struct(F.get("hashes", place(x)).alias("hash"), place(x).alias("at")))
    found = packed.withColumn("_exact", F.sort_array(exact))
    starts = F.sort_array(F.transform(paired("_exact", lambda x: x["hash"]), lambda x: x["at"].cast("bigint")))
    return found.withColumn("starts", starts).drop("_mask", "_packed", "_exact")


def count_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts of ``COUNTS`` over the whole text and two more.

    ``n_repeat_words`` counts words inside three-word windows that occur at least twice.  Null
    text counts as empty: all counts are 0.  Columns named like a count are replaced.
    """
    added = (*COUNTS, "n_lines", "n_shout")
    kept = [c for c in docs.columns if c != text_col and c not in added]
    text = F.col("text")
    without = lambda chars: F.length(F.translate(text, chars, ""))
    a = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    b = a.select(
        "row", words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "").alias("lines"),
        without(BLANKS).cast("bigint").alias("word_chars"),
        (F.length(text) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("bigint").alias("n_shout"),
    )
    token = lambda i: F.get(F.col("words"), i)
    window = lambda i: F.xxhash64(token(i), token(i + 1), token(i + 2))
    hashes = F.when(
        F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window),
    ).otherwise(F.array().cast("array<bigint>"))
    c = b.select(
        "row", "word_chars", "n_symbols", "n_shout",
        F.size("words").cast("bigint").alias("n_words"), F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        hashes.alias("hashes"),
    )
    begin = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("sum"))
    covered = F.aggregate(
        "starts", begin,
        lambda done, at: F.struct(at.alias("last"), (done["sum"] + F.least(F.lit(3).cast("bigint"), at - done["last"])).alias("sum")),
        lambda done: done["sum"],
    )
    return _repeated_places(c).select(*[F.col("row")[x].alias(x) for x in kept], *COUNTS[:-1], covered.alias("n_repeat_words"), "n_lines", "n_shout")


def judge_quality(docs: DataFrame, text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"), spread: float = 3.0, accuracy: int = 1000) -> DataFrame:
    """``count_quality`` with ``base_failed``, the rules broken and ``kept``.

    A document fails the base rules with under 50 words or more than half of them in repeated
    windows.  It also fails where a share lies above its group's upper quartile by more than
    ``spread`` times the distance between the quartiles, and by more than a fixed least room, so
    that a group without junk loses nothing.  No limit lies more than another such room above the
    limits of the wider groups: all documents, and those equal in the first of ``groups``.  These
    count from the median, with twice its distance to the lower quartile, and so hold until half of
    the documents are junk.  Null group values form a group of their own.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    counted = materialise(count_quality(docs, text_col), "quality-counts").withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "shout_share": share("n_shout", "word_chars"),
    })
    def limits_of(keys: tuple[str, ...], whole: bool) -> DataFrame:
        """One row per group with its limits; a wider group's leave one more room."""
        low, middle, high = [lambda s, i=i: F.col(f"_{s}")[i] for i in range(3)]
        own = lambda s, room: high(s) + F.greatest(spread * (high(s) - low(s)), F.lit(room))
        wide = lambda s, room: middle(s) + F.greatest(2 * spread * (middle(s) - low(s)), F.lit(room)) + room
        quartiles = counted.groupBy(*keys).agg(*[F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy).alias(f"_{s}") for s in SHARES])
        return quartiles.select(
            *[F.col(g).alias(f"_{g}") for g in keys],
            *[(own if whole else wide)(s, room).alias(f"_max{len(keys) if not whole else ''}_{s}") for s, room in SHARES.items()],
        )

    limits = limits_of(groups, True)
    for n in range(len(groups)):
        wider = limits_of(groups[:n], False).withColumnsRenamed({f"_{g}": f"_wide_{g}" for g in groups[:n]})
        met = [F.col(f"_{g}").eqNullSafe(F.col(f"_wide_{g}")) for g in groups[:n]]
        limits = limits.join(wider, met, "left") if n else limits.crossJoin(wider)
    limits = limits.select(
        *[f"_{g}" for g in groups],
        *[F.least(f"_max_{s}", *[f"_max{n}_{s}" for n in range(len(groups))]).alias(f"_max_{s}") for s in SHARES],
    )
    limits = materialise(limits, "quality-limits")  # its size is then known, and a small table spares the rows a shuffle
    same_group = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(F.col(s) > F.col(f"_max_{s}"), F.lit(s)) for s in SHARES]))
    judged = counted.join(limits, same_group, "left").withColumns({"base_failed": base, "broken": broken})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0)).drop(
        *[f"_{g}" for g in groups], *[f"_max_{s}" for s in SHARES],
    )
