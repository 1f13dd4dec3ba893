"""Find credentials in text: strong patterns anywhere, weak parts only where they belong together.

Strong spans are assignments to a password-like name, cloud access ids and long hexadecimal
runs.  A lone mixed-character string, a user name or a host is too common to report.  Such weak
parts are linked: a secret counts only with an identifier within ``scope`` characters, and an
endpoint only with a linked secret.  Everything is a Spark expression or a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.storage import materialise

#: Kind, pattern, pattern group whose length counts, and its least length.
STRONG = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),  # shorter runs are in every word
)
WEAK = (
    ("identifier", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|(?i:user(?:name)?|login|client_id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{3,}"),
    ("secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{24,}+={0,2}"),
    ("endpoint", r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://[^\s\"'<>]+|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"),
)
KINDS = tuple(kind for kind, *_ in STRONG) + tuple(kind for kind, _ in WEAK)
SPAN = "array<struct<start:bigint,rank:int,end:bigint>>"
PART = 4096  # characters of a text that are searched for a place


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _walk(items: Column, begin: int, step: Callable[[Column, Column], tuple[Column, Column, Column]], kind: str) -> Column:
    """What ``step`` finds along ``items``: it gets the place so far and an item, and gives the next
    place, whether something is found, and what.

    The items are taken in about as many parts as a part has items, so that no long array is copied
    for every item.
    """
    none = F.array().cast(f"array<{kind}>")

    def one(done: Column, item: Column) -> Column:
        place, counts, found = step(done["at"], item)
        return F.struct(place.alias("at"), F.when(counts, F.concat(done["out"], F.array(found))).otherwise(done["out"]).alias("out"))

    def by_parts(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")

        def part(done: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(items, first, width), F.struct(done["at"].alias("at"), none.alias("out")), one)
            return _with(own, lambda own: F.struct(own["at"].alias("at"), F.concat(done["out"], F.array(own["out"])).alias("out")))

        start = F.struct(F.lit(begin).cast("bigint").alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(items), width), start, part, lambda done: done["out"]))

    return _with(items, lambda items: F.when(F.size(items) > 0, by_parts(items)).otherwise(none))


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of one pattern, from the lengths of the matches and of the text between them."""
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )
    none = F.array().cast(SPAN)

    def step(at: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = at + piece["gap"]
        end = start + F.coalesce(piece["hit"], F.lit(0))
        return end, piece["value"] >= least, F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))

    found = _walk(pieces, 0, step, SPAN.removeprefix("array<").removesuffix(">"))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _listed(spans: Column) -> Column:
    kind = lambda rank: F.element_at(F.array(*[F.lit(k) for k in KINDS]), rank + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s["rank"]), s["start"], s["end"])), ",")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak spans with their complement in reach, per text digest.

    An interval join without pairs: positions are dealt to cells as wide as the scope.  A span lies
    in every cell it covers and asks every cell its reach covers, so that two spans in reach share a
    cell however long they are.  Semi-joins then keep a span if any partner is near.
    """
    each = parts.select("digest", F.explode("parts").alias("part")).select("digest", "part.*")
    cells = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))

    def near(asked: DataFrame, partners: DataFrame) -> DataFrame:
        p = partners.select(F.col("digest").alias("_digest"), F.col("start").alias("_start"), F.col("end").alias("_end"), cells(F.col("start"), F.col("end")).alias("_cell"))
        spread = asked.withColumn("_near", cells(F.col("start") - scope, F.col("end") + scope))
        reach = (F.col("_start") - F.col("end") <= scope) & (F.col("start") - F.col("_end") <= scope)
        met = spread.join(p, (F.col("digest") == F.col("_digest")) & (F.col("_near") == F.col("_cell")) & reach, "left_semi")
        return met.drop("_near").distinct()

    of = lambda *kinds: each.where(F.col("rank").isin(*[KINDS.index(k) for k in kinds]))
    secrets = near(of("secret"), of("access", "identifier"))
    companions = near(of("identifier", "endpoint"), secrets)
    span = F.struct("start", "rank", "end")
    return secrets.unionByName(companions).groupBy("digest").agg(F.collect_set(span).alias("linked"))


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = 200) -> DataFrame:
    """Every row of ``docs`` without its text, with the credentials found in the whole text.

    Adds ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` (strong spans as
    ``kind:start:end``, code points, end exclusive) and ``all_spans`` (array of start, rank, end;
    strong and linked weak spans in order; ``rank`` counts in ``KINDS``).  Null text counts as
    empty and gives no spans.  Equal texts get equal spans; other columns pass unchanged, but for
    those named like the added ones, which are replaced.
    """
    added = ("n_assign", "n_access", "n_hex", "base_spans", "all_spans")
    kept = [c for c in docs.columns if c != text_col and c not in added]
    text = F.coalesce(F.col(text_col), F.lit(""))
    scan = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("text"),
    ).select(
        "row", "text",
        *[_spans(F.col("text"), *rule).alias(f"s{i}") for i, rule in enumerate(STRONG)],
        *[_spans(F.col("text"), *rule).alias(f"w{i}") for i, rule in enumerate(WEAK)],
    ).select(
        "row",
        *[F.size(f"s{i}").cast("bigint").alias(f"n{i}") for i in range(len(STRONG))],
        F.array_sort(F.concat("s0", "s1", "s2")).alias("base"),
        F.when(
            (F.size("w1") > 0) & (F.size("s1") + F.size("w0") > 0), F.concat("s1", "w0", "w1", "w2"),
        ).alias("parts"),
        F.when((F.size("w1") > 0) & (F.size("s1") + F.size("w0") > 0), F.sha2("text", 256)).alias("digest"),
    )
    scan = materialise(scan, "secret-parts")
    links = _linked(scan.where("digest IS NOT NULL").dropDuplicates(["digest"]), scope)
    links = materialise(links, "linked-parts")
    met = scan.where("digest IS NOT NULL").join(links, "digest", "left")  # only texts with weak parts that may belong together
    every = F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(SPAN))))
    result = lambda rows, spans: rows.select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.col("n0").alias("n_assign"), F.col("n1").alias("n_access"), F.col("n2").alias("n_hex"),
        _listed(F.col("base")).alias("base_spans"), spans.alias("all_spans"),
    )
    return result(scan.where("digest IS NULL"), F.col("base")).unionByName(result(met, every))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return _listed(spans)


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans give one mask.

    ``spans`` are in order.  The text is first split into parts of equal length, so that each stretch
    between spans is looked up near its place.
    """
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    stretch = "struct<start:bigint,end:bigint>"

    def step(at: Column, span: Column) -> tuple[Column, Column, Column]:
        return F.greatest(at, span["end"]), span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end"))

    def between(parts: Column, start: Column, end: Column) -> Column:
        whole = lambda place: F.floor(place / PART).cast("int")
        first, last = whole(start), whole(end)
        cut = lambda i, a, b: F.substring(F.coalesce(F.get(parts, i), F.lit("")), (a + 1).cast("int"), (b - a).cast("int"))
        inner = F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        spread = F.concat(cut(first, start % PART, F.lit(PART)), inner, cut(last, F.lit(0), end % PART))
        return F.when(first == last, cut(first, start % PART, start % PART + end - start)).otherwise(spread)

    # A span of no length at the end of the text brings the last stretch.
    end = F.length(text).cast("bigint")
    stop = F.array(F.struct(end.alias("start"), F.lit(0).alias("rank"), end.alias("end")))
    kept = _walk(F.concat(spans, stop), 0, step, stretch)
    masked = _with(parts, lambda parts: F.array_join(F.transform(kept, lambda s: between(parts, s["start"], s["end"])), mask))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
