"""Encode and decode text with a SentencePiece BPE model, in time linear in the text.

For every prefix of a word there is exactly one token that can come last.  It is found among the
tokens that end there (automaton matches): the one that stays apart from the last token of the
prefix before it when both are merged.  Storing only that token for each prefix is enough; the
ids are read off backwards.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPACE = "▁"
LETTERS = "A-Za-zÀ-ɏ"
MEMORY = 200_000
NEIGHBOURS = 1_000


class Recent(dict):
    """A bounded memory: remembers what ``encode`` returns for a key.

    When ``limit`` entries are reached they become the old half, and only those asked for again
    are taken over; the rest are forgotten with the next change.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.old = limit, {}

    def encode(self, key: str):
        raise NotImplementedError

    def __missing__(self, key: str):
        found = self.old.get(key)
        if found is None:
            found = self.encode(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = found
        return found


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge neighbours, best score first and leftmost among equals; for one or two tokens."""
    parts = list(text)
    while pairs := [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in scores]:
        i = -max(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Neighbours(dict):
    """Whether a token stays apart from the one before it when the text of both is merged.

    Knows the scores, not the coder: an automaton that led back to its owner would never be freed.
    """

    def __init__(self, token: str, scores: dict[str, float]):
        super().__init__()
        self.token, self.scores = token, scores

    def __missing__(self, before: str) -> bool:
        if len(self) >= NEIGHBOURS:
            self.clear()
        known = self[before] = merge(before + self.token, self.scores) == [before, self.token]
        return known


class PieceCoder(Recent):
    """Maps a unit of text to (ids joined by commas, number of ids, decoded text).

    A unit is a run of Latin letters or of other characters with the blanks before it, or one line break.
    No piece of the model reaches over a unit's border, so units are encoded one by one and remembered.
    """

    def __init__(self, model: bytes):
        super().__init__(MEMORY)
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.texts = {piece: str(i) for piece, i in self.ids.items()}
        scores = {self.pieces[i]: library.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(len(self.pieces)) if library.is_byte(i)}
        self.values = {i: value for value, i in self.bytes.items()}
        self.units = re.compile(f"{SPACE}*(?:[{LETTERS}]+|[^{LETTERS}{SPACE}\n]+)|{SPACE}+|\n")
        if any(self.units.fullmatch(piece) is None for piece in self.ids):
            raise ValueError("the model has pieces that reach over units")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            # Single characters are what is left where no longer piece fits; some pieces never come out of merging.
            if len(piece) > 1 and merge(piece, scores) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece), Neighbours(piece, scores)))
        self.automaton.make_automaton()

    def split(self, unit: str) -> list[str]:
        """Tokens of one unit; characters that no piece has are tokens of their own."""
        last, found = list(unit), -1  # the token that ends each prefix
        for end, (piece, size, apart) in self.automaton.iter(unit):
            if end != found and (end < size or apart[last[end - size]]):
                last[end], found = piece, end
        tokens, at = [], len(unit) - 1
        while at >= 0:
            token = last[at]
            tokens.append(token)
            at -= len(token)
        tokens.reverse()
        return tokens

    def encode(self, unit: str) -> tuple[str, int, str]:
        tokens = self.split(unit)
        try:
            return ",".join([self.texts[token] for token in tokens]), len(tokens), unit.replace(SPACE, " ")
        except KeyError:
            ids: list[int] = []
            for token in tokens:
                ids += [self.ids[token]] if token in self.ids else [self.bytes[b] for b in token.encode()]
            return ",".join(map(str, ids)), len(ids), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Text of ids, blanks restored; the blank that encoding puts before a text is still there."""
        out, raw = [], bytearray()
        for i in [*ids, -1]:
            if i in self.values:
                raw.append(self.values[i])
                continue
            if raw:
                out.append(raw.decode(errors="replace"))
                raw.clear()
            if i >= 0:
                out.append(self.pieces[i])
        return "".join(out).replace(SPACE, " ")

    def code(self, text: str | None) -> tuple[str, int, str]:
        """Ids of the whole text as a list in text form, their number, and the text decoded again."""
        if not text:
            return "", 0, ""
        found = [self[unit] for unit in self.units.findall(SPACE + text.replace(" ", SPACE))]
        ids, counts, texts = zip(*found, strict=True)
        return ",".join(ids), sum(counts), "".join(texts)[1:]


def code_texts(docs: DataFrame, text_col: str = "text", model_file: str | None = None, full: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Keeps the other columns and adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (digests of the ids joined by commas and of the decoded text), with ``full`` also ``ids`` and
    ``decoded`` themselves.  Null text counts as empty.  Columns named like these are replaced.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    added += [StructField("ids", StringType()), StructField("decoded", StringType())] * full
    names = [f.name for f in added]
    kept = [f for f in docs.schema if f.name not in (text_col, *names)]
    source = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).alias("text"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model.value)
        gc.disable()  # the coder remembers many tuples but makes no cycles; looking for them takes a fifth of the time
        try:
            for whole in batches:
                for batch in (whole.slice(at, 500) for at in range(0, whole.num_rows, 500)):
                    rows = []
                    for text in batch.column(batch.num_columns - 1):
                        ids, n, decoded = coder.code(text.as_py())
                        rows.append((n, sha(ids), sha(decoded), *([ids, decoded] if full else [])))
                    columns = [pa.array(c, pa.string() if k else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))]
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*[f.name for f in kept], *names])
        finally:
            gc.enable()

    out = source.mapInArrow(run, StructType([*kept, *added]))
    return out.withColumn("ids", F.split("ids", ",").cast("array<int>")) if full else out
