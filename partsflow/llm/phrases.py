"""Mines collocations: phrases whose words stand together far more often than
the words on their own suggest.

Texts are parsed prefix-free.  A chunk begins wherever the hash of two
neighbouring words says so and reaches over the two words that begin the next
one, so equal passages fall into equal chunks wherever they stand.  The distinct
chunks with their frequencies are the dictionary; phrases are counted inside it,
weighted, and belong to the chunk in which they begin before the shared words.
Most phrases are rare.  So hashes are counted first, and only phrases that may be
frequent are then counted by their words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partsflow.llm.copies import objects
from partsflow.llm.words import mixed, span_hashes, utf8, word_bounds
from partsflow.session import stored

OVERLAP = 2
# Capitals A to Z become small, tabs blanks, and all marks that end a piece line breaks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_BLANKS = re.compile(b" +")
_CELL_BITS = 27
_HELD = 4_000_000  # hashes that a task gathers before it hands them on


def chunks_of(text: str | None, every: int = 24) -> list[tuple[bytes, bool]]:
    """The chunks of a text, about ``every`` words long, and whether each is
    the last one, which shares no words with a next one."""
    raw = _BLANKS.sub(b" ", utf8(text).translate(_PLAIN))
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return []
    cuts = np.flatnonzero(span_hashes(data, starts[1:-1], ends[2:]) % np.uint64(every) == 0) + 1 if len(starts) > OVERLAP else np.zeros(0, int)
    begin = [int(starts[0]), *starts[cuts].tolist()]
    end = [*ends[cuts + OVERLAP - 1].tolist(), int(ends[-1])]
    return [(raw[a:b], i == len(cuts)) for i, (a, b) in enumerate(zip(begin, end))]


def dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, last, n): how often each distinct chunk occurs."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = Counter((lang, *chunk) for lang, text in zip(batch["lang"], batch["text"]) for chunk in chunks_of(text))
            yield pd.DataFrame({"lang": objects([k[0] for k in held]), "chunk": objects([k[1] for k in held]),
                                "last": np.array([k[2] for k in held], bool), "n": np.array(list(held.values()), np.int64)})

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = rows.mapInPandas(parse, "lang string, chunk binary, last boolean, n long")
    return parsed.groupBy("lang", "chunk", "last").agg(F.sum("n").alias("n"))


class Phrases:
    """All phrases of one to three words that the chunks of a batch own:
    ``start`` and ``end`` in ``raw``, the ``chunk`` they are from and a hash of
    language and words."""

    def __init__(self, batch: pd.DataFrame):
        self.raw = b"\n".join(batch["chunk"])
        data = np.frombuffer(self.raw, np.uint8)
        size = batch["chunk"].str.len().to_numpy(np.int64)
        starts, ends = word_bounds(data)
        chunk = np.searchsorted(np.cumsum(size + 1), starts, "right")
        left = np.cumsum(np.bincount(chunk, minlength=len(batch)))[chunk] - np.arange(len(starts))  # words to the chunk's end
        own = batch["last"].to_numpy(bool)[chunk] | (left > OVERLAP)
        piece = np.cumsum(data == 10)[starts]
        spans = []
        for words in (1, 2, 3):
            first = np.flatnonzero(own[:len(own) - words + 1] & (piece[:len(piece) - words + 1] == piece[words - 1:]))
            spans.append((starts[first], ends[first + words - 1], chunk[first]))
        self.words = np.bincount(spans[0][2], minlength=len(batch))
        self.start, self.end, self.chunk = map(np.concatenate, zip(*spans))
        lang = np.array([zlib.crc32(utf8(x)) for x in batch["lang"]], np.uint64)
        self.hash = mixed(span_hashes(data, self.start, self.end) ^ lang[self.chunk])


def may_be_frequent(chunks: DataFrame, min_count: int) -> np.ndarray:
    """For each cell of hashes, by their first bits, whether a phrase in it may
    occur ``min_count`` times.

    Tasks count by hash, eight bytes a phrase, and hand on counts up to 255 in a
    hash's last byte.  The answer has a fixed size, so every task can hold it;
    where it says yes too often, that costs time but changes no result.
    """
    total = chunks.agg(F.sum(F.length("chunk"))).first()[0] or 0
    bits = min(max(int(total >> 20).bit_length(), 4), _CELL_BITS - 3)
    low = np.uint64(255)

    def summed(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = np.sort(entries)
        first = np.flatnonzero(np.append(True, (entries[1:] | low) != (entries[:-1] | low))[:len(entries)])
        return entries[first] & ~low, np.add.reduceat((entries & low).astype(np.int64), first) if len(first) else np.zeros(0, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def handed_on() -> pd.DataFrame:
            keys, n = summed(np.concatenate([np.zeros(0, np.uint64), *held]))
            held.clear()
            at, begin = np.unique(keys >> np.uint64(64 - bits), return_index=True)
            packed = keys | np.minimum(n, 255).astype(np.uint64)
            return pd.DataFrame({"bucket": at.astype(np.int64), "entries": objects([x.tobytes() for x in np.split(packed, begin[1:])][:len(at)])})

        for batch in batches:
            found = Phrases(batch)
            held.append(found.hash & ~low | np.minimum(batch["n"].to_numpy(np.int64), 255).astype(np.uint64)[found.chunk])
            if sum(map(len, held)) > _HELD:
                yield handed_on()
        yield handed_on()

    def settle(bucket: pd.DataFrame) -> pd.DataFrame:
        keys, n = summed(np.frombuffer(b"".join(bucket["entries"]), np.uint64))
        cells = np.zeros(1 << _CELL_BITS - bits, bool)
        cells[(keys[n >= min(min_count, 255)] << np.uint64(bits) >> np.uint64(64 - _CELL_BITS + bits)).astype(np.int64)] = True
        return pd.DataFrame({"bucket": bucket["bucket"][:1], "cells": [np.packbits(cells).tobytes()]})

    parts = chunks.mapInPandas(count, "bucket long, entries binary").groupBy("bucket").applyInPandas(settle, "bucket long, cells binary")
    out = np.zeros((1 << bits, 1 << _CELL_BITS - bits - 3), np.uint8)
    for bucket, cells in parts.collect():  # 16 MB in all
        out[bucket] = np.frombuffer(cells, np.uint8)
    return out.ravel()


def frequent_phrases(chunks: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, a): all phrases of one to three words that occur
    ``min_count`` times, and the empty phrase with the number of all words."""
    cells = may_be_frequent(chunks, min_count)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Phrases(batch)
            cell = (found.hash >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
            kept = np.flatnonzero(cells[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
            lang, times = batch["lang"].tolist(), batch["n"].tolist()
            held: Counter = Counter()
            for start, end, chunk in zip(found.start[kept].tolist(), found.end[kept].tolist(), found.chunk[kept].tolist()):
                held[lang[chunk], found.raw[start:end]] += times[chunk]
            for chunk, words in enumerate(found.words.tolist()):
                held[lang[chunk], b""] += times[chunk] * words
            yield pd.DataFrame({"lang": objects([k[0] for k in held]), "phrase": objects([k[1] for k in held]), "n": np.array(list(held.values()), np.int64)})

    counted = chunks.mapInPandas(count, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return counted.select("lang", F.col("phrase").cast("string").alias("phrase"), "a").where((F.col("a") >= min_count) | (F.col("phrase") == ""))


# Exact up to 10**15 occurrences: the products stay within 38 digits.
_SCORE = """1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))
            div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"""


def collocations(docs: DataFrame, min_count: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language.

    A phrase's score is a million times its squared count ``a`` over the product
    of its parts' counts ``l`` and ``r``, at the cut with the lowest score.  One
    that stands in a longer phrase in ``inside`` percent of its places or more is
    left out.  Phrases don't cross punctuation or line ends.

    A null language is ``und``, a null text is empty, repeated rows count each
    time, other columns are ignored and an empty table gives no rows.  Equal
    scores go by count, then by the phrase's bytes.
    """
    found = stored(frequent_phrases(stored(dictionary(docs), "phrase-chunks"), min_count), "frequent-phrases")
    words = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    longer = found.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1")
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr(_SCORE))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = longer.where("size = 3").select("lang", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    own = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2000 collocations of each language in the ``documents`` table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
