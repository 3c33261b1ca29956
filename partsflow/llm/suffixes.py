"""Removes byte strings of a given length that also start earlier.

Equal strings have the same anchor (of the hashes of their short substrings,
the least), so a text is cut into pieces whose strings share an anchor, and
only pieces whose anchor stands elsewhere too are looked at, together with the
others of that anchor.  Over those pieces a run-compressed Burrows-Wheeler
transform is built.  Inside a run, a match goes on from each position to the one
before it, so strings are compared at run ends and matches streamed from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.copies import PIECE, bucket_count, later, objects, places, shared, with_identity
from partsflow.llm.words import mixed, span_hashes, utf8
from partsflow.session import stored

GRAM = 24
_PLACE = np.uint64((1 << 28) - 1)


def anchored_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts the starts of all ``length``-byte strings into stretches with one
    anchor: its hash, the stretch's first start, and the end of the last."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    least = grams & ~_PLACE | at.astype(np.uint64)  # the leftmost of equal ones
    width, window = 1, length - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    return grams[anchor[starts]], starts, np.append(starts[1:], n) + length - 1


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For ascending ``starts``: whether the same ``length`` bytes also start
    at an earlier one of them."""
    n = len(starts)
    if n < 2:
        return np.zeros(n, bool)
    rows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[starts])
    order = np.argsort(rows.view(f"S{length}").ravel(), kind="stable")
    above = np.full(n, -1)
    above[order[1:]] = order[:-1]
    # The transform is the byte before each start in this order; a run goes on where it stays the same.
    follows = np.append(False, np.diff(starts) == 1)
    before = np.where(follows, data[starts - 1].astype(np.int64), -1 - np.arange(n))
    in_run = np.zeros(n, bool)
    in_run[order[1:]] = before[order[1:]] == before[order[:-1]]
    streamed = np.append(in_run[1:] & follows[1:], False)

    found = np.zeros(n, bool)

    def compare(at: np.ndarray) -> None:
        for some in np.array_split(at, len(at) // 50_000 + 1):
            found[some] = (above[some] >= 0) & (rows[some] == rows[above[some]]).all(1)

    ends = np.flatnonzero(~streamed)
    compare(ends)
    # Equal strings are sorted by place.  So where a run's end equals the string above it, that one is earlier,
    # and the strings one byte before them, two bytes before and so on, to the run's other end, are equal too.
    carried = streamed & found[ends[np.searchsorted(ends, np.arange(n))]]
    compare(np.flatnonzero(streamed & ~carried))
    return found | carried


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(doc, text_key, spans): byte ranges of ``docs`` (with identities) whose
    every byte is in a string that also starts earlier.  Ranges may touch."""
    buckets = bucket_count(docs)

    def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return anchored_pieces(np.frombuffer(utf8(text), np.uint8), length)[:2]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads, contents, anchor_of = [np.empty(0, PIECE)], [], [np.zeros(0, np.uint64)]
            for text, doc, text_key, wanted in zip(batch["text"], batch["doc"], batch["text_key"], batch["starts"]):
                raw = utf8(text)
                data = np.frombuffer(raw, np.uint8)
                keys, starts, ends = anchored_pieces(data, length)
                here = np.isin(starts, wanted)
                keys, starts, ends = keys[here], starts[here], ends[here]
                own = np.empty(len(keys), PIECE)
                own["key"], own["doc"], own["text"], own["start"] = span_hashes(data, starts, ends), doc, text_key, starts
                heads.append(own)
                anchor_of.append(keys)
                contents += [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            pieces, keys = np.concatenate(heads), np.concatenate(anchor_of)
            again = later(pieces)  # equal pieces of this task: all but the first are repeated throughout
            to = np.where(again, mixed(pieces["doc"]), mixed(keys)) % np.uint64(buckets)
            order = np.argsort(to, kind="stable")
            at, begin = np.unique(to[order], return_index=True)
            groups = np.split(order, begin[1:])[:len(at)]
            yield pd.DataFrame({
                "bucket": at.astype(np.int64), "pieces": objects([pieces[g].tobytes() for g in groups]),
                "sizes": objects([np.array([-len(contents[i]) if again[i] else len(contents[i]) for i in g], np.int32).tobytes() for g in groups]),
                "content": objects([b"".join([contents[i] for i in g if not again[i]]) for g in groups])})

    def mark(bucket: pd.DataFrame) -> pd.DataFrame:
        pieces = np.frombuffer(b"".join(bucket["pieces"]), PIECE)
        sizes = np.frombuffer(b"".join(bucket["sizes"]), np.int32).astype(np.int64)
        data = np.frombuffer(b"".join(bucket["content"]), np.uint8)
        settled = pieces[sizes < 0]
        found = [pd.DataFrame({"doc": settled["doc"], "text_key": settled["text"], "start": settled["start"], "end": settled["start"] - sizes[sizes < 0]})]
        held, size = pieces[sizes > 0], sizes[sizes > 0]
        if len(held):
            begin = np.cumsum(size) - size
            order = np.lexsort((held["start"], held["text"], held["doc"]))
            same = np.append(False, (held[order[1:]] == held[order[:-1]]))  # rows of a repeated document
            twin = order[same]
            order = order[~same]
            held, begin, size = held[order], begin[order], size[order]
            text = np.concatenate([data[a:a + n] for a, n in zip(begin.tolist(), size.tolist())])
            begin, own = np.cumsum(size) - size, size - length + 1
            piece = np.repeat(np.arange(len(held)), own)
            inside = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            repeated = repeated_starts(text, begin[piece] + inside, length)
            # A false entry between pieces keeps their runs apart.
            apart = np.zeros(len(repeated) + len(held), bool)
            apart[np.arange(len(repeated)) + piece] = repeated
            a, b = _runs(apart)
            who = piece[a - np.searchsorted(np.cumsum(own + 1), a, "right")]
            place = a - (np.cumsum(own + 1) - own - 1)[who]
            start = held["start"][who] + place
            found.append(pd.DataFrame({"doc": held["doc"][who], "text_key": held["text"][who], "start": start, "end": start + (b - a) + length - 1}))
        return pd.concat(found, ignore_index=True)

    anchored = stored(places(docs, anchors, buckets, shared), "shared-anchors")
    texts = docs.select("text", "doc", "text_key").join(anchored, ["doc", "text_key"])
    marked = texts.mapInPandas(cut, "bucket long, pieces binary, sizes binary, content binary").groupBy("bucket").applyInPandas(
        mark, "doc long, text_key int, start int, end int")
    return marked.groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (maximal ranges of bytes) and ``kept`` (the
    other bytes) of each document's UTF-8 text.

    A byte goes if it is in a ``length``-byte string that also starts earlier:
    in a document with a smaller id, or before in the same one.  Documents
    without an id come last; equal rows for one id are one document; texts
    shorter than ``length``, empty or null ones lose nothing.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    named = with_identity(docs.select("doc_id", "text"))
    joined = named.join(repeated_stretches(named, length), ["doc", "text_key"], "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                raw = utf8(text)
                spans = []
                if starts is not None:
                    edges = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, ends, -1)
                    spans = list(zip(*(x.tolist() for x in _runs(np.cumsum(edges)[:-1] > 0))))
                keep = [0, *(x for span in spans for x in span), len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join([raw[a:b] for a, b in zip(keep[::2], keep[1::2])]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "removed": removed, "kept": kept})

    kind = named.schema["doc_id"].dataType.simpleString()
    return joined.mapInPandas(remove, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def deduplicated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the whole ``documents`` table without 100-byte strings
    that came before, as counts and a digest."""
    found = without_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, x) -> n + x.end - x.start)").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
