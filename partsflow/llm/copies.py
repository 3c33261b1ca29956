"""Finds, over a whole corpus, the pieces of text that occurred before.

Pieces are known by a 64-bit key and ordered by document and start.  A task
settles the repeats among its own pieces, so a piece found in very many
documents leaves each task only once; the rest is dealt out by key, packed in
arrays, and settled per bucket of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.words import mixed

PIECE = np.dtype([("key", "<u8"), ("doc", "<i8"), ("text", "<i4"), ("start", "<i4")])
LAST = (1 << 63) - 1


def with_identity(docs: DataFrame) -> DataFrame:
    """Adds what tells documents apart: ``doc``, the id (documents without one
    come last), and ``text_key``, as ids may repeat with another text."""
    return docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "text_key": F.hash("text")})


def objects(values: list) -> pd.Series:
    """A column of arrays, strings or bytes, with its type also when empty."""
    column = np.empty(len(values), object)
    for i, value in enumerate(values):
        column[i] = value
    return pd.Series(column)


def _grouped(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and place, the index of each piece's key group in that
    order, and where the piece differs in place from the group's first."""
    order = np.lexsort((pieces["start"], pieces["text"], pieces["doc"], pieces["key"]))
    ranked = pieces[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked["key"][1:] != ranked["key"][:-1]
    group = np.cumsum(first) - 1
    return order, group, ranked != ranked[np.flatnonzero(first)][group]


def later(pieces: np.ndarray) -> np.ndarray:
    """True for pieces whose key has an earlier place.  Rows for the same
    place, which repeated documents make, are not earlier than each other."""
    order, _, beyond = _grouped(pieces)
    out = np.empty(len(pieces), bool)
    out[order] = beyond
    return out


def shared(pieces: np.ndarray) -> np.ndarray:
    """True for pieces whose key has another place."""
    order, group, beyond = _grouped(pieces)
    out = np.empty(len(pieces), bool)
    out[order] = np.bincount(group, beyond)[group] > 0
    return out


def bucket_count(docs: DataFrame, text_bytes: int = 2 << 20) -> int:
    """Enough buckets that each gets the pieces of ``text_bytes`` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(total // text_bytes), 16)


def places(docs: DataFrame, pieces_of: Callable[[str | None], tuple[np.ndarray, np.ndarray]], buckets: int,
           found: Callable[[np.ndarray], np.ndarray] = later) -> DataFrame:
    """(doc, text_key, starts) for the documents that have pieces for which
    ``found`` (``later`` or ``shared``) holds in the whole corpus.
    ``pieces_of`` gives keys and ascending starts of a text."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.empty(0, PIECE)]
            for text, doc, text_key in zip(batch["text"], batch["doc"], batch["text_key"]):
                keys, starts = pieces_of(text)
                part = np.empty(len(keys), PIECE)
                part["key"], part["start"], part["doc"], part["text"] = keys, starts, doc, text_key
                own.append(part)
            pieces = np.concatenate(own)
            # What is found here needs no other task; one piece of each key tells the others.
            for settled, part in ((True, pieces[found(pieces)]), (False, pieces[~later(pieces)])):
                to = (mixed(part["doc"]) if settled else part["key"] >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(to, kind="stable")
                at, begin = np.unique(to[order], return_index=True)
                yield pd.DataFrame({"bucket": at.astype(np.int64), "settled": settled,
                                    "pieces": objects([x.tobytes() for x in np.split(part[order], begin[1:])][:len(at)])})

    def settle(bucket: pd.DataFrame) -> pd.DataFrame:
        known, rest = (np.frombuffer(b"".join(bucket["pieces"][x]), PIECE) for x in (bucket["settled"], ~bucket["settled"]))
        pieces = np.concatenate([known, rest[found(rest)]])
        pieces = pieces[np.lexsort((pieces["text"], pieces["doc"]))]
        new = np.flatnonzero((pieces["doc"][1:] != pieces["doc"][:-1]) | (pieces["text"][1:] != pieces["text"][:-1])) + 1
        heads = pieces[np.concatenate([[0], new]).astype(int)] if len(pieces) else pieces
        return pd.DataFrame({"doc": heads["doc"], "text_key": heads["text"], "starts": objects(np.split(pieces["start"], new)[:len(heads)])})

    packed = docs.select("text", "doc", "text_key").mapInPandas(pack, "bucket long, settled boolean, pieces binary")
    settled = packed.groupBy("bucket").applyInPandas(settle, "doc long, text_key int, starts array<int>")
    return settled.groupBy("doc", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
