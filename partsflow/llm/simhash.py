"""Near duplicates by SimHash, found with vantage-point trees.

A tree over a bounded sample of fingerprints splits the space by Hamming
distance to vantage points.  Every fingerprint has one home leaf; it also
visits each leaf across a split near which it lies, as only there can it have
a neighbour (triangle inequality).  So each close pair meets in a home leaf
of one of the two, and leaves are searched apart.

In 64 dimensions nearly all distances are alike and such bounds prune little.
So there is a tree for each quarter of the bits: of two fingerprints at up to
four bits, a quarter is equal, or else each quarter differs in one bit.  Three
trees then need no visits at all and one needs those at distance one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.components import connected
from partsflow.llm.words import mixed, utf8
from partsflow.session import stored

_LOWER = bytes(range(256)).lower()
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over the word shingles, repeats included; bit i is set
    if it is in over half of the shingles' XXH64 hashes.  No words: zero."""
    words = utf8(text).translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, 42)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:len(words) - shingle] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[i:j], 42) for i, j in zip(starts, ends[shingle - 1:].tolist())]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    value = 0
    for k in range(8):
        votes = np.bincount(octets[:, k], minlength=256) @ _BITS
        value |= int(((2 * votes > len(hashes)) << np.arange(8)).sum()) << 8 * k
    return value


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its text's fingerprint, as a signed long."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(x, shingle) for x in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    rows = docs.select("doc_id", "text")
    return rows.mapInPandas(mark, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def segments(radius: int, count: int) -> list[tuple[int, int]]:
    """(bit mask, radius) of each part of the 64 bits.

    Radii plus one add up to ``radius`` plus one, so two fingerprints that
    exceed the radius of every part differ in more than ``radius`` bits.
    """
    count = min(count, radius + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [((1 << b) - (1 << a), (radius + 1 + i) // count - 1) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


class VantageTree:
    """Splits fingerprints by their distance, in the masked bits, to vantage
    points.  Node i has children 2i+1 (within the bound) and 2i+2 (beyond)."""

    def __init__(self, sample: np.ndarray, depth: int, mask: int, radius: int):
        self.depth, self.mask, self.radius = depth, np.uint64(mask), radius
        self.points = np.zeros(2 ** depth - 1, np.uint64)
        self.bounds = np.zeros(2 ** depth - 1, np.int64)
        parts = {0: sample}
        for node in range(2 ** depth - 1):
            here = parts.pop(node)
            near = np.ones(len(here), bool)
            if len(here):
                self.points[node] = here[0]
                away = self._distance(here, self.points[node])
                self.bounds[node] = min(int(np.median(away)), max(int(away.max()) - 1, 0))
                near = away <= self.bounds[node]
            parts[2 * node + 1], parts[2 * node + 2] = here[near], here[~near]

    def _distance(self, marks: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count((marks ^ points) & self.mask).astype(np.int64)

    def leaves(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, home): every row once with its home leaf, and as a
        visitor with other leaves where a fingerprint within the radius may be
        at home."""
        row, node, home = np.arange(len(marks)), np.zeros(len(marks), np.int64), np.ones(len(marks), bool)
        for _ in range(self.depth):
            away = self._distance(marks[row], self.points[node]) - self.bounds[node]
            inward = (away > 0) & (away <= self.radius)
            # Of two homes that a split parts, the outer one visits the inner one; visitors look on both sides.
            outward = ~home & (away <= 0) & (away > -self.radius)
            node = np.concatenate([2 * node + 1 + (away > 0), 2 * node[inward] + 1, 2 * node[outward] + 2])
            row = np.concatenate([row, row[inward], row[outward]])
            home = np.concatenate([home, np.zeros(len(row) - len(home), bool)])
        return row, node - (2 ** self.depth - 1), home


def close_pairs(homes: np.ndarray, others: np.ndarray, radius: int, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs within ``radius`` of a
    home and any other.  Blocks bound the memory; of a dense block's pairs
    only those that join groups not yet joined are kept."""
    left, right = [], []
    every = np.concatenate([homes, others])
    group = np.arange(len(every))
    for at in range(0, len(homes), block):
        i, j = np.nonzero(np.bitwise_count(homes[at:at + block, None] ^ every[None, at:]) <= radius)
        i, j = i + at, j + at
        while True:
            new = group[i] != group[j]
            i, j = i[new], j[new]
            if not len(i):
                break
            # Each group that has a smaller neighbour is joined to one of them.
            low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
            high, first = np.unique(high, return_index=True)
            left.append(every[i[first]])
            right.append(every[j[first]])
            to = np.arange(len(every))
            to[high] = low[first]
            while (to[to] != to).any():
                to = to[to]
            group = to[group]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def close_links(marks: DataFrame, radius: int = 4, parts: int = 4, leaf_rows: int = 1000, sample_rows: int = 65536) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within
    ``radius`` bits, directly or through others.

    ``parts`` is the number of bit segments, each with a tree; fewer and wider
    ones suit far more than 10^9 fingerprints.  ``leaf_rows`` is the wanted
    number of homes in a leaf.  The sample only places vantage points and
    sizes leaves; every fingerprint is searched.
    """
    n = marks.count()
    rate = int(min(1.0, sample_rows / max(n, 1)) * (1 << 20))
    sample = marks.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < rate).select("fingerprint").limit(2 * sample_rows).toPandas()
    sample = sample["fingerprint"].to_numpy(np.int64).view(np.uint64)
    sample = sample[np.argsort(mixed(sample))]
    depth = max(0, min(int(np.ceil(np.log2(max(n, 1) / leaf_rows))), int(np.log2(max(len(sample), 8) / 8))))
    trees = [VantageTree(sample, depth, mask, within) for mask, within in segments(radius, parts)]
    shares = []  # a crowded leaf is searched by several tasks, each with a share of the homes
    for tree in trees:
        row, leaf, home = tree.leaves(sample)
        size = np.bincount(leaf[home], minlength=2 ** depth) / max(len(sample), 1) * n
        shares.append(np.maximum(np.ceil(size / (4 * leaf_rows)), 1).astype(np.int64))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = batch["fingerprint"].to_numpy(np.int64)
            for at in range(0, len(whole), 2048):
                own = whole[at:at + 2048]
                for k, (tree, share) in enumerate(zip(trees, shares)):
                    row, leaf, home = tree.leaves(own.view(np.uint64))
                    times = share[leaf]
                    to = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    row, leaf, home = (np.repeat(x, times) for x in (row, leaf, home))
                    home &= to == own[row] % share[leaf]
                    yield pd.DataFrame({"leaf": (k << depth) + leaf, "share": to, "fingerprint": own[row], "home": home})

    def search(leaf: pd.DataFrame) -> pd.DataFrame:
        own = leaf["fingerprint"].to_numpy(np.int64).view(np.uint64)
        home = leaf["home"].to_numpy(bool)
        a, b = close_pairs(own[home], own[~home], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = marks.select("fingerprint").mapInPandas(route, "leaf long, share long, fingerprint long, home boolean")
    return routed.groupBy("leaf", "share").applyInPandas(search, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id among the documents linked with it directly or through others.

    Equal fingerprints are always linked.  A null text is an empty one; an id
    that repeats is one document with several rows; a null id never names a
    component while another id is there; an empty table gives no rows.
    """
    marks = stored(with_fingerprints(docs, shingle), "fingerprints")
    lowest = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    groups = connected(close_links(lowest, radius)).withColumnRenamed("node", "fingerprint")
    linked = groups.join(lowest, "fingerprint")
    named = stored(linked.join(linked.groupBy("component").agg(F.min("lowest").alias("component_id")), "component")
                   .select("fingerprint", "component_id"), "linked-fingerprints")
    names = lowest.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "lowest").alias("component_id"))
    return marks.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
