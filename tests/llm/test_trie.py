"""The trie of shared beginnings against one built from whole rebuilt texts.  All turns are made up."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from partsflow.llm import trie

TURNS = "conv_id long, turn int, role string, text string, depth int, place string"


def plain(rows, base_of, head_of):
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(own)] for conv, own in said.items()}
    rebuilt = {c: tuple(turns.get(base_of(c), [])[:head_of(c)] + own[head_of(c):]) for c, own in turns.items()}
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    digest = lambda node, own: hashlib.sha256(",".join(str(c) for c in own if len(rebuilt[c]) == len(node)).encode()).hexdigest()
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), children[node], leaves[node], saved[node], digest(node, own))
                  for node, own in members.items())


def made_up():
    rows = [(c, t, "user" if t % 2 else "bot", f"Turn {t} of\tthe {c % 3 if t < 4 else c} talk", 1, "x") for c in range(45) for t in range(c % 7)]
    rows += [(50, None, None, None, 1, "x"), (50, 3, None, None, 1, "x"), (50, 3, "a", "b", 1, "x"), (50, 3, "a", "b", 1, "x"), (None, 1, "user", "lost", 1, "x")]
    return rows + [(60, t, "user", "again", 1, "x") for t in range(300)] + [(61, t, "user", "again", 1, "x") for t in range(299)] + [(62, 0, "user", "word " * 50_000, 1, "x")]


@pytest.mark.parametrize("kind", ["made up", "real", "odd", "none"])
@pytest.mark.parametrize("shared", [True, False])
def test_trie(spark, root_small, root_odd, kind, shared):
    turns = {"made up": lambda: spark.createDataFrame(made_up(), TURNS), "none": lambda: spark.createDataFrame([], TURNS),
             "real": lambda: spark.read.parquet(f"{root_small}/conversations.parquet"), "odd": lambda: spark.read.parquet(f"{root_odd}/conversations.parquet")}[kind]()
    conv = F.col("conv_id")
    plan = (conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4) if shared else ()
    got = [tuple(-1 if x is None else x for x in r) for r in trie.prefix_trie(turns, *plan).collect()]
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert sorted(got) == plain(rows, *((lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4) if shared else (lambda c: c, lambda c: 0)))


def test_equal_fingerprints_of_different_turns_are_noticed(spark):
    """With a tiny prime many beginnings share fingerprints, so the next prime is taken."""
    turns = spark.createDataFrame(made_up(), TURNS)
    assert sorted(trie.prefix_trie(turns, primes=(5, trie.PRIME)).collect()) == sorted(trie.prefix_trie(turns).collect())
    with pytest.raises(RuntimeError):
        trie.prefix_trie(turns, primes=(5,))
