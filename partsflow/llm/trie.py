"""The trie of all beginnings that conversations share.

Each conversation is rebuilt: it takes its first turns from another one, its
base, and goes on with turns of its own.  No rebuilt text is ever put together.
A sequence of turns has a fingerprint, the sum of turn hash times base**place
modulo a prime, and fingerprints compose: that of a rebuilt beginning is the base
head's plus the own suffix's, moved to its place.  Both come from running sums
over the stored turns.  Rebuilt turns stay references to stored ones, and where
different stored turns meet under one fingerprint, their texts are compared.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.copies import objects
from partsflow.operators.ordered import in_slices, sums_over_slices, with_running_sums
from partsflow.session import stored

PRIME = (1 << 61) - 1
LANES = (0, 1)  # two fingerprints, taken together
NODE = ["depth", "f0", "f1"]
_WORD = r"[^\x20\x09-\x0D]+"


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], spread: list[str], parts: int = 64) -> DataFrame:
    """``rows`` with the columns of ``table`` (one row a key, null if it has
    none).  Rows of one key go to up to ``parts`` tasks, by their ``spread``."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(parts)))
    found = salted.select(*keys, "_salt").distinct().join(table, keys)
    return salted.join(found, [*keys, "_salt"], "left").drop("_salt")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, ``place`` (from 1), role, text and ``_part`` (a slice of one or
    more conversations) of every turn, in the order of turn, role and text."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    placed = sums_over_slices(in_slices(rows, ["conv_id"], ["turn"]), ["turn", "role", "text"], [(["conv_id"], "one", "place")])
    return stored(placed.select("_part", "conv_id", "place", "role", "text"), "numbered-turns")


def _with_fingerprints(turns: DataFrame, prime: int, bases: list[int]) -> DataFrame:
    """(conv_id, place, words) with the fingerprints up to each turn, ``p0`` and
    ``p1``, and before it, ``b0`` and ``b1``."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lane in LANES:
                batch[f"t{lane}"] = [h % prime * pow(bases[lane], i, prime) % prime for h, i in zip(batch[f"t{lane}"].tolist(), batch["place"].tolist())]
            yield batch

    hashed = turns.select("_part", "conv_id", "place", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"),
                          F.xxhash64("role", "text").alias("t0"), F.xxhash64("text", "role").alias("t1"))
    weighed = stored(hashed.mapInPandas(weigh, hashed.schema), "weighed-turns")
    wide = weighed.withColumns({f"t{lane}": F.col(f"t{lane}").cast("decimal(20,0)") for lane in LANES})
    summed = sums_over_slices(wide, ["place"], [(["conv_id"], f"t{lane}", f"s{lane}") for lane in LANES])
    rest = lambda value: F.pmod(value, F.lit(prime).cast("decimal(20,0)")).cast("long")
    return stored(summed.select("conv_id", "place", "words", *[rest(F.col(f"s{lane}")).alias(f"p{lane}") for lane in LANES],
                                *[rest(F.col(f"s{lane}") - F.col(f"t{lane}")).alias(f"b{lane}") for lane in LANES]), "turn-fingerprints")


def _rebuilt(prefixes: DataFrame, base: Column, head: Column, prime: int, bases: list[int]) -> DataFrame:
    """One row per conversation and depth of its rebuilt form, from 0: the
    node's and its parent's (``u0``, ``u1``) fingerprints, the stored turn that
    stands there (``of``, ``place``), its words, and the rebuilt ``length``."""
    sizes = prefixes.groupBy("conv_id").agg(F.max("place").alias("size"))
    plan = sizes.select("conv_id", "size", base.cast("long").alias("base"), head.cast("long").alias("head")).join(
        sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size")), "base", "left").withColumn(
        "taken", F.least("head", F.coalesce("base_size", F.lit(0))))
    at = lambda conv, place, name: prefixes.select(F.col("conv_id").alias(conv), F.col("place").alias(place), *[F.col(f"p{lane}").alias(f"{name}{lane}") for lane in LANES])
    back = F.array(*[F.array(*[F.lit(pow(bases[lane], -k, prime)) for k in range(64)]) for lane in LANES])
    plan = stored(plan.join(at("base", "taken", "h"), ["base", "taken"], "left").join(at("conv_id", "head", "o"), ["conv_id", "head"], "left").select(
        "conv_id", "base", "head", "taken", (F.col("taken") + F.greatest(F.col("size") - F.col("head"), F.lit(0))).alias("length"),
        *[F.coalesce(f"{x}{lane}", F.lit(0)).alias(f"{x}{lane}") for x in "ho" for lane in LANES]), "rebuilding-plan")

    wide = lambda value: value.cast("decimal(19,0)")
    modulus = F.lit(prime).cast("decimal(19,0)")

    def moved(lane: int, upto: str) -> Column:
        """Base head plus own suffix; a base that is too short moves the suffix down."""
        suffix = wide(F.pmod(F.col(f"{upto}{lane}") - F.col(f"o{lane}"), F.lit(prime)))
        return F.pmod(suffix * wide(back[lane][(F.col("head") - F.col("taken")).cast("int")]) + F.col(f"h{lane}"), modulus).cast("long")

    own = looked_up(prefixes, plan, ["conv_id"], ["place"]).where("place > head").select(
        "conv_id", (F.col("taken") + F.col("place") - F.col("head")).alias("depth"), *[moved(lane, "p").alias(f"f{lane}") for lane in LANES],
        *[moved(lane, "b").alias(f"u{lane}") for lane in LANES], F.col("conv_id").alias("of"), "place", "words", "length")
    heads = plan.where("taken > 0").select("conv_id", "length", F.col("base").alias("of"), F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("place")).join(
        prefixes.withColumnRenamed("conv_id", "of"), ["of", "place"]).select(
        "conv_id", F.col("place").alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1"), F.col("b0").alias("u0"), F.col("b1").alias("u1"), "of", "place", "words", "length")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = plan.select("conv_id", zero.alias("depth"), zero.alias("f0"), zero.alias("f1"), none.alias("u0"), none.alias("u1"), none.alias("of"), none.alias("place"),
                        zero.alias("words"), "length")
    return stored(own.unionByName(heads).unionByName(roots), "rebuilt-turns")


def _collides(rebuilt: DataFrame, turns: DataFrame) -> bool:
    """Whether a fingerprint stands for different beginnings.  If at every
    depth all that share one have one parent and equal last turns, none does."""
    refs = rebuilt.where("depth > 0").groupBy(*NODE, "of", "place").agg(F.min(F.struct("u0", "u1")).alias("low"), F.max(F.struct("u0", "u1")).alias("high"))
    refs = stored(refs, "turn-references")
    nodes = refs.groupBy(*NODE).agg(F.count("*").alias("n"), (F.min("low") != F.max("high")).alias("parted"))
    if nodes.where("parted").limit(1).count():
        return True
    several = looked_up(refs, nodes.where("n > 1").select(*NODE, "n"), NODE, ["of", "place"]).where("n is not null")
    said = several.join(turns.select(F.col("conv_id").alias("of"), "place", "role", "text"), ["of", "place"])
    return bool(said.groupBy(*NODE).agg((F.min("role") != F.max("role")) | (F.min("text") != F.max("text"))).toDF(*NODE, "differ").where("differ").limit(1).count())


def _digests_of_ends(rebuilt: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of conversations that end there.  The
    sorted ids are streamed through the hash, never held together."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, f0, f1, conv in zip(*(batch[c].tolist() for c in (*NODE, "conv_id"))):
                if (depth, f0, f1) == node:
                    state.update(b",%d" % conv)
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (depth, f0, f1), hashlib.sha256(b"%d" % conv)
            yield frame(done)
        yield frame([(*node, state.hexdigest())] if node else [])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({name: objects([r[i] for r in rows]) for i, name in enumerate((*NODE, "ends_sha256"))})

    ends = rebuilt.where("depth = length").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInPandas(digest, "depth long, f0 long, f1 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, primes: tuple[int, ...] = (PRIME,) * 3) -> DataFrame:
    """One row per distinct beginning (node) of the rebuilt conversations.

    ``base`` and ``head``, made of conv_id, say from which conversation one takes
    its first turns and how many, up to 63; by default none.  If the base has
    fewer, all are taken, and the own turns follow.

    A node has the smallest ``conv_id`` of those that begin with it, its
    ``depth`` in turns, its parent's conv_id, the numbers of conversations,
    children and childless nodes under it, the words that storing every shared
    turn once saves in its subtree, and a digest of the ids that end there.

    Turns go by turn (null first), role and text.  Null roles and texts are
    empty; repeated turns count each time; turns without a conv_id belong to no
    conversation; other columns are ignored; an empty table gives no rows.
    """
    numbered = numbered_turns(turns)
    base, head = F.col("conv_id") if base is None else base, F.lit(0) if head is None else head
    for attempt, prime in enumerate(primes):
        draw = random.Random(attempt)
        bases = [draw.randrange(2, prime) for _ in LANES]
        rebuilt = _rebuilt(_with_fingerprints(numbered, prime, bases), base, head, prime, bases)
        if not _collides(rebuilt, numbered):
            break
    else:
        raise RuntimeError("different beginnings kept sharing fingerprints")

    nodes = stored(rebuilt.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.max("length") == F.col("depth")).alias("leaf"),
        F.max("words").alias("words"), F.max("u0").alias("u0"), F.max("u1").alias("u1")), "trie-nodes")
    # A node's smallest conversation passes all nodes above it.  So it carries the node's figures, summed from its end upwards,
    # and a subtree's figures are the sum over the conversations that pass its top.
    figures = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.col("leaf").cast("long").alias("leaf"))
    carried = rebuilt.select("conv_id", *NODE).join(figures, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, (-F.col("depth")).alias("up"), F.coalesce("saved", F.lit(0)).alias("saved"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    summed = with_running_sums(carried, ["conv_id"], ["up"], [(["conv_id"], "saved", "saved_tokens"), (["conv_id"], "leaf", "n_leaves")])
    children = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("u0").alias("f0"), F.col("u1").alias("f1"))
    subtrees = summed.select(*NODE, "saved_tokens", "n_leaves", F.lit(0).alias("n_children")).unionByName(
        children.select(*NODE, F.lit(0).alias("saved_tokens"), F.lit(0).alias("n_leaves"), F.lit(1).alias("n_children"))).groupBy(*NODE).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f0").alias("u0"), F.col("f1").alias("u1"), F.col("conv_id").alias("parent_conv_id"))
    whole = looked_up(nodes, parents, ["depth", "u0", "u1"], ["f0", "f1"]).join(subtrees, NODE).join(_digests_of_ends(rebuilt), NODE, "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """The trie of the whole ``conversations`` table, where each conversation
    takes up to three first turns from the first one of its twenty."""
    conv = F.col("conv_id")
    return prefix_trie(spark.read.parquet(f"{root}/conversations.parquet"), conv - conv % 20, F.crc32(conv.cast("string").cast("binary")) % 4)
