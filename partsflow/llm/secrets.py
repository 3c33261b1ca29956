"""Finds secrets: by fixed patterns, and by how their characters follow each other.

Two character Markov models are compared, one of random strings and one of
ordinary identifiers.  Both learn from labelled samples: what the patterns match
and strings drawn at random on one side, the words of all texts, also as they are
joined to identifiers, on the other.  A long run of identifier characters is a
secret if the log-likelihood ratio of the two models says so.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.copies import objects
from partsflow.llm.words import utf8
from partsflow.session import stored

KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_DRAWN = re.compile(r"([+/_=-])\1+")

SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
APART = len(SYMBOLS)  # stands for all other characters
_CODE = np.full(256, APART, np.int64)
_CODE[list(SYMBOLS.encode())] = np.arange(APART)
_UPPER = np.array([SYMBOLS.index(c.upper()) for c in SYMBOLS] + [APART])
# What random strings are made of: hexadecimal, base 32, base 62 and the two base 64 alphabets.
ALPHABETS = ["0123456789abcdef", string.ascii_uppercase + "234567", string.ascii_letters + string.digits,
             string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-"]


def fixed_spans(text: str, runs: list[re.Match]) -> tuple[list[tuple[int, int, int]], list[str]]:
    """(start, kind, end) of the matches of the fixed patterns, and the secret
    in each.  ``runs`` are the text's long runs, which hold all access keys and
    hexadecimal strings."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    for run in runs:
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(run.start() + m.start(), kind, run.start() + m.end(), m[0]) for m in pattern.finditer(run[0])]
    found.sort()
    return [x[:3] for x in found], [x[3] for x in found]


def transitions(texts: list[str]) -> np.ndarray:
    """How often each symbol follows each other one; texts stay apart."""
    codes = _CODE[np.frombuffer(b"\n".join(map(utf8, ["", *texts, ""])), np.uint8)]
    size = APART + 1
    return np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)


def as_identifiers(words: np.ndarray) -> np.ndarray:
    """Adds to the transitions in words those in identifiers made of them: in
    capitals, joined by underscores and hyphens, or by a capital letter."""
    out = words.astype(float)
    np.add.at(out, (_UPPER[:, None], _UPPER[None, :]), words)
    first, last = words[APART, :APART].astype(float), words[:APART, APART].astype(float)
    for mark in "_-":
        out[:APART, SYMBOLS.index(mark)] += last
        out[SYMBOLS.index(mark), :APART] += first
    np.add.at(out, (np.arange(APART)[:, None], _UPPER[None, :APART]), np.outer(last, first) / max(last.sum(), 1))
    return out


def log_ratios(ordinary: np.ndarray, secret: np.ndarray, sample: int = 200_000, seed: int = 7) -> np.ndarray:
    """For each two symbols, how much more likely the second one follows in a
    random string than in an identifier, as a logarithm.

    Only proportions count, so the models do not depend on the number of texts.
    ``sample`` characters are drawn at random from each alphabet; they and the
    ``secret`` transitions weigh the same.
    """
    def model(*parts: np.ndarray) -> np.ndarray:
        shares = [p[:APART, :APART] / max(p[:APART, :APART].sum(), 1) for p in parts]
        whole = sum(shares) / len(shares) + 1e-7
        return whole / whole.sum(1, keepdims=True)

    draw = random.Random(seed)
    drawn = [transitions(["".join(draw.choices(a, k=sample))]) for a in ALPHABETS]
    return np.log(model(secret, sum(drawn)) if secret[:APART, :APART].any() else model(sum(drawn))) - np.log(model(as_identifiers(ordinary)))


def score(run: str, ratios: np.ndarray) -> float:
    """The log-likelihood ratio of a run of symbols.  A mark that is repeated,
    as in drawn lines, counts once."""
    codes = _CODE[np.frombuffer(_DRAWN.sub(r"\1", run).encode(), np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def _scanned(docs: DataFrame) -> DataFrame:
    """Per document its fixed spans and its other long runs; and per task a row
    with the transitions in short runs and in secrets that it saw."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, APART + 1, APART + 1), np.int64)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            fixed, others, long, secret = [], [], [], []
            for text in texts:
                runs = list(_RUN.finditer(text))
                spans, values = fixed_spans(text, runs)
                fixed.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                others.append([{"start": r.start(), "run": r[0]} for r in runs if all(b <= r.start() or a >= r.end() for a, _, b in spans)])
                long += [r[0] for r in runs]
                secret += values
            seen += np.stack([transitions(texts) - transitions(long), transitions(secret)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fixed": objects(fixed), "others": objects(others), "seen": None})
        yield pd.DataFrame({"doc_id": [None], "fixed": [None], "others": [None], "seen": [seen.ravel()]})

    rows = docs.select("doc_id", "text")
    return stored(rows.mapInPandas(scan, f"""doc_id {rows.schema['doc_id'].dataType.simpleString()}, fixed array<struct<start:int,kind:int,end:int>>,
                                             others array<struct<start:int,run:string>>, seen array<long>"""), "secret-candidates")


def find_secrets(docs: DataFrame, threshold: float = 25.0) -> DataFrame:
    """doc_id and ``spans`` (start, kind, end) of each document's secrets, in
    order; places count code points, and kinds are numbers of ``KINDS``.

    A run of 16 or more letters, digits and ``+/_=-`` outside the fixed spans is
    ``random`` if its log-likelihood ratio exceeds ``threshold``.  A null or
    empty text has no spans, repeated rows each get theirs, other columns are
    ignored, and an empty table gives no rows.
    """
    scanned = _scanned(docs)
    size = APART + 1
    seen = np.zeros(2 * size * size, np.int64)
    # One row for each two symbols, however many texts there are.
    for at, n in scanned.where("seen is not null").select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col")).collect():
        seen[at] = n
    ordinary, secret = np.maximum(seen.reshape(2, size, size), 0)
    ratios = log_ratios(ordinary, secret)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [sorted([(x["start"], x["kind"], x["end"]) for x in fixed]
                            + [(x["start"], 3, x["start"] + len(x["run"])) for x in others if score(x["run"], ratios) > threshold])
                     for fixed, others in zip(batch["fixed"], batch["others"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": objects([[{"start": a, "kind": k, "end": b} for a, k, b in own] for own in spans])})

    found = scanned.where("seen is null").select("doc_id", "fixed", "others")
    return found.mapInPandas(judge, f"doc_id {found.schema['doc_id'].dataType.simpleString()}, spans array<struct<start:int,kind:int,end:int>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every text in the ``documents`` table, as counts and places."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
                        F.sha2(listed(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        count(3).alias("n_random"))
