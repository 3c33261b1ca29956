"""Quality rules: fixed floors, then outliers among texts of the same kind.

Every text gets a vector of statistics.  Per language and source, a robust
centre and covariance are estimated by the minimum covariance determinant:
the rows closest to the present centre are kept, centre and covariance are
taken anew from them, and so on.  A text whose squared Mahalanobis distance
is beyond what chance allows (a quantile of chi-square) is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.words import span_hashes, utf8, window_hashes, word_bounds
from partsflow.session import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = ["word_length", "symbols", "repeated_lines", "repeated_words"]
# Spread below which a difference in a statistic says nothing: it is added to
# the covariance, which else is singular where most texts have a share of zero.
# Ordinary texts repeat a line now and then, but hardly hold symbols.
TOLERANCE = {"word_length": 0.05, "symbols": 0.04, "repeated_lines": 0.08, "repeated_words": 0.08}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def text_counts(text: str | None, window: int = 8) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines that repeat an earlier one,
    and words inside ``window``-word sequences found twice or more."""
    raw = utf8(text)
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return 0, 0, int(_SYMBOL[data].sum()), 0, 0
    blanks = len(data) - int((ends - starts).sum())
    chars = int(((data & 0xC0) != 0x80).sum()) - blanks
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(starts) > window:
        hashes = window_hashes(span_hashes(data, starts, ends), window)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        if same.any():
            edges = np.zeros(len(starts) + 1, np.int64)
            found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            np.add.at(edges, found, 1)
            np.add.at(edges, found + window, -1)
            repeated = int((np.cumsum(edges)[:-1] > 0).sum())
    return len(starts), chars, int(_SYMBOL[data].sum()), len(lines) - len(set(lines)), repeated


def with_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts and the number of lines of each text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(x) for x in batch.pop("text")], columns=COUNTS, dtype="int64")
            yield pd.concat([batch.reset_index(drop=True), counts], axis=1)

    rows = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce(F.length("text") - F.length(F.translate("text", "\n", "")) + 1, F.lit(0)).cast("long").alias("n_lines"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in rows.columns if c != "text")
    return rows.mapInPandas(count, schema + "".join(f", {c} long" for c in COUNTS))


def with_statistics(counts: DataFrame) -> DataFrame:
    """Turns counts into statistics that are near to symmetric and as sure in
    short texts as in long ones: mean word length as a logarithm, shares as
    arc sines, each drawn to its usual value by the weight of 50 words or 15 lines."""
    share = lambda part, whole, prior: F.asin(F.sqrt(F.least(F.lit(1.0), part / (whole + F.lit(prior)))))
    return counts.withColumns({
        "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        "symbols": share(F.col("n_symbols"), F.col("word_chars"), 250),
        "repeated_lines": share(F.col("n_dup_lines"), F.col("n_lines"), 15),
        "repeated_words": share(F.col("n_repeat_words"), F.col("n_words"), 50),
    })


def chi_square(x: float, degrees: int) -> float:
    """The chance of a value up to ``x``, for an even number of degrees."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_quantile(chance: float, degrees: int) -> float:
    """The value that is not exceeded with this chance (under 1)."""
    low, high = 0.0, 1.0
    while chi_square(high, degrees) < chance:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < chance else (low, middle)
    return high


_PAIRS = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
_MOMENTS = [f"mean_{a}" for a in STATISTICS] + [f"{a}:{b}" for a, b in _PAIRS]
_KIND = ["lang", "source"]


def _drawn_together(rows: DataFrame, values: list[Column], usual_rows: int) -> DataFrame:
    """``values`` (one aggregate for each of ``_MOMENTS``) per language and source.

    Those of a language are drawn to those of all rows and those of a source to
    its language's, as if it had ``usual_rows`` more rows like them.
    """
    named = [v.alias(name) for v, name in zip(values, _MOMENTS)]
    wider = rows.agg(*named)
    for keys in (["lang"], _KIND):
        own = rows.groupBy(*keys).agg(F.count("*").alias("n"), *named)
        around = wider.select(*[k for k in keys if k in wider.columns], F.struct(*[F.col(f"`{name}`") for name in _MOMENTS]).alias("wider"))
        joined = own.join(around, "lang") if keys == _KIND else own.crossJoin(around)  # one row for all
        weight = F.col("n") / (F.col("n") + usual_rows)
        wider = joined.select(*keys, *[(weight * F.col(f"`{name}`") + (1 - weight) * F.col("wider")[name]).alias(name) for name in _MOMENTS])
    return wider


def _inverted(moments: DataFrame, share: float) -> DataFrame:
    """Turns covariances into their inverse.  They are from the innermost
    ``share`` of the rows, which spread less than all, and are scaled up for it."""
    size = len(STATISTICS)
    scale = share / chi_square(chi_square_quantile(share, size), size + 2) if share < 1 else 1.0

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cov = np.empty((len(batch), size, size))
            for a, b in _PAIRS:
                i, j = STATISTICS.index(a), STATISTICS.index(b)
                cov[:, i, j] = cov[:, j, i] = batch[f"{a}:{b}"]
            inverse = np.linalg.inv(scale * cov + np.diag([TOLERANCE[a] ** 2 for a in STATISTICS]))
            for a, b in _PAIRS:
                batch[f"{a}:{b}"] = inverse[:, STATISTICS.index(a), STATISTICS.index(b)]
            yield batch

    return moments.mapInPandas(invert, moments.schema)


def _with_distance(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance to the centre of the row's kind."""
    away = {a: F.col(a) - F.col(f"mean_{a}") for a in STATISTICS}
    terms = [away[a] * away[b] * F.col(f"`{a}:{b}`") * (1 if a == b else 2) for a, b in _PAIRS]
    return rows.join(moments, _KIND).withColumn("distance", sum(terms[1:], terms[0])).select(*rows.columns, "distance")


def distances(rows: DataFrame, share: float = 0.75, steps: int = 3, usual_rows: int = 200) -> DataFrame:
    """Adds ``distance`` to rows that have the statistics, lang and source.

    Each language and source has its own centre and covariance, drawn to those
    of its language by the weight of ``usual_rows``, so few rows say little and
    many say nearly all.  Medians and rank cutoffs are approximate (to a
    thousandth of the rows); all rows count.
    """
    start = [F.percentile_approx(a, 0.5, 1000) for a in STATISTICS] + [F.lit(TOLERANCE[a] ** -2 if a == b else 0.0) for a, b in _PAIRS]
    moments = stored(_drawn_together(rows, start, usual_rows), "quality-start")
    for _ in range(steps):
        away = _with_distance(rows, moments)
        # Stored tables have a known size, so Spark sends them to all tasks while they are small.
        cuts = stored(away.groupBy(*_KIND).agg(F.percentile_approx("distance", share, 1000).alias("cut")), "quality-cuts")
        inner = away.join(cuts, _KIND).where("distance <= cut")
        means = [F.avg(a) for a in STATISTICS] + [F.covar_pop(a, b) for a, b in _PAIRS]
        moments = stored(_inverted(_drawn_together(inner, means, usual_rows), share), "quality-moments")
    return _with_distance(rows, moments)


def quality_verdicts(docs: DataFrame, chance: float = 0.9999, share: float = 0.75) -> DataFrame:
    """One row per document with its counts and ``kept``.

    ``base_failed`` marks texts of under 20 words and texts with over 30 % of
    their words in repeated 8-word sequences; they take no part in the
    estimates.  Of the rest, those with a squared distance that normal texts
    stay below with ``chance`` are kept.  A null text is an empty one; a null
    language or source is a kind of its own; repeated rows each get their
    verdict; other columns are ignored; an empty table gives no rows.
    """
    cutoff = chi_square_quantile(chance, len(STATISTICS))
    counted = stored(with_statistics(with_counts(docs)), "quality-counts").withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    judged = distances(counted.where("not base_failed"), share)
    return failed.unionByName(judged).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts for the whole ``documents`` table."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
