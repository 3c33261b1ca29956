"""Finds licence notices with a positional index of rare words.

The words of all templates are counted over the corpus.  In a text, only the
rarest word of each template is looked up; where it stands, the template's
next rare words must stand at their distances, and then its key phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A licence's label, its words, and the phrases that may not differ."""

    label: str
    words: str
    keys: tuple[str, ...] = ()
    base: bool = False


TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
    Template("agpl", "affero general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("cc-by", "creative commons attribution"),
    Template("cc0", "cc0 1 0 universal"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
             ("permission is hereby granted", "obtaining a copy of this software")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source", "binary forms")),
)


def words_of(text: Column) -> Column:
    """Runs of digits, letters a to z and all beyond ASCII, after A to Z are
    lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def rarity(texts: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """In how many texts each template word stands.  The result has at most
    one entry for each word of the templates."""
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    found = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _rarest(template: Template, counts: dict[str, int]) -> list[int]:
    """Positions of the words in the key phrases, rarest first."""
    words = template.words.split()
    keyed = {i + j for key in template.keys or (template.words,) for i in range(len(words))
             if words[i:i + len(key.split())] == key.split() for j in range(len(key.split()))}
    return sorted(keyed, key=lambda i: (counts[words[i]], i))


def _places(template: Template, counts: dict[str, int], rare: int) -> str:
    """SQL for the template's places: an array of (label, base, start, share)."""
    words = template.words.split()
    order = _rarest(template, counts)
    anchor = order[0]
    at = f"x.i - {anchor}"
    tests = [f"x.w = '{words[anchor]}'", f"{at} >= 0"]
    tests += [f"get(words, {at} + {i}) = '{words[i]}'" for i in order[1:rare]]
    for key in template.keys or (template.words,):
        parts = key.split()
        offset = next(i for i in range(len(words)) if words[i:i + len(parts)] == parts)
        tests.append(f"slice(words, {at} + {offset + 1}, {len(parts)}) = array({', '.join(map(repr, parts))})")
    there = " + ".join(f"int(get(words, {at} + {i}) <=> '{w}')" for i, w in enumerate(words))
    return (f"transform(filter(rare, x -> {' and '.join(tests)}), x -> struct('{template.label}' as label, "
            f"{str(template.base).lower()} as base, bigint({at}) as start, ({there}) / {len(words)}D as share))")


def license_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, rare: int = 3) -> DataFrame:
    """One row per document: its number of words, places of base templates
    (n_base, and the smallest and largest start), labels, and ``score``, the
    share of the best notice's words that are in place.

    A null or empty text has no words, no places and the score 0.  Labels are
    distinct, sorted and joined by commas; without any they are empty.
    """
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    counts = rarity(texts, templates)
    anchors = sorted({t.words.split()[_rarest(t, counts)[0]] for t in templates})
    listed = ", ".join(map(repr, anchors))
    spots = texts.withColumn("rare", F.expr(f"filter(transform(words, (w, i) -> if(w in ({listed}), struct(w, i), null)), x -> x is not null)"))
    found = spots.withColumn("places", F.expr(f"concat({', '.join(_places(t, counts, rare) for t in templates)})"))
    base = F.expr("filter(places, x -> x.base)")
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"), base.alias("base"), "places").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).alias("first_word"), F.array_max(F.col("base")["start"]).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["share"]), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return license_notices(spark.read.parquet(f"{root}/documents.parquet"))
