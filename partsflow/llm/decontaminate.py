"""Finds benchmark questions in documents, also with other names and numbers.

Numbers, units and capitalised words become typed placeholders.  Windows of
these templates are joined by hash with those of the benchmark.  Where a
document follows an item, the values behind the placeholders must agree: equal
values in the item stand for equal values in the document, and different ones
for different ones.  Windows that are mostly placeholders are joined by their
own words, so questions full of numbers and names are found where copied.
Words that many items have in common, such as a usual opening, are no leak of
any of them: each window counts the less the more items hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.copies import with_identity
from partsflow.session import stored

# Units of measure that count as a placeholder behind a number.
UNITS = ("mm cm m km in ft yd mi miles mg g kg t oz lb lbs ml l s sec seconds min minutes h hours days weeks months years "
         "hz khz mhz ghz w kw mw v a k b kb mb gb tb percent dollars euros pounds usd eur gbp cents kmh mph degrees").split()


def words_of(text: Column) -> Column:
    """Words in order, parted by one blank; a number is one word."""
    digits = F.regexp_replace(F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", ""), r"(?<=[0-9])(?=\p{L})", " ")
    plain = F.when(text.rlike("[0-9]"), digits).otherwise(text)
    return F.trim(F.regexp_replace(F.coalesce(plain, F.lit("")), r"[^\p{L}\p{M}\p{N}]+", " "))


def template_of(words: Column) -> Column:
    """The same words with #unit, #number and #name in place of values."""
    numbers = F.regexp_replace(F.regexp_replace(words, rf"(?<=[0-9] )(?i:{'|'.join(UNITS)})(?![^ ])", "#unit"),
                               r"(?<![^ ])[0-9]+(?![^ ])", "#number")
    return F.lower(F.regexp_replace(F.when(words.rlike("[0-9]"), numbers).otherwise(words), r"(?<![^ ])\p{Lu}[^ ]*", "#name"))


def _templates(rows: DataFrame) -> DataFrame:
    """Adds ``words`` and ``template``, two arrays of the same length."""
    return rows.withColumn("line", words_of(F.col("text"))).withColumns({
        "words": F.split("line", " "), "template": F.split(template_of(F.col("line")), " ")}).drop("line")


def _windows(rows: DataFrame, size: int, literal: int, *keys: str) -> DataFrame:
    """keys, at (from 1), hash and ``free`` of each ``size`` words.  Free windows
    have ``literal`` words that are no placeholders and the hash of their
    template; others have that of their words."""
    rows = rows.withColumn("plain", F.expr("transform(template, x -> not startswith(x, '#'))"))
    # Each array is named outside of the lambda too: else Spark would build it anew for every window.
    windows = F.expr(f"case when least(size(template), size(words), size(plain)) >= {size} then transform(sequence(1, size(template) - {size - 1}), i -> "
                     f"if(size(array_remove(slice(plain, i, {size}), false)) >= {min(literal, size)}, "
                     f"struct(xxhash64(slice(template, i, {size})) as hash, true as free), "
                     f"struct(xxhash64(transform(slice(words, i, {size}), x -> lower(x))) as hash, false as free))) end")
    return rows.select(*keys, F.posexplode(windows).alias("at", "window")).select(*keys, (F.col("at") + 1).alias("at"), "window.*")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, literal: int = 5,
                    coverage: float = 0.5, run: int = 13, common: int = 3, broadcast_rows: int = 500_000) -> DataFrame:
    """(doc_id, item_id, start_word, covered) for each document that holds at
    least the share ``coverage`` of an item's windows, or ``run`` of its words
    in a row whatever share they are.

    The share must also be reached when each window counts by one over the
    number of different items that hold it.  A row of words counts only where
    one of its place's windows is in under ``common`` items, or in as few as
    any window of the item, as in questions that differ in their values alone.

    Windows with under ``literal`` words that are no placeholders fit too much
    as templates, so they count where their very words are there.  Items
    shorter than a window are looked for whole; items without words match
    nothing.  Case and punctuation don't count in words.  Null texts are empty.
    Repeated documents or items are reported once.  The benchmark's windows are
    broadcast only up to ``broadcast_rows`` rows.
    """
    items = stored(_templates(benchmark.select("item_id", "text").distinct()).drop("text").where("words[0] <> ''")
                   .withColumns({"item": F.xxhash64("item_id", "words"), "wording": F.xxhash64("words")}), "benchmark-templates")
    sizes = sorted({r[0] for r in items.select(F.least(F.size("template"), F.lit(window))).distinct().collect()})
    named = with_identity(docs)
    places = None
    for size in sizes:
        own = items.where(f"size(template) >= {size}" if size == window else f"size(template) = {size}")
        kept = stored(_windows(own, size, literal, "item", "wording"), "benchmark-windows")
        n = kept.count()
        kept = kept.join(kept.groupBy("hash", "free").agg((1 / F.count_distinct("wording")).alias("weight")), ["hash", "free"])
        whole = kept.groupBy("item").agg(F.count("*").alias("n_windows"), F.count_if("free").alias("n_free"),
                                         F.sum("weight").alias("all_weight"), F.sum(F.when(F.col("free"), F.col("weight"))).alias("free_weight"),
                                         F.max("weight").alias("rarest"))
        kept = kept.join(whole, "item").withColumnRenamed("at", "item_at").withColumn(
            "rare", (F.col("weight") > 1 / common) | (F.col("weight") == F.col("rarest"))).drop("rarest", "wording")
        found = _windows(_templates(named.select("doc", "text_key", "text")), size, literal, "doc", "text_key").join(
            F.broadcast(kept) if n <= broadcast_rows else kept, ["hash", "free"])
        at = F.when(F.col("free"), F.col("item_at"))
        found = found.groupBy("doc", "text_key", "item", "n_windows", "n_free", "all_weight", "free_weight", (F.col("at") - F.col("item_at")).alias("shift")).agg(
            F.count_distinct("item_at").alias("n"), F.avg("weight").alias("weight"), F.avg(F.when(F.col("free"), F.col("weight"))).alias("weight_of_free"), F.bool_or("rare").alias("rare"),
            F.count_distinct(at).alias("free"), F.min(at).alias("first"), (F.max(at) + size - 1).alias("last"),
            F.min("item_at").alias("begin"), (F.max("item_at") + size - 1).alias("end"))
        places = found if places is None else places.unionByName(found)
    if places is None:
        return named.join(items, F.lit(False)).select("doc_id", "item_id", F.lit(0).alias("start_word"), F.lit(0.0).alias("covered"))
    # Of all windows, or of the free ones alone: those with other names and numbers have only these.
    covered = F.greatest(F.sum("n") / F.first("n_windows"), F.sum("free") / F.nullif(F.first("n_free"), F.lit(0)))
    own = F.greatest(F.sum(F.col("n") * F.col("weight")) / F.first("all_weight"), F.sum(F.col("free") * F.col("weight_of_free")) / F.first("free_weight"))
    places = stored(places, "benchmark-hits")
    enough = places.groupBy("doc", "text_key", "item").agg(
        F.least(covered, own).alias("share"), F.max(F.when(F.col("rare"), F.col("n"))).alias("most")).where(
        (F.col("share") >= coverage) | (F.col("most") > run - window))
    places = stored(places.join(enough.drop("share", "most"), ["doc", "text_key", "item"]), "benchmark-places")

    texts = _templates(named.select("doc_id", "doc", "text_key", "text").join(places.select("doc", "text_key").distinct(), ["doc", "text_key"]).distinct())
    there = places.join(texts.select("doc_id", "doc", "text_key", F.col("words").alias("doc_words"), F.col("template").alias("doc_template")), ["doc", "text_key"]).join(
        items.select("item", "item_id", "words", "template"), "item")
    # Windows of placeholders don't count, but where the item's start and end are there too, their values must agree as well.
    there = there.withColumns({
        "first": F.expr("if(first > 1 and shift >= 0 and slice(template, 1, first - 1) = slice(doc_template, shift + 1, first - 1), 1, first)"),
        "last": F.expr("if(last < size(template) and slice(template, last + 1, size(template)) = slice(doc_template, last + shift + 1, size(template) - last), size(template), last)")})
    values = F.expr("filter(transform(sequence(first, last), i -> struct(template[i - 1] as kind, words[i - 1] as a, doc_words[i + shift - 1] as b)), x -> startswith(x.kind, '#'))")
    same = F.expr("concat_ws('', transform(sequence(begin, end), i -> if(lower(words[i - 1]) = lower(doc_words[i + shift - 1]), '=', ' ')))")
    agreed = there.withColumns({"bound": F.array_distinct(values), "run": F.array_max(F.transform(F.split(same, " "), F.length))}).where(
        (F.col("run") >= run) | F.expr("first is null or size(bound) = size(array_distinct(bound.a)) and size(bound) = size(array_distinct(bound.b))"))
    return agreed.groupBy("doc_id", "text_key", "item_id", "item").agg(
        F.min(F.least("first", "begin") + F.col("shift") - 1).alias("start_word"),
        F.least(F.lit(1.0), covered).alias("covered"), own.alias("own"), F.max(F.when(F.col("rare"), F.col("run"))).alias("run")).where(
            (F.least("covered", "own") >= coverage) | (F.col("run") >= run)).select(
        "doc_id", "item_id", "start_word", "covered")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
