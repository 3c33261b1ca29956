"""Removes passages that an earlier document, or an earlier place, has.

Texts are cut into lines, and long lines at sentence ends, since passages are
often pasted within a line.  The digests of the normalised units are compared
over all texts: the earliest place keeps its unit.  Later copies go where they
make up whole lines, and within a line where they are long enough to be a
passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.copies import bucket_count, places, with_identity

_END = re.compile(r"\n+|[.!?]+\s+|[。！？]+\s*")
_WORD = re.compile(r"\w+")
# Thai to Lao, Burmese, Khmer, kana and Chinese characters are written without
# blanks; there each character counts as a word of a passage's length.
_UNSPACED = "\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u3096\u30a1-\u30fa\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_LENGTH = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


def unit_edges(text: str) -> list[int]:
    """Where units begin, and the text's end."""
    edges = [0, *(m.end() for m in _END.finditer(text))]
    return edges if edges[-1] == len(text) else [*edges, len(text)]


def unit_digests(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Digest and start of each unit with words; case, white space and
    punctuation don't count."""
    edges = unit_edges(text or "")
    keys, starts = [], []
    for a, b in zip(edges, edges[1:]):
        words = _WORD.findall(text[a:b].lower())
        if words:
            keys.append(xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")))
            starts.append(a)
    return np.array(keys, np.uint64), np.array(starts, np.int32)


def repeated_spans(text: str, starts: set[int], min_words: int) -> list[tuple[int, int]]:
    """Runs of repeated units with ``min_words`` words or more, and of shorter
    runs the whole lines.  Units without words neither end a run nor stand at
    its end."""
    spans, begin, end, words = [], None, 0, 0
    line, line_end, fresh = None, 0, True
    edges = unit_edges(text)
    for a, b in [*zip(edges, edges[1:]), (len(text), len(text))]:
        spoken = _WORD.search(text, a, b) is not None
        if a in starts and a < b:
            begin, end = a if begin is None else begin, b
            words += len(_LENGTH.findall(text, a, b))
            line = a if line is None and fresh else line
        elif a == b or spoken:
            if begin is not None and words >= min_words:
                spans.append((begin, end))
            elif line is not None and line < line_end:
                spans.append((line, line_end))
            begin, words, line, line_end = None, 0, None, 0
        closes = b == len(text) or text.find("\n", a, b) >= 0
        if closes and line is not None:
            line_end = end
        fresh = closes or fresh and not spoken
    return spans


def without_repeated_passages(docs: DataFrame, min_words: int = 15) -> DataFrame:
    """All columns of ``docs``, ``text`` without its repeated passages, and
    ``removed``, their (start, end) in characters of the text as it was.
    Only copies within a line need ``min_words`` words.

    Places are ranked by doc_id, then by start; documents without an id come
    last.  Equal rows for one document keep and lose the same.  A null text
    stays null and has no spans.  A column named ``removed`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed"]
    rest = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"])
    named = with_identity(docs.select("doc_id", "text", rest.alias("whole"))).drop("doc_id")
    copies = places(named, unit_digests, bucket_count(docs))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, removed = [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                spans = repeated_spans(text, set(starts.tolist()), min_words) if text is not None and starts is not None else []
                if spans:
                    keep = [0, *(x for span in spans for x in span), len(text)]
                    text = "".join(text[a:b] for a, b in zip(keep[::2], keep[1::2]))
                texts.append(text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pd.DataFrame({"text": texts, "removed": removed, "whole": batch["whole"]})

    rows = named.join(copies, ["doc", "text_key"], "left").select("text", "starts", "whole")
    kind = rows.schema["whole"].dataType.simpleString()
    done = rows.mapInPandas(cut, f"text string, removed array<struct<start:int,end:int>>, whole {kind}")
    return done.select(*[F.col("text") if c == "text" else F.col(f"whole.`{c}`") for c in columns], "removed")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without passages that occurred before."""
    return without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
