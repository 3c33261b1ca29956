"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from partsflow.llm import phrases
from tests.llm.rows import DOCS, STORY, odd_docs


def plain(rows, min_count, top):
    """Every phrase counted where it stands, scored with whole numbers."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        small = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in (1, 2, 3):
                counts[lang].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        ranked = []
        for phrase, a in often.items():
            if phrase not in covered:
                score, cut = min((1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(10, 2000), (2, 5)])
@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_collocations(spark, root_small, kind, min_count, top):
    docs = {"odd": lambda: odd_docs(spark), "real": lambda: spark.read.parquet(f"{root_small}/documents.parquet"),
            "none": lambda: spark.createDataFrame([], DOCS)}[kind]()
    got = phrases.collocations(docs, min_count, top=top).collect()
    assert sorted(map(tuple, got)) == plain(docs.select("lang", "text").collect(), min_count, top)


def test_equal_passages_make_equal_chunks():
    passage = "".join(f"{word} {word[::-1]} " for word in STORY.split()) * 4
    one, other = ({c for c, _ in phrases.chunks_of(before + passage + after, every=8)} for before, after in (("", "end"), ("another beginning here ", "tail words")))
    assert len(one & other) > 0.6 * len(one)


@pytest.mark.parametrize("text", [STORY * 9, "a b", "a", "", None, "x. y z! a b c d e f g h i j k l m n o p", ". , ;\n a \t b  c "])
def test_each_phrase_belongs_to_one_chunk(text):
    def owned(every):
        chunks = phrases.chunks_of(text, every)
        found = phrases.Phrases(pd.DataFrame({"lang": "en", "chunk": [c for c, _ in chunks], "last": [x for _, x in chunks]}).astype({"chunk": object}))
        return Counter(found.raw[a:b] for a, b in zip(found.start, found.end))

    assert owned(2) == owned(1 << 40)
