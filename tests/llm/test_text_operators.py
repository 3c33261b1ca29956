"""Text operators against plain sequential versions, on odd rows and real ones."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from partsflow.llm import copies, decontaminate, encode, licenses, passages, quality, sharding, simhash, suffixes
from tests.llm.rows import DOCS, STORY, odd_docs


@pytest.fixture(scope="module")
def docs(spark, root_small):
    return {"odd": odd_docs(spark), "real": spark.read.parquet(f"{root_small}/documents.parquet"), "none": spark.createDataFrame([], DOCS)}


def ranked(df):
    """(rank, id, text) once per document, ids missing last."""
    rows = {(r.doc_id is None, r.doc_id or 0, r.text) for r in df.select("doc_id", "text").collect()}
    return sorted(rows, key=lambda r: (r[0], r[1], r[2] is not None, r[2] or ""))


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_quality_counts(docs, kind):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    want = sorted((r.doc_id or 0, *plain(r.text)) for r in docs[kind].collect())
    got = quality.quality_verdicts(docs[kind]).collect()
    assert sorted((r.doc_id or 0, *(r[c] for c in quality.COUNTS)) for r in got) == want
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept for r in got if r.base_failed)


def test_quality_keeps_good_texts(docs, spark, root_small):
    labels = spark.read.parquet(f"{root_small}/labels.parquet")
    judged = quality.quality_verdicts(docs["real"]).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_quality_distances(spark, docs):
    """Against the same estimates made with plain arrays."""
    names, usual, share = quality.STATISTICS, 200, 0.75
    rows = quality.with_statistics(quality.with_counts(docs["real"])).where("n_words >= 20")
    got = quality.distances(rows, share).collect()
    x, kinds = np.array([[r[a] for a in names] for r in got]), np.array([f"{r.lang} {r.source}" for r in got])
    langs = np.array([r.lang for r in got])
    rank = lambda values, q: np.sort(values, axis=0)[max(int(np.ceil(q * len(values))) - 1, 0)]
    floor = np.diag([quality.TOLERANCE[a] ** 2 for a in names])

    def drawn(chosen, of):
        out, blend = {}, lambda n, own, wider: [n / (n + usual) * a + usual / (n + usual) * b for a, b in zip(own, wider)]
        for lang in set(langs[chosen]):
            here = chosen & (langs == lang)
            wider = blend(here.sum(), of(x[here]), of(x[chosen]))
            out |= {k: blend((here & (kinds == k)).sum(), of(x[here & (kinds == k)]), wider) for k in set(kinds[here])}
        return out

    def away(centres):
        return np.array([(v - centres[k][0]) @ centres[k][1] @ (v - centres[k][0]) for v, k in zip(x, kinds)])

    centres = drawn(np.ones(len(x), bool), lambda v: (rank(v, 0.5), np.linalg.inv(floor)))
    scale = share / quality.chi_square(quality.chi_square_quantile(share, 4), 6)
    for _ in range(3):
        distance = away(centres)
        cut = {k: rank(distance[kinds == k], share) for k in set(kinds)}
        inner = distance <= np.array([cut[k] for k in kinds]) * (1 + 1e-12)
        found = drawn(inner, lambda v: (v.mean(0), np.cov(v.T, bias=True).reshape(4, 4)))
        centres = {k: (mean, np.linalg.inv(scale * cov + floor)) for k, (mean, cov) in found.items()}
    assert np.allclose(away(centres), [r.distance for r in got], rtol=1e-6)


def test_quality_rejects_a_tenth_of_symbols(spark):
    # Made-up texts: ordinary ones of many lengths, and table debris with a symbol behind every other word.
    rng = random.Random(5)
    words = "the ferry left harbour with nine sleepy passengers nobody noticed that captain stayed ashore".split()
    plain = [" ".join(rng.choice(words) for _ in range(rng.randrange(40, 400))) for _ in range(400)]
    debris = [" ".join(rng.choice(words) + rng.choice(["", " |"]) for _ in range(150)) for _ in range(20)]
    rows = [(i, t, "en", "web") for i, t in enumerate(plain + debris)]
    kept = {r.doc_id for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert not kept & set(range(400, 420)) and len(kept) > 390


def test_chi_square():
    assert [round(quality.chi_square_quantile(p, 4), 2) for p in (0.5, 0.95, 0.999)] == [3.36, 9.49, 18.47]


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_simhash_groups(docs, kind):
    rows = docs[kind].select("doc_id", "text").collect()
    marks = np.array([simhash.fingerprint(r.text) for r in rows], np.uint64)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in np.flatnonzero(np.bitwise_count(marks[:i] ^ marks[i]) <= 4).tolist():
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group] if a != b else group
    lowest = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            lowest[g] = min(lowest.get(g, r.doc_id), r.doc_id)
    want = sorted((r.doc_id or 0, f"{int(m):016x}", lowest.get(g) or 0) for r, m, g in zip(rows, marks, group))
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in simhash.simhash_groups(docs[kind]).collect()) == want


def test_simhash_links_in_crowded_leaves(spark):
    rng = random.Random(1)
    marks = {0} | {sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 9))) for _ in range(1500)}
    found = spark.createDataFrame([(m - (1 << 64) if m >> 63 else m,) for m in marks], "fingerprint long")
    from partsflow.llm.components import connected
    links = connected(simhash.close_links(found, leaf_rows=50))
    got = {r.node % (1 << 64): r.component for r in links.collect()}
    own = np.array(sorted(marks), np.uint64)
    group = np.arange(len(own))
    near = [np.flatnonzero(np.bitwise_count(own ^ x) <= 4) for x in own]
    for _ in range(len(own)):
        new = np.array([group[n].min() for n in near])
        if (new == group).all():
            break
        group = new
    assert len({(int(g), got.get(int(m), int(m))) for m, g in zip(own, group)}) == len(set(group.tolist()))


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_passages_keep_the_first_place(docs, kind):
    seen, want = set(), {}
    for missing, doc, text in ranked(docs[kind]):
        keys, starts = passages.unit_digests(text)
        again = {s for k, s in zip(keys.tolist(), starts.tolist()) if k in seen or seen.add(k)}
        spans = passages.repeated_spans(text or "", again, 15)
        want.setdefault((missing, doc), []).append((text, spans))
    found = passages.without_repeated_passages(docs[kind])
    assert found.columns == [*docs[kind].columns, "removed"]
    rows = found.collect()
    assert len(rows) == docs[kind].count()
    if kind == "odd":
        assert {r.doc for r in rows} == {"x"} and any(r.removed for r in rows if r.doc_id == 4)
        return
    for r in rows:
        text, spans = want[r.doc_id is None, r.doc_id or 0][0]
        assert [(s.start, s.end) for s in r.removed] == spans
        assert len(r.text or "") == len(text or "") - sum(b - a for a, b in spans)


def test_short_lines_and_unspaced_passages_go(spark):
    # Made-up texts.
    passage = "渡船在黎明时分离开了港口船上有九名昏昏欲睡的乘客。"
    texts = ["Share this page\nA ferry left. See you soon.\n" + passage, "Bells rang. See you soon. Fog came.\nshare this page!\nNobody saw it.",
             "新的开始。" + passage + "新的结尾。", "A ferry left. See you soon.\nNoon.\nShare this page"]
    rows = passages.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.doc_id)] == [
        texts[0], "Bells rang. See you soon. Fog came.\nNobody saw it.", "新的开始。新的结尾。", "Noon.\n"]


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_repeated_bytes(docs, kind):
    seen, want = set(), []
    data = docs[kind].where("doc_id is null or doc_id <> 7")  # an id with two texts has no order
    for missing, doc, text in ranked(data):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if (part := raw[i:i + 100]) in seen:
                gone[i:i + 100] = True
            seen.add(part)
        want.append((missing, doc, len(raw), np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    got = {(r.doc_id is None, r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in suffixes.without_repeated_bytes(data).collect()}
    assert got == set(want)


def test_repeated_starts_of_any_bytes():
    rng = np.random.default_rng(2)
    for _ in range(150):
        data = np.tile(rng.integers(0, 2, rng.integers(1, 90), np.uint8), 5)
        starts = np.flatnonzero(rng.random(max(len(data) - 49, 0)) < 0.9)
        seen = set()
        want = [(p := data[s:s + 50].tobytes()) in seen or seen.add(p) is not None for s in starts]
        assert suffixes.repeated_starts(data, starts, 50).tolist() == want


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_encoding_is_the_tokenizers_own(docs, kind):
    vocabulary = encode.read_vocabulary()
    tokenizer = encode.Tokenizer.from_str(vocabulary)
    ids = {}
    for r in docs[kind].collect():
        ids.setdefault(r.doc_id, []).append(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    for r in encode.encoded(docs[kind], vocabulary).collect():
        own = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert own in ids[r.doc_id] and r.n_tokens == len(own) and r.decoded == tokenizer.decode(own, skip_special_tokens=False)


def test_encoding_of_made_up_strings():
    encoder = encode.ChunkEncoder(encode.read_vocabulary(), store_size=64)
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choice("ab'sé́ \n ΣK1<|>.😀") for _ in range(rng.randrange(900)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text)[0], "<u4").tolist() == ids


def test_benchmark_leaks(spark, docs, root_small):
    item = "If Tom drives 30 km in 2 hours and Ann drives 30 km, how far did the two drive together that day?"
    made = [(1, "Quiz. " + item), (2, item.replace("Tom", "Bob").replace("Ann", "Eve").replace("30 km", "4.5 miles").replace("2 hours", "7 hours")),
            (3, item.replace("Ann", "Tom")), (4, None), (5, STORY), (5, STORY)]
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "Short one")], "item_id long, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(made, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert decontaminate.benchmark_leaks(docs["odd"], bench.limit(0)).count() == 0
    assert decontaminate.benchmark_leaks(docs["none"], bench).count() == 0
    real = spark.read.parquet(f"{root_small}/benchmark.parquet")
    there = {(d.doc_id, i.item_id) for i in real.collect() for d in docs["real"].collect() if i.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs["real"], real).collect()}
    assert there and there <= got


def test_benchmark_items_of_numbers_and_parts_of_long_ones(spark):
    # Made-up questions and documents.
    long = STORY + "How many passengers were on board when the second boat came back from the island with all of its lamps lit?"
    items = [(1, "Compute 12 + 7 - 3"), (2, "What is 12 plus 7"), (3, "Add 3 kg, 14 kg, 15 kg, 92 kg and 65 kg for Ann, Bob and Eve"), (4, long)]
    texts = ["Quiz: compute 12 + 7 - 3. Good luck.", "So what is 12 plus 7? Nobody knew.", "Now " + items[2][1] + ", please.",
             "He read: " + " ".join(long.split()[:14]) + " and slept.", "Compute 13 + 7 - 3. What is 12 plus 8? " + " ".join(long.split()[:9])]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2)]


def test_openings_that_many_benchmark_items_share(spark):
    # Made-up questions and documents.
    opening = "Which of the following statements is most likely to be true about the "
    ends = ["{} ferry that left its harbour early with nobody awake on deck", "{} lamp whose oil ran out before the second night was over",
            "{} garden behind our school where beans grew taller than the fence"]
    items = [(i, opening + ends[i % 3].format(color)) for i, color in enumerate("red blue green white black brown grey pink gold".split())]
    # All of these differ in their numbers alone, so all of their windows are shared.
    items += [(20 + i, f"A baker sells {i + 2} loaves in the morning and twice as many after lunch, so how many are sold?") for i in range(5)]
    texts = [opening + "town we lived in? Nobody could say.", "Quiz: " + items[4][1] + ", surely.",
             "A baker sells 77 loaves in the morning and twice as many after lunch, so how many are sold?", opening, None]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert (1, 4) in got and {(2, 20 + i) for i in range(5)} <= got
    assert not any(doc in (0, 3, 4) for doc, _ in got)
    assert {item % 3 for doc, item in got if doc == 1} == {1}


@pytest.mark.parametrize("kind", ["odd", "real", "none"])
def test_license_places(docs, kind):
    phrases = {t.words: t.label for t in licenses.TEMPLATES if t.base}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for r in docs[kind].collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").translate(lower))
        at = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        want.append((r.doc_id or 0, len(words), len(at), min(at)[0] if at else -1, max(at)[0] if at else -1, ",".join(sorted({x for _, x in at}))))
    got = [(r.doc_id or 0, r.n_words, r.n_base, -1 if r.first_word is None else r.first_word, -1 if r.last_word is None else r.last_word, r.base_labels)
           for r in licenses.license_notices(docs[kind]).collect()]
    assert sorted(got) == sorted(want)


def test_license_text_without_its_name(spark):
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files"
    row = licenses.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.n_base) == ("mit", 0) and 0.5 < row.score < 1


@pytest.mark.parametrize("limit", [300, 20_000, 10 ** 9])
def test_shards_fit(spark, docs, limit):
    hot = spark.range(600).selectExpr("7L as doc_id", "repeat('x', 100) as text")
    for rows in (hot, docs["odd"], docs["real"], docs["none"]):
        got = sharding.shard_rows(rows, limit).collect()
        sizes = {}
        for r in got:
            sizes.setdefault(r.shard, []).append(r.n_bytes)
        names = sorted(sizes)
        assert len(got) == rows.count()
        assert all(sum(x) <= limit or len(x) == 1 for x in sizes.values())
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
        # Only what was too full was split.
        assert all(sum(n for other, own in sizes.items() if other.startswith(name[:-1]) for n in own) > limit for name in names if name)


@pytest.mark.parametrize("kind, limit", [("odd", 3000), ("odd", 10 ** 9), ("real", 500_000)])
def test_written_shards_hold_whole_rows(spark, docs, tmp_out, kind, limit):
    sharding.write_shards(docs[kind], f"{tmp_out}/shards", limit)
    back = sharding.read_shards(spark, f"{tmp_out}/shards")
    assert sorted(map(repr, back.select(docs[kind].columns).collect())) == sorted(map(repr, docs[kind].collect()))
    names = {r.shard for r in back.select("shard").distinct().collect()}
    assert names == {""} if limit == 10 ** 9 else len(names) > 1 and all(set(x) <= {"0", "1"} for x in names)


def test_pieces_of_one_place_are_no_copies():
    pieces = np.array([(5, 1, 1, 0), (5, 1, 1, 0), (5, 2, 1, 0), (6, 1, 1, 9)], copies.PIECE)
    assert copies.later(pieces).tolist() == [False, False, True, False]
    assert copies.shared(pieces).tolist() == [True, True, True, False]
