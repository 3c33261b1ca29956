"""WARC round trip, merge order, reply links and the whole pipeline."""

import hashlib
import random

import corpus_pipeline
from partsflow.llm import quotes, warc
from tests.llm.rows import odd_docs


def test_merge_is_sorted():
    rng = random.Random(4)
    for k in range(9):
        runs = [sorted(rng.randrange(9) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert [runs[r][i] for r, i in warc.merged(runs)] == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark):
    page = "<p>" + "é\r\n\r\nWARC/1.1 " * 200  # a made-up page that looks like a record's end
    rows = [(1, "http://www.A.example/x", page), (5, "https://b.example/", page), (3, None, page), (4, "http://[bad", "short"), (6, "http://a.example/\r\ny", None), (7, "u", "short"), (None, "v", "")]
    pages = spark.createDataFrame([(*r, "2024-01-01T00:00:00Z", 1) for r in rows], "page_id long, url string, html string, captured_at string, original int")
    got = warc.archive_pages(pages).collect()
    keys = [(r.url_key, r.captured_at) for r in got]
    assert keys == sorted(keys)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got}
    for i, _, html in rows:
        raw = (html or "").encode()
        again = i in (1, 3)
        assert found[i] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", 5 if again else None)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_replies_follow_quotes(spark):
    # Turns are made up for this test.
    turns = [(1, 0, "user", "Is the bridge open?\nAsking for Friday."), (1, 1, "user", "Where is the key?"),
             (1, 2, "assistant", "On Monday Ann wrote:\n> is the  bridge open\nYes, all week."),
             (1, 3, "user", "> > Is the bridge open?\n> Yes, all week.\nThanks!"), (1, 4, "user", None), (2, 0, "user", ""), (None, 3, "user", "> x\ny"), (2, 0, "user", "")]
    got = quotes.reply_ordered(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == len(turns)
    own = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in got}
    assert own[1, 2] == ("Yes, all week.", 0, 0, 1)
    assert own[1, 3] == ("Thanks!", 2, 0, 2)
    assert own[1, 4] == (None, 3, 0, 3)
    assert own[1, 1] == ("Where is the key?", 0, 0, 1)
    assert own[None, 3] == ("y", None, 3, 0)


def test_repeated_lines_lead_to_the_latest_message(spark):
    # Made-up turns.
    said = ["Is it open?", "Ask Ann.", "Yes", "Since when?", "Noon.", "And the gate?", "Let me look.", "Well?", "Yes", "Good.", "> Yes\nYes", "> Yes\nThanks"]
    rows = [(1, i, "user", text) for i, text in enumerate(said)]
    got = {r.turn: r.reply_to for r in quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert (got[10], got[11]) == (8, 10)


def test_branching_replies_lead_back_to_their_thread(spark):
    # Made-up messages; each quotes any earlier one, answers the one before it, or comes after a gap and starts a thread.
    rng, rows, expected = random.Random(7), [], {}
    for conv in range(3):
        turn = 0
        for _ in range(120):
            turn += 1 if rng.random() < 0.95 else 2
            earlier = [t for c, t in expected if c == conv]
            source = rng.choice(earlier) if earlier and rng.random() < 0.5 else turn - 1 if turn - 1 in earlier else None
            quote = f"> note {source} of {conv}\n" if source is not None and source != turn - 1 else ""
            rows.append((conv, turn, "user", f"{quote}note {turn} of {conv}"))
            _, thread, depth = expected.get((conv, source), (None, turn, -1))
            expected[conv, turn] = source, thread, depth + 1
    got = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth) for r in got} == expected and len(got) == len(rows)


def test_pipeline_stages_keep_columns(spark, root_small, tmp_out):
    for number, docs in enumerate((odd_docs(spark), odd_docs(spark).limit(0), spark.read.parquet(f"{root_small}/documents.parquet"))):
        first, columns = docs.count(), docs.columns
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, root_small).write.parquet(f"{tmp_out}/{number}-{k}")
            after = spark.read.parquet(f"{tmp_out}/{number}-{k}")
            assert after.count() <= docs.count() and (k == 4 or after.columns == columns)
            docs = after
        assert number != 2 or docs.count() > first / 2
