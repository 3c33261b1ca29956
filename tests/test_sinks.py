"""Written outputs read back as written."""

import csv
import glob
import json
import os

from partsflow.functions.text import safe_filename
from partsflow.operators import forms
from partsflow.plans import commands, requests, spend
from partsflow.sources import read_table


def _csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as fh:
            rows.extend(list(csv.reader(fh)))
    return rows


def test_spend_budget_csv_round_trip(spark, root_small, tmp_out):
    spend.write_spend_budget(spark, root_small, f"{tmp_out}/b")
    rows = _csv_rows(f"{tmp_out}/b/spend_budget")
    body = [r for r in rows if r != ["name", "total_used", "total_issued", "gst_spend", "total_spend"]]
    want = spend.spend_budget_report(spark, root_small).orderBy("name").collect()
    assert [r[0] for r in body] == [w.name for w in want]
    assert [r[4] for r in body] == [f"{w.total_spend:.2f}" for w in want]


def test_pending_feed_json_lines(spark, root_small, tmp_out):
    requests.write_pending_feed(spark, root_small, f"{tmp_out}/f")
    lines = [json.loads(x) for p in glob.glob(f"{tmp_out}/f/part-*.json") for x in open(p, encoding="utf-8")]
    assert len(lines) == read_table(spark, root_small, "request_history").filter("status = 'pending'").count()
    assert all("sub_reason" in x and "requested_at" in x for x in lines)


def test_safe_filename(spark):
    # Made-up upload names for the test.
    names = ["prop crack 491.jpg", "../../etc/passwd", "Ünïcödé näme.PDF", "  .hidden_.png", "a/b\\\\c.docx", None]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(safe_filename("n")).collect()]
    assert got == ["prop_crack_491.jpg", "etc_passwd", "Unicode_name.PDF", "hidden_.png", "a_b_c.docx", None]


def test_cart_attachments_pair_every_file_with_every_line(spark, root_small):
    posts, users, products, reqs = (read_table(spark, root_small, n) for n in
                                    ("form_posts", "users", "products", "request_history"))
    lines = forms.cart_to_requests(posts, users, products, reqs)
    files = forms.cart_attachments(lines, posts)
    expected = sum(r.file_count for r in lines.collect())
    assert files.count() == expected
    assert files.filter("stored_path NOT LIKE concat(cast(request_id AS STRING), '/%')").count() == 0
    commands.cart_to_requests(spark, root_small)


def test_append_comments_writes_rows_files_and_markers(spark, root_small, tmp_out):
    commands.write_append_comments(spark, root_small, f"{tmp_out}/c")
    written = spark.read.parquet(f"{tmp_out}/c/request_comments")
    stored_before = read_table(spark, root_small, "request_comments")
    appended = commands.append_comments(spark, root_small)
    assert written.count() == stored_before.count() + appended.count()
    assert written.select("id").distinct().count() == written.count()
    files = spark.read.parquet(f"{tmp_out}/c/comment_attachments")
    assert files.count() <= appended.agg({"file_count": "sum"}).first()[0]
    assert files.filter("stored_path NOT LIKE 'comments/%'").count() == 0
    marks = spark.read.parquet(f"{tmp_out}/c/discussion_read")
    assert marks.select("request_id", "username").distinct().count() == marks.count()


def test_deep_pages_match_shallow_ones(spark, root_small):
    from partsflow.operators.listings import newest_first, paginate
    rows = read_table(spark, root_small, "request_history").select("id", "requested_at")
    top_k = paginate(rows, newest_first(), 3, 75).select("serial", "id").collect()
    ranked = paginate(rows, newest_first(), 3, 75, top_k_limit=10).select("serial", "id").collect()
    assert sorted(top_k) == sorted(ranked) and len(top_k) == 75
    assert paginate(rows, newest_first(), 10 ** 6, 75, top_k_limit=10).count() == 0


def test_conformed_tables_and_quarantine(spark, root_odd, tmp_out):
    from partsflow.plans import upkeep
    upkeep.write_conformed_tables(spark, root_odd, f"{tmp_out}/conf")
    req = spark.read.parquet(f"{tmp_out}/conf/request_history")
    raw = read_table(spark, root_odd, "request_history")
    assert req.count() == raw.count()
    assert dict(req.dtypes)["requested_at"] == "timestamp_ntz"
    assert dict(req.dtypes)["total_inclusive"] == "decimal(18,2)"
    bad = spark.read.parquet(f"{tmp_out}/conf/time_quarantine")
    assert bad.filter("table_name = 'request_history' AND column_name = 'requested_at'").count() == \
        req.filter("NOT time_ok").count()
    led = spark.read.parquet(f"{tmp_out}/conf/stock_history")
    assert led.count() == read_table(spark, root_odd, "stock_history").count()
