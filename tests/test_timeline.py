"""Mixed commands in time order against a walk through the log one post at a time."""

import datetime as dt
import glob
import os
import random
import shutil
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.types import StructType

from partsflow.operators.courses import request_courses
from partsflow.operators.ledger import LEDGER_ROW, chain_levels
from partsflow.operators.timeline import Timeline, accepted_movements
from partsflow.plans import commands, replay, streams
from partsflow.sources import read_tables
from partsflow.sources.tables import TABLE_SCHEMAS
from partsflow.streaming import queue
from tests.models import ALLOWED_REQUEST_FILES, FormView, extension, parse_int, strip

TEXT = "%Y-%m-%d %H:%M:%S"


def walk(t):
    """(ledger rows, products, request lines) after the log, as the store would leave them."""
    users = {}
    for u in sorted(t["users"], key=lambda u: u["id"]):
        users.setdefault(u["username"], u["role"])
    products = {p["id"]: dict(p) for p in t["products"]}
    lines = {r["id"]: dict(r) for r in t["request_history"]}
    posts = [(p["posted_at"], p["seq"], p["actor"], p["action"], FormView(p["form"]), p["files"] or []) for p in t["form_posts"]]
    posts.sort(key=lambda p: p[:2])
    batches, ledger, carts = defaultdict(list), [], defaultdict(list)
    for post in posts:
        if post[3] in ("receive", "remove_stock"):
            batches[post[3], post[4]["batch_key"]].append(post)
    receipts, next_id = {}, max(lines, default=0) + 1
    purchase = max((r["purchase_id"] or 0 for r in t["stock_history"]), default=0)

    def move(kind, ref, at, seq, product, change):
        old = products[product]["quantity"]
        products[product]["quantity"] = old + change
        ledger.append((product, kind, ref, at, seq, old, old + change, change))

    def ref(text):
        text = strip(text)
        return int(text) if text and text.isascii() and text.isdigit() else None

    for at, seq, actor, action, form, files in posts:
        admin = users.get(actor) == "admin"
        if action == "user_create" and admin:
            name = strip(form["username"])
            if name and name not in users and form["role"] in ("admin", "viewer") and strip(form["email"]):
                users[name] = form["role"]
        elif action == "edit_product" and admin:
            product, level = parse_int(form["product_id"]), parse_int(form["quantity"])
            if product in products and level is not None:
                products[product] |= {"name": form["name"], "type": form["type"]}
                move("edit", seq, at, seq, product, level - products[product]["quantity"])
        elif action in ("receive", "remove_stock"):
            group = batches[action, form["batch_key"]]
            first = group[0]
            valid = [(p, parse_int(p[4]["product_id"]), parse_int(p[4]["quantity"])) for p in group]
            valid = [(p, i, n) for p, i, n in valid if i in products and n is not None and n > 0]
            first_admin = users.get(first[2]) == "admin"
            if action == "receive":
                key = form["batch_key"]
                if first[1] == seq and first_admin and files and (files[0] or "").lower().endswith(".pdf") and valid:
                    purchase += 1
                    receipts[key] = purchase
                here = [(i, n) for p, i, n in valid if p[1] == seq]
                if key in receipts and here:
                    move("receipt", receipts[key], at, seq, *here[0])
            elif first[1] == seq and first_admin and strip(form["remark"]) and valid:
                takes = defaultdict(int)
                for _, product, n in valid:
                    takes[product] += n
                if all(n <= products[i]["quantity"] for i, n in takes.items()):
                    for product, n in sorted(takes.items()):
                        move("removal", seq, at, seq, product, -n)
        elif action in ("cart_add", "cart_remove", "cart_submit", "logout") and users.get(actor) == "viewer":
            product, n = parse_int(form["product_id"]), parse_int(form["quantity"])
            if action == "cart_add":
                if n is not None and n >= 1 and product in products and form["reason"] and form["drone_number"] and product not in [x[0] for x in carts[actor]]:
                    carts[actor].append((product, n))
            elif action == "cart_remove":
                carts[actor] = [x for x in carts[actor] if x[0] != product]
            else:
                for product, n in carts.pop(actor, []) if action == "cart_submit" else []:
                    lines[next_id] = {"id": next_id, "username": actor, "product_id": product, "product_name": products[product]["name"], "quantity": n, "status": "pending", "requested_at": at.strftime(TEXT),
                                      "used": 0, "remaining": 0, "decided_by": None, "decision_at": None, "comment": None, "total_inclusive": 0.0}
                    next_id += 1
                carts.pop(actor, None)
        elif action in ("approve", "reject", "usage", "return"):
            line = lines.get(ref(form["request_id"]))
            if line is None:
                continue
            price = Decimal(str(products[line["product_id"]]["price"])).quantize(Decimal("0.01"), ROUND_HALF_UP) if line["product_id"] in products else None
            if action == "usage":
                used, rest = parse_int(form["used"]), parse_int(form["remaining"])
                if actor == line["username"] and line["status"] == "approved" and None not in (used, rest) and min(used, rest) >= 0 and used + rest == line["used"] + line["remaining"] != 0:
                    line |= {"used": used, "remaining": rest}
            elif not admin or (action != "reject" and price is None):
                continue
            elif action == "return":
                if line["status"] == "approved" and line["remaining"] > 0:
                    move("return", line["id"], at, seq, line["product_id"], line["remaining"])
                    line |= {"remaining": 0, "total_inclusive": float((price * line["used"] * Decimal("1.18")).quantize(Decimal("0.01"), ROUND_HALF_UP))}
            elif line["status"] == "pending":
                if action == "approve":
                    if products[line["product_id"]]["quantity"] < line["quantity"]:
                        continue
                    move("issue", line["id"], at, seq, line["product_id"], -line["quantity"])
                    line |= {"used": line["quantity"], "remaining": 0,
                             "total_inclusive": float((price * line["quantity"] * Decimal("1.05")).quantize(Decimal("0.01"), ROUND_HALF_UP))}
                else:
                    line["comment"] = strip(form["comment"]) or ""
                line |= {"status": "approved" if action == "approve" else "rejected", "decided_by": actor, "decision_at": at.strftime(TEXT)}
    return sorted(ledger), products, lines


COLUMNS = ["id", "requested_at", "username", "product_id", "product_name", "quantity", "status", "used", "remaining", "decided_by", "decision_at", "comment"]
ROW = ["product_id", "kind", "ref", "posted_at", "seq", "old_quantity", "new_quantity", "change_amount"]


def plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def ledger_of(df):
    return sorted(tuple(r[c] for c in ROW) for r in df.collect())


@pytest.mark.parametrize("which", ["root_small", "root_odd"])
def test_whole_log(spark, request, which):
    root = request.getfixturevalue(which)
    tables = read_tables(spark, root)
    ledger, products, lines = walk({name: plain(tables[name]) for name in ("users", "products", "request_history", "stock_history", "form_posts")})
    assert not any(row[1] in ("issue", "removal") and row[6] < 0 for row in ledger)
    after = replay.replay_tables(spark, root)
    assert {r.id: (r.name, r.type, r.quantity) for r in after["products"].collect()} == {i: (p["name"], p["type"], p["quantity"]) for i, p in products.items()}
    got = plain(after["request_history"])
    assert {r["id"]: [r[c] for c in COLUMNS] for r in got} == {i: [x[c] for c in COLUMNS] for i, x in lines.items()}
    assert all(abs(r["total_inclusive"] - lines[r["id"]]["total_inclusive"]) <= 1e-6 * r["total_inclusive"] + 0.006 for r in got)
    new = after["stock_history"].join(tables["stock_history"], "id", "left_anti")
    assert sorted((r.product_id, r.old_quantity, r.new_quantity, r.change_amount, r.changed_at) for r in new.collect()) == sorted(
        (product, old, level, change, at.strftime(TEXT)) for product, _, _, at, _, old, level, change in ledger)
    assert not new.where("changed_by is null or product_name is null").count()
    submitted = {p["seq"]: len([f for f in p["files"] or [] if extension(f) in ALLOWED_REQUEST_FILES]) for p in plain(tables["form_posts"]) if p["action"] == "cart_submit"}
    lines_of = commands.cart_to_requests(spark, root).collect()
    assert after["attachments"].count() - tables["attachments"].count() == sum(submitted[r.submit_seq] for r in lines_of)


def test_pending_queue_of_the_whole_log(spark, root_small):
    tables = read_tables(spark, root_small)
    _, _, lines = walk({name: plain(tables[name]) for name in ("users", "products", "request_history", "stock_history", "form_posts")})
    got = {r.id for r in streams.stream_pending_queue(spark, root_small).collect()}
    assert got == {i for i, x in lines.items() if x["status"] == "pending"}


def made_up_log(seed):
    """A short contested log, made up for the test: few products with little
    stock, lines approved again after a refusal, parts that come back, and
    accounts and request lines that the log itself makes."""
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    users = [(1, "ada", "admin", "a@x", True), (2, "vic", "viewer", "v@x", True)]
    products = [(i, f"part {i}", "kind", rng.randint(0, 9), 2.5 * i, 5) for i in range(1, 4)]
    requests = [{"id": i, "username": "vic", "product_id": rng.randint(1, 3), "product_name": "old", "quantity": rng.randint(1, 5), "status": rng.choice(["pending"] * 3 + ["approved"]),
                 "used": 0, "remaining": 0, "total_inclusive": 0.0} for i in range(1, 25)]
    for r in requests:
        if r["status"] == "approved":
            r |= {"used": r["quantity"]}
    posts = []
    for seq in range(1, 260):
        action = rng.choice(["approve"] * 6 + ["reject", "usage", "usage", "usage", "return", "return", "return", "receive", "remove_stock", "edit_product", "cart_add", "cart_add", "cart_submit"])
        form = {"product_id": str(rng.randint(1, 3)), "quantity": str(rng.randint(1, 6)), "request_id": str(rng.randint(1, 34)), "batch_key": f"{action}{seq // 6}", "remark": "worn", "name": f"name {seq}",
                "type": "kind", "reason": "PLM", "drone_number": "D1", "location": "hangar"}
        if action == "usage":
            total = rng.choice([r["quantity"] for r in requests if r["id"] == int(form["request_id"])] or [2])
            form["used"] = str(rng.randint(0, total))
            form["remaining"] = str(total - int(form["used"]))
        if seq == 100:
            action, form = "user_create", {"username": "eve", "role": "admin", "email": "e@x"}
        if seq == 120:
            action, form = "user_create", {"username": "max", "role": "admin", "email": "m@x"}
        actor = "vic" if action in ("usage", "cart_add", "cart_submit") else "eve" if seq == 120 else rng.choice(["ada", "ada", "eve", "max"])
        posts.append({"seq": seq, "posted_at": start + dt.timedelta(minutes=rng.choice([seq, seq, seq - 3])), "actor": actor, "action": action, "form": form, "files": ["bill.pdf"]})
    return {"users": [dict(zip(("id", "username", "role", "email", "is_active"), u)) for u in users],
            "products": [dict(zip(("id", "name", "type", "quantity", "price", "reorder_level"), p)) for p in products],
            "request_history": requests, "stock_history": [], "form_posts": posts}


def as_tables(spark, rows):
    def filled(field, row):
        kind = field.dataType
        return {x.name: (row.get(field.name) or {}).get(x.name) for x in kind} if kind.typeName() == "struct" else row.get(field.name)

    kinds = {name: StructType.fromDDL(TABLE_SCHEMAS[name]) for name in rows}
    return {name: spark.createDataFrame([tuple(filled(f, row) for f in kinds[name]) for row in own], kinds[name]) for name, own in rows.items()}


@pytest.mark.parametrize("seed", [1, 3])
def test_contested_stock(spark, seed):
    t = as_tables(spark, made_up_log(seed))
    log = Timeline(t["form_posts"], t["products"], t["users"], t["request_history"])
    courses = request_courses(log.posts, t["products"], log.users, log.requests)
    moves = accepted_movements(log.posts, t["products"], log.users, log.requests, t["stock_history"], courses)
    ledger, _, _ = walk({name: plain(df) for name, df in t.items()})
    assert {row[1] for row in ledger} == {"edit", "issue", "return", "receipt", "removal"}
    assert ledger_of(chain_levels(moves.select(LEDGER_ROW), t["products"])) == ledger


def test_pending_queue_over_files_and_a_restart(spark, tmp_out):
    """One file, a stop, and another one; a decision comes a file before the line that it is on."""
    rows = made_up_log(5)
    posts = rows["form_posts"]
    for p in posts:
        p["posted_at"] = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=p["seq"])
    t = as_tables(spark, rows)
    _, _, lines = walk({name: plain(df) for name, df in t.items()})
    new = [i for i, x in lines.items() if i > 24 and x["status"] == "pending"]
    submitted = next(p["seq"] for p in posts if p["posted_at"].strftime(TEXT) == lines[new[0]]["requested_at"])
    early = posts[-1] | {"seq": 999, "posted_at": dt.datetime(2025, 1, 1) + dt.timedelta(minutes=submitted, seconds=30), "actor": "ada", "action": "reject",
                         "form": {"request_id": str(new[0])}}
    cut = submitted // 6 * 6
    t = as_tables(spark, rows | {"form_posts": posts + [early]})
    _, _, lines = walk({name: plain(df) for name, df in t.items()})
    assert lines[new[0]]["status"] == "rejected"
    parts = [f"seq < {cut} or seq = 999", f"seq >= {cut} and seq <> 999"]
    for number, part in enumerate(parts):
        folder = f"{tmp_out}/written-{number}"
        t["form_posts"].where(part).coalesce(1).write.parquet(folder)
        os.makedirs(f"{tmp_out}/posts", exist_ok=True)
        shutil.copy(glob.glob(f"{folder}/*.parquet")[0], f"{tmp_out}/posts/form_posts-{number}.parquet")
        queue.start_pending_queue(spark, f"{tmp_out}/posts", t["products"], t["users"], t["request_history"], f"{tmp_out}/state", f"{tmp_out}/ckpt")
    got = {r.id: (r.username, r.product_id, r.product_name, r.quantity) for r in queue.pending_queue_table(t["request_history"], f"{tmp_out}/state").collect()}
    assert got == {i: (x["username"], x["product_id"], x["product_name"], x["quantity"]) for i, x in lines.items() if x["status"] == "pending"}
