"""Sequential reference models of the form-log rules, one command at a time.

They read the same Parquet tables with DuckDB and replay the log in order
in plain Python, as the store would have, to check the Spark jobs.
"""

from __future__ import annotations

import re
from collections import defaultdict

from tests.compare import duck_views

WS = " \t\n\r\f\x0b"
ALLOWED_REQUEST_FILES = {"png", "jpg", "jpeg", "pdf", "docx"}


def strip(v):
    return None if v is None else v.strip(WS)


def parse_int(v):
    if v is None:
        return None
    t = v.strip(WS)
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    return int(t)


def extension(name):
    if name is None or "." not in name:
        return None
    return name.rsplit(".", 1)[1].lower()


class FormView(dict):
    """A form whose missing fields (or missing form) read as None."""

    def __init__(self, form):
        super().__init__(form or {})

    def __getitem__(self, key):
        return self.get(key)


def load(root: str):
    con = duck_views(root)
    try:
        users = con.execute("SELECT id, username, role, email, is_active FROM users ORDER BY id").fetchall()
        products = con.execute("SELECT id, name, quantity FROM products").fetchall()
        posts = [(seq, at, actor, action, FormView(form), files) for seq, at, actor, action, form, files in
                 con.execute("SELECT seq, posted_at, actor, action, form, files FROM form_posts "
                             "ORDER BY posted_at, seq").fetchall()]
        max_req = con.execute("SELECT coalesce(max(id), 0) FROM request_history").fetchone()[0]
    finally:
        con.close()
    accounts = {}
    for uid, name, role, email, active in users:
        accounts.setdefault(name, {"id": uid, "role": role, "email": email, "is_active": active})
    return accounts, {p[0]: (p[1], p[2]) for p in products}, posts, max_req


def removals(root: str):
    accounts, products, posts, _ = load(root)
    batches = defaultdict(list)
    order = []
    for p in posts:
        if p[3] != "remove_stock":
            continue
        key = p[4]["batch_key"]
        if key not in batches:
            order.append(key)
        batches[key].append(p)
    stock = {pid: q for pid, (_, q) in products.items()}
    out = {}
    for key in order:
        first = batches[key][0]
        lines = []
        for p in batches[key]:
            q = parse_int(p[4]["quantity"])
            pid = parse_int(p[4]["product_id"])
            if q is not None and q > 0 and pid in products:
                lines.append((pid, q))
        role = accounts.get(first[2], {}).get("role")
        if role != "admin":
            reason = "not_admin"
        elif (strip(first[4]["remark"]) or "") == "":
            reason = "no_remark"
        elif not lines:
            reason = "no_lines"
        else:
            totals = defaultdict(int)
            for pid, q in lines:
                totals[pid] += q
            if any(t > stock[pid] for pid, t in totals.items()):
                reason = "overdrawn"
            else:
                reason = None
                for pid, t in totals.items():
                    stock[pid] -= t
        out[key] = (reason is None, reason, len(lines), sum(q for _, q in lines))
    return out


def user_changes(root: str):
    accounts, _, posts, _ = load(root)
    current = {k: dict(v) for k, v in accounts.items()}
    changed, created = set(), set()
    for seq, _, actor, action, form, _ in posts:
        if action not in ("user_create", "user_email", "user_activate", "user_deactivate"):
            continue
        if accounts.get(actor, {}).get("role") != "admin":
            continue
        name = strip(form["username"])
        email = strip(form["email"])
        if action == "user_create":
            if name and name not in current and form["role"] in ("admin", "viewer") and email:
                current[name] = {"role": form["role"], "email": email, "is_active": True}
                created.add(name)
                changed.add(name)
        elif name in current:
            if action == "user_email":
                if email:
                    current[name]["email"] = email
                    changed.add(name)
            elif action == "user_activate":
                current[name]["is_active"] = True
                changed.add(name)
            elif actor != name:
                current[name]["is_active"] = False
                changed.add(name)
    return {n: (current[n]["role"], current[n]["email"], current[n]["is_active"], n in created)
            for n in changed}


def carts(root: str):
    accounts, products, posts, max_req = load(root)
    open_carts = defaultdict(list)
    submitted = []
    for seq, at, actor, action, form, files in posts:
        if action not in ("cart_add", "cart_remove", "cart_submit", "logout"):
            continue
        if accounts.get(actor, {}).get("role") != "viewer":
            continue
        cart = open_carts[actor]
        if action == "cart_add":
            q = parse_int(form["quantity"])
            pid = parse_int(form["product_id"])
            if q is None or q < 1 or pid not in products:
                continue
            if not form["reason"] or not form["drone_number"]:
                continue
            if any(line["product_id"] == pid for line in cart):
                continue
            cart.append({"product_id": pid, "quantity": q, "reason": form["reason"],
                         "sub_reason": form["sub_reason"], "drone_number": form["drone_number"]})
        elif action == "cart_remove":
            pid = parse_int(form["product_id"])
            open_carts[actor] = [line for line in cart if line["product_id"] != pid]
        elif action == "logout":
            open_carts[actor] = []
        else:
            if cart:
                n_files = sum(1 for f in (files or []) if extension(f) in ALLOWED_REQUEST_FILES)
                for i, line in enumerate(cart, 1):
                    submitted.append((seq, i, actor, line["product_id"], products[line["product_id"]][0],
                                      line["quantity"], line["reason"], line["sub_reason"],
                                      line["drone_number"], "pending", at.strftime("%Y-%m-%d %H:%M:%S"),
                                      n_files))
            open_carts[actor] = []
    remaining = {(actor, line["product_id"]): (i, line["quantity"], line["reason"], line["sub_reason"],
                                               line["drone_number"])
                 for actor, cart in open_carts.items() for i, line in enumerate(cart, 1)}
    return submitted, remaining, max_req
