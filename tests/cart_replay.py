"""A plain-Python replay of the cart log, one event at a time.

It states the cart rules as directly as possible, to check the
distributed fold against.
"""

from __future__ import annotations

from collections import OrderedDict
from datetime import timedelta

ACTIONS = {"add", "remove", "checkout", "touch"}


def valid_rows(rows):
    seen = set()
    out = []
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        if r["user_id"] is None or r["action"] not in ACTIONS:
            continue
        if r["action"] in ("add", "remove") and r["product_id"] is None:
            continue
        out.append(r)
    return out


def replay(rows, products=None, as_of=None, ttl=timedelta(days=7)):
    """Return (carts, orders): carts as {(user, product): (qty, pos)}, orders as rows."""
    if as_of is None and rows:
        as_of = max(r["ts"] for r in rows)
    valid = [r for r in valid_rows(rows) if as_of is None or r["ts"] <= as_of]
    by_user = {}
    for r in valid:
        by_user.setdefault(r["user_id"], []).append(r)
    carts, orders = {}, []
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["ts"], r["event_id"]))
        cart: OrderedDict = OrderedDict()
        last = None
        for e in evs:
            if last is not None and e["ts"] - last >= ttl:
                cart.clear()
            a = e["action"]
            if a == "add":
                cart[e["product_id"]] = cart.get(e["product_id"], 0) + 1
            elif a == "remove":
                cart.pop(e["product_id"], None)
            elif a == "checkout":
                if cart and (products is None or all(p in products for p in cart)):
                    for pos, (p, q) in enumerate(cart.items()):
                        orders.append((e["event_id"], user, p, q, pos))
                cart.clear()
            last = e["ts"]
        if last is not None and as_of - last < ttl:
            for pos, (p, q) in enumerate(cart.items()):
                carts[(user, p)] = (q, pos)
    return carts, orders
