"""Brand resolution against a comparison of every client with every plan key, very long keys among them."""

from __future__ import annotations

import random

from adrecon.plans.conform import brand_resolution


def test_same_as_comparing_all_keys(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("AB") for _ in range(draw.randint(1, 7)))
    keys = sorted({word() for _ in range(40)}) + ["A" * 1500, "B" * 30 + "ABABABA" + "A" * 900, ""]
    clients = [(f"client {i}", word()) for i in range(60)] + [("long", "B" * 25 + "ABABABA" + "A" * 900), ("blank", ""), (None, "AB")]
    want = set()
    for client, key in clients:
        if client and key:
            exact = [p for p in keys if p == key]
            want |= {(client, key, p, "exact" if exact else "contains") for p in exact or keys if p and (p in key or key in p)}
    found = brand_resolution(spark.createDataFrame(clients, "client string, client_key string"),
                             spark.createDataFrame([(k,) for k in keys] + [(None,)], "plan_key string")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
