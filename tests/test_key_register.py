"""Keys that stay valid when new values arrive, early ones included."""

from __future__ import annotations

import datetime

from etoile.plans.key_register import REGISTER, update_register
from etoile.sinks.store import TableStore


def test_loads_one_by_one_or_together_give_the_same_keys(spark, tmp_path):
    jan, feb = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    loads = [
        [("t", "2023-05-01", None), ("t", None, None), ("e", "B", None), ("e", "B", None)],
        [("t", "2023-01-01", jan), ("t", "2023-05-01", jan), ("e", "a", jan), ("e", "É", jan)],
        [("t", "2023-03-01", feb), ("e", "A", feb), ("e", "a", feb)],
    ]
    frames = [spark.createDataFrame(rows, "dimension string, valeur string, mois date") for rows in loads]
    store = TableStore(spark, f"{tmp_path}/each")
    seen = set()
    for frame in frames:
        found = {tuple(r) for r in update_register(store, frame).collect()}
        assert seen <= found  # no key changes
        seen = found
    want = {("t", 1, "2023-05-01", None), ("t", 2, None, None), ("t", 3, "2023-01-01", jan), ("t", 4, "2023-03-01", feb)}
    want |= {("e", 1, "B", None), ("e", 2, "a", jan), ("e", 3, "É", jan), ("e", 4, "A", feb)}
    assert seen == want
    version = store.current_path(REGISTER)
    assert {tuple(r) for r in update_register(store, frames[2].unionByName(frames[0])).collect()} == want
    assert store.current_path(REGISTER) == version
    together = TableStore(spark, f"{tmp_path}/together")
    update_register(together, frames[0])
    assert {tuple(r) for r in update_register(together, frames[1].unionByName(frames[2])).collect()} == want
