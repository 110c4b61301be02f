from __future__ import annotations

from kassabok.operators.versions import table_diff
from kassabok.plans import ledger_jobs


def test_lists_every_difference_and_no_more(spark):
    old = {i: (f"name {i}", None if i % 3 else i) for i in range(0, 5000, 7)}
    new = dict(old)
    del new[7], new[4900]
    new |= {3: ("new", 1), 10**12: (None, None), 14: ("Name 14", None), 21: (None, None), 28: ("name 28", 28)}
    tables = [
        spark.createDataFrame([(i, *row) for i, row in rows.items()], "id long, title string, amount long").repartition(n)
        for rows, n in ((old, 3), (new, 5))
    ]
    added, removed = {(3, "added", ()), (10**12, "added", ())}, {(7, "removed", ()), (4900, "removed", ())}
    changed = {(14, "changed", ("title",)), (21, "changed", ("amount", "title")), (28, "changed", ("amount",))}
    for range_ids in (1, 100, 1 << 20):
        got = [(r.id, r.change, tuple(r.changed_columns)) for r in table_diff(*tables, range_ids=range_ids).collect()]
        assert set(got) == added | removed | changed and len(got) == 7
    back = {(r.id, r.change) for r in table_diff(*tables[::-1]).collect()}
    assert back == {(3, "removed"), (10**12, "removed"), (7, "added"), (4900, "added"), (14, "changed"), (21, "changed"), (28, "changed")}


def test_a_ledger_equals_itself(spark, small_root):
    assert ledger_jobs.ledger_version_diff(spark, small_root, small_root).isEmpty()


def test_rows_move_once_where_most_ranges_differ(spark):
    old, new = (spark.range(1000).selectExpr("id", f"id + {n} AS amount") for n in (0, 1))
    found = table_diff(old, new, range_ids=10)
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.where("change = 'changed'").count() == 1000
