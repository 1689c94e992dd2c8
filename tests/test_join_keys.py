"""Undeclared keys between tables, against a brute-force search."""

from __future__ import annotations

from collections import Counter

from fleetlens.operators import join_keys
from fleetlens.operators.join_keys import SORTS, find_join_keys
from fleetlens.plans.profiling import ORDER_TABLES
from fleetlens.sources.readers import read_table


def brute_force(tables) -> set[tuple]:
    columns = {}
    for table, df in tables.items():
        rows = df.collect()
        for name, kind in df.dtypes:
            sort = next((s for s, kinds in SORTS.items() if kind in kinds), None)
            if sort:
                columns[table, name] = sort, [r[name] for r in rows]
    found = set()
    for target, (sort, values) in columns.items():
        if not values or None in values or len(set(values)) < len(values):
            continue
        keys = set(values)
        for source, (other, cells) in columns.items():
            counts = Counter(v for v in cells if v is not None)
            shared = keys & counts.keys()
            if sort == other and source[0] != target[0] and shared:
                found.add((*source, *target, counts.total(), sum(n for v, n in counts.items() if v not in keys),
                           len(counts), len(shared), len(keys)))
    return found


def assert_found(tables) -> set[tuple]:
    rows = [tuple(r) for r in find_join_keys(tables).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(tables)
    return set(rows)


def test_order_tables(spark, data_root):
    found = assert_found({t: read_table(spark, f"{data_root}/sf0.001", t) for t in ORDER_TABLES})
    assert any(r[:4] == ("orders", "o_custkey", "customer", "c_custkey") for r in found)


def test_repeated_and_missing_values(spark, odd):
    assert_found({t: read_table(spark, odd, t) for t in ORDER_TABLES})


def test_nulls_widths_case_and_empty_tables(spark):
    tables = {
        "parents": spark.createDataFrame([(1, "a"), (2, "B"), (3, None)], "id int, code string"),
        "children": spark.createDataFrame([(1, "a"), (1, "b"), (9, "B "), (None, None)], "parent long, `a.code` string"),
        "nobody": spark.createDataFrame([], "id int, code string"),
    }
    # "code" holds a NULL and "parent" a repeat, so neither is a target
    assert assert_found(tables) == {("children", "parent", "parents", "id", 3, 1, 2, 1, 3)}


def test_tasks_of_the_join_grow_with_the_values(spark, monkeypatch):
    monkeypatch.setattr(join_keys, "VALUES_PER_TASK", 100)
    tables = {"parents": spark.range(1000), "children": spark.range(500, 2500).selectExpr("id % 1500 AS parent")}
    assert assert_found(tables) == {("children", "parent", "parents", "id", 2000, 500, 1500, 1000, 1000)}
    plan = find_join_keys(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 26), REPARTITION_BY_NUM") == 2  # 2500 values, 100 a task
