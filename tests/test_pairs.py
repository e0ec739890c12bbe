"""Keys cut into blocks give each pair once, as uncut ones do."""

from __future__ import annotations

from itertools import combinations

from churnlens.operators import matching
from churnlens.operators.pairs import pairs_sharing_key
from churnlens.sources.tables import Tables


def test_blocks_lose_and_repeat_no_pair(spark):
    rows = [("hot", i) for i in range(40)] + [("pair", 3), ("pair", 50), ("pair", 50), ("one", 7), (None, 1), (None, 2)]
    found = pairs_sharing_key(spark.createDataFrame(rows, "k string, id bigint"), "k", "id", block=6).collect()
    assert sorted(map(tuple, found)) == [*(("hot", a, b) for a, b in combinations(range(40), 2)), ("pair", 3, 50)]


def test_near_equal_names_in_blocks(spark, small_dir):
    accounts = Tables(spark, small_dir).accounts
    shared = accounts.limit(0).unionByName(spark.createDataFrame([(i, "Norvale Ltd" if i % 2 else "Norvales Ltd") for i in range(30)], "customer_id bigint, company_name string"), allowMissingColumns=True)
    pairs = lambda block: sorted(map(tuple, matching.similar_name_accounts(shared, block=block).select("id_1", "id_2", "edit_distance").collect()))
    assert pairs(4) == pairs(1000) == [(a, b, (a + b) % 2) for a, b in combinations(range(30), 2)]


def test_an_underestimated_table_is_not_gathered_on_the_driver(spark, small_dir):
    """Spark expects names to take less room than their many variants do."""
    accounts = Tables(spark, small_dir).accounts
    plan = matching.similar_name_accounts(accounts)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
