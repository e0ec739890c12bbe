"""Duplicate-account matching against all-pairs comparisons done in plain Python.

Similar names are checked against normalising every company name and
comparing every two accounts with a textbook edit distance; clusters against
a union-find over every link of the three pair reports.  Both run on the
small and odd table sets, plus a built table of near-copies and hot keys.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pandas as pd
import pytest
import regex

from churnlens import jobs
from churnlens.operators.graph import connected_components
from churnlens.operators.matching import consolidation_links, names_sharing_a_piece, similar_name_accounts
from churnlens.sources.tables import SCHEMAS

# Legal-form words dropped from the end of a normalised company name.
SUFFIXES = {"inc", "incorporated", "llc", "ltd", "limited", "gmbh", "co", "corp", "corporation", "sa", "plc"}


def normalize(name: str) -> str:
    s = regex.sub(r"[^\p{L}\p{Nd} ]", "", name.lower())
    words = s.split()
    while words and words[-1] in SUFFIXES:
        words.pop()
    return " ".join(words)


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_similar(accounts: pd.DataFrame, edits: int = 1) -> set[tuple[int, int, int]]:
    rows = [(int(r.customer_id), normalize(r.company_name)) for r in accounts.itertuples()]
    rows = [(i, n) for i, n in rows if n]
    out = set()
    for (i, a), (j, b) in itertools.combinations(rows, 2):
        if abs(len(a) - len(b)) > edits:
            continue
        d = edit_distance(a, b)
        if d <= edits:
            out.add((min(i, j), max(i, j), d))
    return out


def union_find_clusters(edges) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in members.values() for x in m}


@pytest.fixture(scope="module")
def built_dir(spark, tmp_path_factory):
    """Near-copies, suffixes, accents, punctuation-only names and one hot e-mail domain (made up for the test)."""
    names = [
        "Acme Corp", "ACME, Inc.", "Acme Co", "Acmee", "Acm", "Bcme", "Zinc", "Zinc Inc", "Café Bleu", "Cafe Bleu",
        "Cafés Bleu", "!!!", "Inc", "Globex  Limited", "globex", "Globe", "Initech GmbH", "Initech", "Inítech",
        "Umbrella", "Umbrela", "Umbrellas", "Vandelay Industries", "Vandelay Industries Co Inc",
    ]
    rows = []
    for i, name in enumerate(names, start=1):
        email = "x@hot.example" if i % 2 == 0 else f"owner{i}@own{i % 5}.example"
        contact = "Pat Lee" if i % 7 == 0 else f"Person {i}"
        rows.append((i, name, contact, email, "software", "organic", dt.date(2023, 1, 1), "free", False, 5))
    folder = tmp_path_factory.mktemp("names")
    spark.createDataFrame(rows, SCHEMAS["accounts"]).write.parquet(f"{folder}/accounts.parquet")
    members = [(100 + i, i, "shared@consult.example" if i in (3, 20) else f"m{i}@x.example", "owner",
                dt.datetime(2023, 1, 1)) for i in range(1, len(names) + 1)]
    spark.createDataFrame(members, SCHEMAS["team_members"]).write.parquet(f"{folder}/team_members.parquet")
    return str(folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "built_dir"])
def test_similar_names_equal_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    accounts = pd.read_parquet(f"{data_dir}/accounts.parquet")
    got = jobs.similar_name_accounts(spark, data_dir).toPandas()
    got_set = {(int(r.id_1), int(r.id_2), int(r.edit_distance)) for r in got.itertuples()}
    assert len(got_set) == len(got)
    assert got_set == brute_similar(accounts)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_names_within_more_edits_equal_all_pairs(spark, built_dir, edits):
    accounts = spark.read.parquet(f"{built_dir}/accounts.parquet")
    got = similar_name_accounts(accounts, edits).collect()
    assert {(r.id_1, r.id_2, r.edit_distance) for r in got} == brute_similar(accounts.toPandas(), edits)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_pieces_miss_no_pair(spark, edits):
    """Names of few different characters, from one character to twelve, made up for the test."""
    rng = random.Random(edits)
    names = sorted({"".join(rng.choices("aabé ", k=rng.randint(1, 12))) for _ in range(250)})
    got = names_sharing_a_piece(spark.createDataFrame([(name,) for name in names], "norm string"), edits).collect()
    expected = {(a, b) for a, b in itertools.combinations(names, 2) if abs(len(a) - len(b)) <= edits and edit_distance(a, b) <= edits}
    assert {(r.name_1, r.name_2) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "built_dir"])
def test_clusters_equal_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    links = []
    for name in ("duplicate_accounts", "same_contact_accounts", "similar_name_accounts"):
        pairs = getattr(jobs, name)(spark, data_dir).select("id_1", "id_2").collect()
        links += [(r["id_1"], r["id_2"]) for r in pairs]
    accounts = pd.read_parquet(f"{data_dir}/accounts.parquet")
    brute_links = {(a, b) for a, b, _ in brute_similar(accounts)}
    assert brute_links <= set(links)
    expected = union_find_clusters(links)
    got = jobs.duplicate_account_clusters(spark, data_dir).toPandas()
    assert len(got) == len(expected)
    actual = {int(r.customer_id): (int(r.cluster_id), int(r.cluster_size)) for r in got.itertuples()}
    assert actual == expected
    assert all(size >= 2 for _, size in actual.values())


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(400).selectExpr("id as src", "id + 1 as dst")
    assert {r["label"] for r in connected_components(edges).collect()} == {0}


def links(spark):
    """Links of companies made up for this test, with a repeated row, missing values and a missing id."""
    companies = [
        (1, "Acme", "Ann", "a@acme.test"), (2, "Zenith", "Ann", "b@acme.test"), (2, "Zenith", "Ann", "b@acme.test"), (None, "Acme", "Ann", "c@acme.test"),
        (3, "Boltwork", "Bob", "x@bolt.test"), (4, "Boltworks", "Cy", "y@bolt.test"), (5, "Boltwork", None, None), (6, "Dune", "Dan", "d@gmail.com"), (7, "Dune", "Eve", "e@gmail.com"),
    ]
    members = [(6, "same@person.test"), (7, "same@person.test"), (7, "same@person.test"), (5, None), (4, "only@here.test"), (99, "only@here.test"), (None, "only@here.test")]
    return consolidation_links(
        spark.createDataFrame(companies, "customer_id long, company_name string, contact_name string, contact_email string"), spark.createDataFrame(members, "customer_id long, email string")
    )


def test_accounts_are_linked_by_two_signals(spark):
    assert {(r["node"], r["label"]) for r in connected_components(links(spark)).collect()} == {(1, 1), (2, 1), (3, 3), (4, 3), (6, 6), (7, 6)}


def test_only_names_of_accounts_that_share_a_signal_are_compared(spark):
    """Names are joined to the shared signals before a generator spreads them into their variants."""
    plan = links(spark)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    spread = [i for i, line in enumerate(plan) if line.lstrip(" :+-").startswith("Generate")]
    assert spread
    for i in spread:
        below = itertools.takewhile(lambda k: depth[k] > depth[i], range(i + 1, len(plan)))
        assert any("Join Inner, (customer_id" in plan[k] for k in below)
