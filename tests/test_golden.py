"""Hand-derived cases on small tables built by the tests.

The first case is a company of 12 accounts and 9 activity documents whose
cleaning result, chi-square test and segment counts were worked out by hand.
The others pin single rules: id spellings, time formats, duplicate keys,
NPS range, the empty contingency table and the segment thresholds.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.operators import segments
from churnlens.plans.output import job_root
from churnlens.sources import documents
from churnlens.sources.tables import SCHEMAS

# Accounts and events invented for the test: (customer_id, tier, churned).
ACCOUNTS = [
    (21, "starter", False), (22, "starter", False), (23, "free", False), (24, "professional", False),
    (25, "enterprise", True), (26, "free", True), (27, "free", True), (28, "starter", True),
    (29, "professional", True), (30, "free", True), (31, "enterprise", False), (32, "starter", False),
]
# (id key, id value, raw timestamp, event type, feature)
EVENTS = [
    ("customer_id", 21, "2025-02-03T08:00:00.000Z", "feature_click", "sso_integration"),
    ("customer_id", "22", "2025-02-04 09:15:00", "feature_click", "sso_integration"),
    ("customerId", "23", "02/05/2025 10:30:00", "feature_click", "sso_integration"),
    ("customer_id", 24, "2025-02-06T11:45:00.000+02:00", "feature_click", "sso_integration"),
    ("customer_id", 25, "2025-02-07 12:00:00", "feature_click", "sso_integration"),
    ("customer_id", 31, "2025-02-08 13:00:00", "login", None),
    # The same click again, in another format: one event.
    ("customerId", "21", "2025-02-03 08:00:00", "feature_click", "sso_integration"),
    # No such account.
    ("customer_id", 99, "2025-02-09 14:00:00", "export", None),
    # No account at all.
    ("customer_id", "n/a", "2025-02-10 15:00:00", "share", None),
]


def _account_rows(accounts):
    return [
        (cid, f"Company {cid}", f"Contact {cid}", f"c{cid}@example{cid}.test", "software", "organic",
         dt.date(2023, 1, 1), tier, churned, 8)
        for cid, tier, churned in accounts
    ]


def _doc_rows(docs):
    received = dt.datetime(2025, 6, 30)
    return [(i + 1, received, "web", d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]


def write_tables(spark, folder, accounts, docs):
    spark.createDataFrame(_account_rows(accounts), SCHEMAS["accounts"]).coalesce(1).write.parquet(
        f"{folder}/accounts.parquet")
    spark.createDataFrame(_doc_rows(docs), SCHEMAS["activity_logs"]).coalesce(1).write.parquet(
        f"{folder}/activity_logs.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def mock_dir(spark, tmp_path_factory):
    docs = []
    for i, (key, cid, ts, etype, feature) in enumerate(EVENTS):
        doc = {"member_id": 100 + i, key: cid, "timestamp": ts, "event_type": etype}
        if feature is not None:
            doc["feature"] = feature
        docs.append(doc)
    return write_tables(spark, tmp_path_factory.mktemp("mock"), ACCOUNTS, docs)


def test_small_company_cleaning(spark, mock_dir):
    merged = jobs.clean_and_merge_events(spark, mock_dir).toPandas()
    assert sorted(merged["customer_id"]) == [21, 22, 23, 24, 25, 31]
    assert list(merged.loc[merged["feature"] == "general", "customer_id"]) == [31]
    day = merged.loc[merged["customer_id"] == 23, "ts"].iloc[0]
    assert (day.month, day.day) == (2, 5)
    root = job_root(spark, mock_dir, "clean_and_merge_events")
    assert spark.read.parquet(f"{root}/merged_events").count() == 6
    audit = spark.read.parquet(f"{root}/cleaning_audit").first().asDict()
    assert (audit["orphan_events"], audit["duplicate_events"], audit["merged_events"]) == (1, 1, 6)
    assert audit["input_customers"] == 12


def test_small_company_chi_square(spark, mock_dir):
    """Used: 1 churned, 4 retained; unused: 5 and 2.  (|1*2 - 4*5| - 6)^2 * 12 / (5*7*6*6) = 48/35."""
    r = jobs.feature_churn_test(spark, mock_dir).first().asDict()
    assert (r["n_used_churned"], r["n_used_retained"], r["n_unused_churned"], r["n_unused_retained"]) == (1, 4, 5, 2)
    assert r["dof"] == 1
    assert r["chi2"] == pytest.approx(48 / 35, abs=5e-5)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(24 / 35)), abs=5e-5)
    assert r["min_expected"] == pytest.approx(2.5, abs=5e-5)
    assert r["reject_null"] is False


def test_small_company_segments(spark, mock_dir):
    dist = {r["segment"]: r["customers"] for r in jobs.segment_distribution(spark, mock_dir).collect()}
    assert dist == {"Casual Users": 5, "Churned": 6, "Dormant / At Risk": 1}


def test_nobody_used_the_feature(spark, tmp_path):
    docs = [{"customer_id": 22, "timestamp": "2024-03-01T00:00:00.000Z", "event_type": "login"}]
    folder = write_tables(spark, tmp_path, ACCOUNTS[:4], docs)
    r = jobs.feature_churn_test(spark, folder).first().asDict()
    assert (r["chi2"], r["dof"], r["p_value"]) == (0.0, 0, 1.0)
    assert r["reject_null"] is False


def _typed(spark, docs):
    raw = spark.createDataFrame(_doc_rows(docs), SCHEMAS["activity_logs"])
    return documents.type_activity(raw).orderBy("log_seq").collect()


def test_id_spellings_and_coercion(spark):
    rows = _typed(spark, [
        {"userId": 1, "userID": 2, "customer_id": 7, "timestamp": "2024-01-01 00:00:00"},
        {"customer_id": "abc", "customerId": "3", "timestamp": "2024-01-01 00:00:00"},
        {"customerId": "3.7", "timestamp": "2024-01-01 00:00:00"},
        {"customer_id": 1234.5, "timestamp": "2024-01-01 00:00:00"},
        {"customer_id": "1234.0", "timestamp": "2024-01-01 00:00:00"},
        {"customer_id": "NaN", "timestamp": "2024-01-01 00:00:00"},
        "not json at all",
        {"customer_id": "1.99999999999", "timestamp": "2024-01-01 00:00:00"},
    ])
    assert rows[0]["member_id"] == 1
    assert [r["customer_id"] for r in rows] == [7, None, 3, 1234, 1234, None, None, 1]
    assert rows[6]["parse_ok"] is False


def test_time_formats(spark):
    rows = _typed(spark, [
        {"timestamp": "2024-05-05T00:56:31.000+05:30"},
        {"timestamp": "2024-05-05T00:56:31.000Z"},
        {"timestamp": "06/12/2024 13:27:31"},
        {"timestamp": "2024-06-12 13:27:31"},
        {"timestamp": {"$date": "2024-06-12T13:27:31.000Z"}},
        {"timestamp": "13:27:31"},
        {"timestamp": "yesterday"},
    ])
    ts = [r["ts"] for r in rows]
    utc = dt.timezone.utc
    as_utc = [t.replace(tzinfo=utc) if t is not None and t.tzinfo is None else t for t in ts]
    assert as_utc[0] == dt.datetime(2024, 5, 4, 19, 26, 31, tzinfo=utc)
    assert as_utc[1] == dt.datetime(2024, 5, 5, 0, 56, 31, tzinfo=utc)
    assert as_utc[2] == as_utc[3] == as_utc[4] == dt.datetime(2024, 6, 12, 13, 27, 31, tzinfo=utc)
    assert ts[5] is None and ts[6] is None


def test_first_of_a_duplicate_key_is_kept(spark, tmp_path):
    docs = [
        {"customer_id": 22, "timestamp": "2024-03-01T10:00:00.000Z", "event_type": "feature_click", "feature": "a"},
        {"customerId": "22", "timestamp": "2024-03-01 10:00:00", "event_type": "feature_click", "feature": "b"},
        {"customer_id": 22, "timestamp": "2024-03-01T10:00:01.000Z", "event_type": "feature_click", "feature": "c"},
    ]
    folder = write_tables(spark, tmp_path, ACCOUNTS[:4], docs)
    rows = jobs.dedupe_events(spark, folder).orderBy("log_seq").collect()
    assert [(r["log_seq"], r["feature"]) for r in rows] == [(1, "a"), (3, "c")]


def test_nps_range(spark, tmp_path):
    accounts = [(1, "free", False), (2, "free", False), (3, "free", False), (4, "free", False)]
    rows = _account_rows(accounts)
    rows = [r[:-1] + (nps,) for r, nps in zip(rows, (-1, 0, 10, 11))]
    spark.createDataFrame(rows, SCHEMAS["accounts"]).write.parquet(f"{tmp_path}/accounts.parquet")
    got = {r["customer_id"]: r["nps_score"] for r in jobs.null_out_of_range_nps(spark, str(tmp_path)).collect()}
    assert got == {1: None, 2: 0, 3: 10, 4: None}


def test_segment_thresholds(spark):
    rows = [(False, 6, 3), (False, 5, 3), (False, 6, 2), (False, 1, 1), (False, 0, 0), (True, 9, 9)]
    df = spark.createDataFrame(rows, "churned boolean, events long, features long")
    got = [r[0] for r in df.select(segments.segment_rule(F.col("churned"), F.col("events"), F.col("features")))
           .collect()]
    assert got == ["Power Users", "Core Users", "Core Users", "Casual Users", "Dormant / At Risk", "Churned"]


def test_unreadable_documents_are_kept_with_a_reason(spark, tmp_path):
    docs = [{"customer_id": 22, "timestamp": "2025-03-01 00:00:00", "event_type": "login"}, "junk", {"timestamp": "noon"}]
    folder = write_tables(spark, tmp_path, ACCOUNTS[:4], docs)
    for _ in range(2):
        assert [r["log_seq"] for r in jobs.ingest_activity_logs(spark, folder).collect()] == [1]
        written = spark.read.parquet(job_root(spark, folder, "ingest_activity_logs"))
        assert {(r["log_seq"], r["status"]) for r in written.collect()} == {
            (1, "ok"), (2, "not_a_json_object"), (3, "unreadable_timestamp")}


def test_absurd_durations_do_not_stop_a_report(spark, tmp_path):
    docs = [{"member_id": i, "customer_id": 22, "timestamp": "2025-06-20 00:00:00", "event_type": "login",
             "subscription_tier": "free", "session_duration_sec": d} for i, d in enumerate([60, 1e20, 1e40, "1e400"])]
    folder = write_tables(spark, tmp_path, ACCOUNTS[:4], docs)
    top = {r["user_id"]: r["engagement_score"] for r in jobs.top_engaged_users(spark, folder).collect()}
    assert top == {0: 51.0, 1: 50.0, 2: 50.0, 3: 50.0}
    assert jobs.session_percentiles(spark, folder).count() == 1
