"""Incremental and streaming jobs end where the batch reports end.

The activity documents of the small table set are split, in arrival order,
into several files or ``log_seq`` ranges.  Whatever the split, after stops,
restarts and repeated batches, the incremental table equals the batch report
over the whole table, and no row is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens import jobs
from churnlens.operators.segments import customer_features
from churnlens.plans import upsert
from churnlens.sources.tables import Tables
from churnlens.streaming import activity as activity_stream
from churnlens.streaming import usage as usage_stream
from frames import assert_same_rows


def split_source(small_dir: str, table: str, folder, parts: int) -> str:
    """Write ``table`` as ``parts`` files in ``log_seq`` order, each written after the previous one."""
    t = pq.read_table(f"{small_dir}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("log_seq", "ascending")]))
    step = -(-t.num_rows // parts)
    folder.mkdir()
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), folder / f"part-{i:03d}.parquet")
        time.sleep(0.05)
    return str(folder)


def rows_of(df, order: str = "log_seq"):
    return df.toPandas().sort_values(order).reset_index(drop=True)


def test_upsert_in_batches_equals_batch_cleaning(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    table = upsert.MergedEventTable(spark, str(tmp_path / "merged"))
    table.apply_batch(t.activity_logs, t.accounts, 1, 500)
    # A new table object over the same folder resumes after the committed range.
    table = upsert.MergedEventTable(spark, str(tmp_path / "merged"))
    table.apply_all(t.activity_logs, t.accounts, 350)
    assert table.apply_batch(t.activity_logs, t.accounts, 1, 800) == 0
    expected = jobs.clean_and_merge_events(spark, small_dir)
    actual = table.read()
    assert actual.columns == expected.columns
    assert_same_rows(rows_of(actual), rows_of(expected))


def test_upsert_batch_size_does_not_matter(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    one = upsert.MergedEventTable(spark, str(tmp_path / "one"))
    one.apply_all(t.activity_logs, t.accounts, 10**9)
    many = upsert.MergedEventTable(spark, str(tmp_path / "many"))
    many.apply_all(t.activity_logs, t.accounts, 97)
    assert_same_rows(rows_of(one.read()), rows_of(many.read()))


@pytest.mark.parametrize("split", ["by date", "at random"])
def test_feature_upsert_over_split_inputs_equals_batch(spark, small_dir, tmp_path, split):
    t = Tables(spark, small_dir)
    table = upsert.CustomerFeatureTable(spark, str(tmp_path / "features"))
    if split == "by date":
        early = {"accounts": F.col("signup_date") < "2024-01-01", "subscriptions": F.col("start_date") < "2025-01-01",
                 "billing_invoices": F.col("issued_at") < "2025-01-01"}
    else:
        early = {name: F.xxhash64(key) % 2 == 0 for name, key in (
            ("accounts", "customer_id"), ("subscriptions", "subscription_id"), ("billing_invoices", "invoice_id"))}
    half = t.activity_logs.agg(F.percentile_approx("log_seq", 0.5)).first()[0]
    table.run(*(getattr(t, name).where(rows) for name, rows in early.items()), t.activity_logs.where(F.col("log_seq") <= half))
    table.run(t.accounts, t.subscriptions, t.billing_invoices, t.activity_logs)
    assert table.run(t.accounts, t.subscriptions, t.billing_invoices, t.activity_logs) == 0
    expected = jobs.customer_features(spark, small_dir)
    actual = table.read().select(*expected.columns)
    assert_same_rows(rows_of(actual, "customer_id"), rows_of(expected, "customer_id"))


def test_a_small_change_rewrites_its_own_buckets(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    root, table = tmp_path / "features", upsert.CustomerFeatureTable(spark, str(tmp_path / "features"))
    inputs = [t.subscriptions, t.billing_invoices, t.activity_logs]
    table.run(t.accounts, *inputs)
    before = {path: path.stat().st_mtime_ns for path in root.glob("features/bucket=*/*.parquet")}
    few = F.col("customer_id") % 37 == 5
    renamed = t.accounts.withColumn("company_name", F.when(few, "Renamed").otherwise(F.col("company_name")))
    changed = renamed.where(few).count()
    assert 0 < changed < 10 and table.run(renamed, *inputs) == changed
    after = {path: path.stat().st_mtime_ns for path in root.glob("features/bucket=*/*.parquet")}
    assert 0 < len({path.parent for path in before.keys() - after.keys()}) <= changed
    expected = customer_features(renamed, *inputs[:2], jobs.merged_events(spark, small_dir))
    assert_same_rows(rows_of(table.read(), "customer_id"), rows_of(expected, "customer_id"))


def test_tables_without_rows_give_none(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    empty = [df.limit(0) for df in (t.accounts, t.subscriptions, t.billing_invoices, t.activity_logs)]
    features = upsert.CustomerFeatureTable(spark, str(tmp_path / "features"))
    assert features.run(*empty) == 0 and features.run(*empty) == 0
    assert features.read().collect() == [] and features.read().columns == jobs.customer_features(spark, small_dir).columns
    events = upsert.MergedEventTable(spark, str(tmp_path / "events"))
    events.apply_all(empty[3], empty[0])
    assert events.read().collect() == []


def test_a_damaged_log_is_not_taken_for_a_missing_one(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_bytes(b"not a table")  # damaged on purpose
    with pytest.raises(Exception):
        upsert.MergedEventTable(spark, str(tmp_path)).last_applied()


def test_upsert_refuses_a_gap(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    table = upsert.MergedEventTable(spark, str(tmp_path / "merged"))
    table.apply_batch(t.activity_logs, t.accounts, 1, 50)
    with pytest.raises(ValueError):
        table.apply_batch(t.activity_logs, t.accounts, 100, 150)


def test_one_event_in_the_future_shuts_no_others_out(spark, tmp_path):
    # Clicks invented for the test; the second file holds one dated 2035.
    folder = tmp_path / "clicks"
    folder.mkdir()
    for i, days in enumerate([["2025-06-02"], ["2035-01-01"], ["2025-06-03", "2025-06-02"]]):
        rows = [{"log_seq": 10 * i + j, "received_at": dt.datetime(2025, 6, 30), "source": "web", "doc": json.dumps(
            {"member_id": i, "timestamp": f"{day} 12:00:00", "event_type": "feature_click", "feature": "search"})}
            for j, day in enumerate(days)]
        schema = pa.schema([("log_seq", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("source", pa.string()), ("doc", pa.string())])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"part-{i}.parquet")
        time.sleep(0.05)
    got = usage_stream.feature_dau_stream(spark, str(folder), str(tmp_path / "dau"), max_files_per_trigger=1)
    assert {(str(r["day"]), r["daily_active_users"]) for r in got.collect()} == {
        ("2025-06-02", 2), ("2025-06-03", 1), ("2035-01-01", 1)}


def test_funnel_without_a_known_step_is_a_row_of_zeros(spark, tmp_path):
    folder = tmp_path / "steps"
    folder.mkdir()
    # A document invented for the test.
    doc = json.dumps({"member_id": 5, "timestamp": "2025-06-02 12:00:00", "event_type": "tour_skipped"})
    schema = pa.schema([("log_seq", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("doc", pa.string())])
    pq.write_table(pa.Table.from_pylist([{"log_seq": 1, "received_at": dt.datetime(2025, 6, 30), "doc": doc}], schema), folder / "part-0.parquet")
    got = usage_stream.onboarding_funnel_stream(spark, str(folder), str(tmp_path / "funnel")).collect()
    assert len(got) == 1 and got[0]["stage_1_signup"] == 0


@pytest.fixture(scope="module")
def activity_parts(small_dir, tmp_path_factory):
    return split_source(small_dir, "activity_logs", tmp_path_factory.mktemp("src") / "activity", 4)


def test_streaming_ingest_equals_batch_dedupe_and_survives_restart(spark, small_dir, activity_parts, tmp_path):
    out = str(tmp_path / "ingest")
    first = activity_stream.ingest_activity_stream(spark, activity_parts, out, max_files_per_trigger=1)
    first_rows = rows_of(first)
    again = rows_of(activity_stream.ingest_activity_stream(spark, activity_parts, out, max_files_per_trigger=1))
    assert_same_rows(again, first_rows)
    expected = jobs.dedupe_events(spark, small_dir)
    assert first_rows["log_seq"].is_unique
    assert sorted(first_rows["log_seq"]) == sorted(r[0] for r in expected.select("log_seq").collect())


def test_streaming_feature_dau_equals_batch(spark, small_dir, activity_parts, tmp_path):
    got = usage_stream.feature_dau_stream(spark, activity_parts, str(tmp_path / "dau"), max_files_per_trigger=1)
    expected = jobs.feature_dau(spark, small_dir)
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())


def test_streaming_funnel_equals_batch(spark, small_dir, tmp_path):
    parts = split_source(small_dir, "onboarding_logs", tmp_path / "onboarding", 3)
    out = str(tmp_path / "funnel")
    got = usage_stream.onboarding_funnel_stream(spark, parts, out, max_files_per_trigger=1)
    expected = jobs.onboarding_funnel(spark, small_dir)
    assert_same_rows(got.toPandas(), expected.toPandas())
    again = usage_stream.onboarding_funnel_stream(spark, parts, out, max_files_per_trigger=1)
    assert_same_rows(again.toPandas(), expected.toPandas())


def test_csv_export_round_trip(spark, small_dir):
    got = jobs.results_csv_export(spark, small_dir).toPandas()
    dist = jobs.segment_distribution(spark, small_dir).toPandas()
    assert sorted(got["segment"]) == sorted(dist["segment"])
    by_segment = dist.set_index("segment")
    for r in got.itertuples():
        assert int(r.customers) == by_segment.loc[r.segment, "customers"]
        assert r.share_pct == f"{by_segment.loc[r.segment, 'share_pct']:.2f}"
