"""Alerts and prompts from streams equal plain Python over the whole table, whatever the order, batches and restarts."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnlens import jobs
from churnlens.operators.alerts import ticket_surges
from churnlens.sources.tables import Tables
from churnlens.streaming import alerts, dormancy

DAY = dt.timedelta(days=1)


def expected_alerts(tickets: list[tuple]) -> set[tuple]:
    """``(ticket, customer, time, count)`` by counting each ticket's window."""
    own, found = defaultdict(set), set()
    for ticket, customer, at in tickets:
        own[customer].add((at, ticket))
    for customer, rows in own.items():
        before = 0
        for at, ticket in sorted(rows):
            count = sum(at - 30 * DAY <= other and (other, number) <= (at, ticket) for other, number in rows)
            if count >= 4 > before:
                found.add((ticket, customer, at, count))
            before = count
    return found


@pytest.fixture(scope="module")
def tickets() -> list[tuple]:
    """Tickets invented for the test: bursts, equal times, windows that end to the second, and one customer with most of them."""
    rng, start = random.Random(6), dt.datetime(2025, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, 4, 5]), start + rng.choice([rng.randint(0, 200) * DAY, dt.timedelta(hours=rng.randint(0, 4800)), rng.randint(0, 6) * 30 * DAY])) for _ in range(220)]
    rows += [(9, start + days * DAY) for days in (0, 10, 20, 30, 31, 60, 61, 90)] + [(8, start)] * 9
    return [(ticket, customer, at) for ticket, (customer, at) in enumerate(rows)]


def store(folder, name: str, rows: list[tuple]) -> None:
    utc = pa.timestamp("us", "UTC")
    columns = {"ticket_id": pa.int64(), "customer_id": pa.int64(), "created_at": utc}
    table = {column: pa.array(values, kind) for (column, kind), values in zip(columns.items(), zip(*rows))}
    pq.write_table(pa.table(table), folder / name)
    time.sleep(0.02)


def result(df) -> set[tuple]:
    rows = df.collect()
    assert len({r.ticket_id for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_surges_equal_counting_each_window(spark, tickets):
    df = spark.createDataFrame(tickets, "ticket_id bigint, customer_id bigint, created_at timestamp")
    assert result(ticket_surges(df)) == expected_alerts(tickets)
    assert len(expected_alerts(tickets)) > 10


@pytest.mark.parametrize("files, at_once", [(7, 1), (5, 3)])
def test_late_tickets_move_alerts(spark, tmp_path, tickets, files, at_once):
    source, out = tmp_path / "tickets", str(tmp_path / "out")
    source.mkdir()
    rows = random.Random(files).sample(tickets, len(tickets))
    rows += rows[:20]  # sent again
    for i in range(files):
        store(source, f"part-{i}.parquet", rows[i::files])
        if i == 2:  # stops here, and goes on later
            seen = [row for part in range(3) for row in rows[part::files]]
            assert result(alerts.ticket_alert_stream(spark, str(source), out, at_once)) == expected_alerts(seen)
    assert result(alerts.ticket_alert_stream(spark, str(source), out, at_once)) == expected_alerts(tickets)
    assert result(alerts.ticket_alert_stream(spark, str(source), out, at_once)) == expected_alerts(tickets)


def expected_prompts(spark, data_dir: str) -> dict[int, tuple]:
    first, invited = {}, {}
    for r in sorted(jobs.typed_onboarding(spark, data_dir).where("member_id is not null").collect(), key=lambda r: r.log_seq):
        if r.event_type == "first_project":
            first.setdefault(r.member_id, r)
        elif r.event_type == "invited_teammate":
            invited.setdefault(r.member_id, r.log_seq)
    accounts = defaultdict(lambda: None)
    for r in sorted(Tables(spark, data_dir).team_members.collect(), key=lambda r: -(r.customer_id or 0)):
        accounts[r.member_id] = r.customer_id
    return {member: (accounts[member], r.log_seq, r.received_at, r.ts) for member, r in first.items() if invited.get(member, r.log_seq + 1) > r.log_seq}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_a_prompt_is_final_over_batches_and_restarts(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    source, members = tmp_path / "steps", Tables(spark, data_dir).team_members
    source.mkdir()
    steps = pq.read_table(f"{data_dir}/onboarding_logs.parquet").sort_by("log_seq")
    part, made = -(-len(steps) // 5), []
    for i in range(5):
        pq.write_table(steps.slice(i * part, part), source / f"part-{i}.parquet")
        time.sleep(0.02)
        if i in (1, 4):
            rows = alerts.invite_prompt_stream(spark, str(source), members, str(tmp_path / "out"), 1 + i // 4).collect()
            made.append({r.member_id: tuple(r)[1:] for r in rows})
            assert len(made[-1]) == len(rows)
    assert made[0].items() <= made[1].items() and made[0]
    assert made[1] == expected_prompts(spark, data_dir)


def expected_silences(spark, data_dir: str) -> set[tuple]:
    """``(customer, microseconds of its last sign)`` by looking at each sign's next."""
    day, start, stop = 86_400_000_000, 1_719_792_000_000_000, 1_751_328_000_000_000  # 2024-07-01 and 2025-07-01
    signs = {}
    for a in Tables(spark, data_dir).accounts.where("not churned").selectExpr("customer_id", "unix_date(signup_date) as day").collect():
        signs[a.customer_id] = {max(start, a.day * day)}
    for e in jobs.typed_activity(spark, data_dir).selectExpr("customer_id", "unix_micros(received_at) as at").collect():
        if e.customer_id in signs and min(signs[e.customer_id]) <= e.at < stop:
            signs[e.customer_id].add(e.at)
    return {(c, at) for c, own in signs.items() for at in own if at + 30 * day <= stop and not any(at < other < at + 30 * day for other in own)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_each_silence_alerts_once_over_batches_and_restarts(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    source, accounts = tmp_path / "logs", Tables(spark, data_dir).accounts
    source.mkdir()
    logs = pq.read_table(f"{data_dir}/activity_logs.parquet").sort_by("received_at")
    part = -(-len(logs) // 5)
    for i in range(5):
        pq.write_table(logs.slice(i * part, part), source / f"part-{i}.parquet")
        time.sleep(0.02)
        if i in (1, 4):
            found = dormancy.dormancy_alert_stream(spark, str(source), accounts, str(tmp_path / "out"), 1 + i // 4)
    rows = found.selectExpr("customer_id", "unix_micros(silent_since) as since", "unix_micros(alert_at) as at").collect()
    assert rows and all(r.at - r.since == 30 * 86_400_000_000 for r in rows)
    assert sorted((r.customer_id, r.since) for r in rows) == sorted(expected_silences(spark, data_dir))
    raised = spark.read.parquet(str(tmp_path / "out/table/alerts"))  # most are due before the last document
    assert raised.count() > len(rows) / 2


def test_one_row_of_each_member_reaches_the_state():
    """Made-up steps of three members over several batches."""
    rows = pa.table({"member_id": [5, 7, 5, 7, 7, 9], "log_seq": [30, 20, 10, 50, 40, 60]})
    found = pa.Table.from_batches(alerts.first_steps(iter(rows.to_batches(max_chunksize=2)), least=3))
    assert found.to_pydict() == {"member_id": [5, 7, 9], "log_seq": [10, 20, 60]}
    assert list(alerts.first_steps(iter([]))) == []
