"""Active patients and hourly encounters of the feed: in one run or several, the same as plain loops over all events."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carepulse.plans import jobs

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
START = dt.datetime(2021, 1, 17, tzinfo=dt.timezone.utc)


def active(events):
    """(patient, last, number) from all events."""
    unique = {e["event_id"]: e for e in events}.values()
    now, mine = max(e["ts"] for e in unique), defaultdict(list)
    for e in unique:
        if now - e["ts"] < DAY:
            mine[e["patient"]].append(e["ts"])
    return sorted((p, max(t), len(t)) for p, t in mine.items())


def hours(events):
    """(hour, on time, late) from all events in order of arrival."""
    unique = sorted({e["event_id"]: e for e in events}.values(), key=lambda e: e["received"])
    on_time, late, latest, waiting, newest = Counter(), Counter(), None, None, None
    for e in unique:
        if e["received"] != newest:
            latest, newest = waiting, e["received"]
        if e["kind"] == "encounter":
            hour = e["ts"].replace(minute=0, second=0, microsecond=0)
            (late if latest and latest - (hour + HOUR) >= DAY else on_time)[hour] += 1
        waiting = max(e["ts"], waiting or e["ts"])
    return sorted((h, on_time[h], late[h]) for h in on_time | late)


def deliver(folder, name, events):
    os.makedirs(f"{folder}/live_events.parquet", exist_ok=True)
    columns = {"event_id": pa.int64(), "ts": pa.timestamp("us", "UTC"), "kind": pa.string(), "patient": pa.string(), "organization": pa.string(),
               "condition": pa.string(), "received": pa.timestamp("us", "UTC")}
    pq.write_table(pa.Table.from_pylist(events, pa.schema(columns.items())), f"{folder}/live_events.parquet/{name}.parquet")


def collected(df):
    return sorted(tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect())


def made_up():
    """Events around the limits: exactly a day old, late arrivals, equal arrivals, replays."""
    rows = [  # (minutes of ts, minutes of arrival, patient)
        (0, 1, "a"), (60, 61, "a"), (60, 61, "b"), (61, 62, "c"), (1439, 1440, "d"), (1500, 1501, "a"), (59, 1501, "late"), (0, 1501, "x"),
        (0, 1502, "late"), (1439, 1502, "late"), (1500, 1503, "b"), (3000, 3001, "e"), (1560, 3001, "exactly"), (1561, 3002, "just"), (30, 3003, "e")]
    events = [{"event_id": i, "ts": START + dt.timedelta(minutes=ts), "received": START + dt.timedelta(minutes=at), "patient": p, "kind": "encounter" if i % 4 else "diagnosis"}
              for i, (ts, at, p) in enumerate(rows)]
    return events


@pytest.mark.parametrize("cuts", [[], [1, 6, 7, 8, 12, 13]])
def test_runs_in_parts_with_replays_change_nothing(spark, scratch, cuts):
    events, edges = made_up(), [0, *cuts, len(made_up())]
    for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        deliver(scratch, f"part{n}", events[a:b] + events[max(0, a - 2): a + 1])
        assert collected(jobs.live_active_patients(spark, scratch)) == active(events[:b])
        assert collected(jobs.hourly_encounters(spark, scratch)) == hours(events[:b])
    assert any(late for _, _, late in hours(events))
    assert collected(jobs.hourly_encounters(spark, scratch)) == hours(events)


def test_active_patients_in_a_session_with_the_default_state_store(spark, scratch):
    session, name = spark.newSession(), "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session.conf.set(name, default)
    deliver(scratch, "all", made_up())
    assert collected(jobs.live_active_patients(session, scratch)) == active(made_up())
    assert session.conf.get(name) == default


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed(spark, data_root, folder):
    events = pq.read_table(f"{data_root}/{folder}/live_events.parquet").to_pylist()
    path = f"{data_root}/{folder}"
    assert collected(jobs.live_active_patients(spark, path)) == active(events)
    got = collected(jobs.hourly_encounters(spark, path))
    assert got == hours(events)
    days = Counter()
    for hour, on_time, late in got:
        days[hour.date()] += on_time + late
    assert days == {r.day: r.encounters for r in jobs.daily_encounters(spark, path).where("organization is null").collect()}
