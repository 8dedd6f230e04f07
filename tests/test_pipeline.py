"""Files and jobs: landing, staging, loading, rerun safety and error policies."""

from __future__ import annotations

import json

import pytest

import oracle
from tracklake import schemas, tables
from tracklake.plans import dashboard as DB
from tracklake.sources import files, warehouse


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_rejects_reasons(spark, scratch):
    # Made-up staged files with one failure of each kind.
    head = ",".join(schemas.STAGED_HEADERS["songs"])
    name = "transformed_data/songs_data/songs_transformed_2025-01-01 00_00_00.000001.csv"
    text = [head,
            "s1,ok,1000,u,5,2025-01-01 04:00:00+00:00,b,a",
            head,
            "s2,short,1000",
            ",noid,1000,u,5,2025-01-01,b,a",
            "s3,badint,3:05,u,5,2025-01-01,b,a",
            "s4,baddate,1000,u,5,2025-02-30,b,a"]
    lines = spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(text)],
                                  "file_name string, line_no int, line string")
    got = {r.line_no: r.reason for r in warehouse.load_rejects(lines).collect()}
    assert got == {3: "stray_header", 4: "field_count", 5: "missing_id", 6: "bad_integer",
                   7: "bad_date"}


def test_dashboard_refresh_replaces(spark, data_root, scratch):
    tabs = tables.warehouse(spark, f"{data_root}/sf0.001")
    first = dict(_sorted(DB.dashboard_refresh(tabs, f"{scratch}/dash", as_of="2026-02-01")))
    second = dict(_sorted(DB.dashboard_refresh(tabs, f"{scratch}/dash", as_of="2026-02-01")))
    assert first == second and set(first) == set(DB.VIEW_NAMES)


def _response(snapshot: str, pos: int, ids: list[str]) -> tuple:
    """A made-up playlist response with one item per track id."""
    items = [{"added_at": "2025-01-01T00:00:00Z", "track": {
        "id": i, "name": f"Line\nbreak, \"{i}\"", "duration_ms": 1000, "popularity": 5,
        "album": {"id": f"b{i}", "name": "B", "release_date": "2024", "total_tracks": 3},
        "artists": [{"id": "a", "name": "A"}]}} for i in ids]
    return snapshot, pos, f"list {pos}", json.dumps({"items": items, "total": len(ids)})


def test_many_files_take_few_calls_each(spark, scratch, monkeypatch):
    lines = spark.range(400).selectExpr("concat('folder/', id % 200, '.csv') name", "string(id) line", "id")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = type(client).send_command
    monkeypatch.setattr(type(client), "send_command", lambda self, command, *a, **k: calls.append(command[:1]) or send(self, command, *a, **k))
    assert len(files.write_named_files(lines, "name", "line", "id", scratch)) == 200
    assert calls.count("c") < 200 * 5
    assert sorted(r.value for r in spark.read.text(f"{scratch}/folder").collect()) == sorted(map(str, range(400)))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_published_views_equal_the_queries(spark, data_root, sf):
    folder, as_of = f"{data_root}/{sf}", "2026-02-20"
    counts = dict(_sorted(DB.bi_view_publish(spark, DB.file_queries(tables.warehouse_paths(folder)), as_of)))
    for view, build in DB.view_builders(as_of).items():
        rows, want = (oracle.spark_rows(df) for df in (spark.table(view), build(tables.warehouse(spark, folder))))
        assert rows == want and counts[view] == len(rows), view
