"""Score changes between runs and repeated staged files, on rows worked out by hand."""

from __future__ import annotations

from tracklake.operators.drift import popularity_drift, stage_duplicate_files


def test_popularity_drift(spark):
    song = spark.createDataFrame([("r1", "a", 10), ("r1", "a", 12), ("r1", "b", 5), ("r2", "a", 15), ("r2", "b", None), ("r3", "c", 1)],
                                 "snapshot_id string, song_id string, popularity int")
    got = sorted(tuple(r) for r in popularity_drift(song).collect())
    assert got == [("r1", None, 0, None), ("r2", "r1", 1, 3.0), ("r3", "r2", 0, None)]


def test_stage_duplicate_files(spark):
    files = {"c": (["h", "x"], 2), "b": (["h", "x"], 1), "a": (["h", "x"], 2), "d": (["h", "x", "y"], 3), "e": (["x", "h"], 4)}
    rows = [(name, k, line, at) for name, (lines, at) in files.items() for k, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows + rows[:1], "file_name string, line_no int, line string, staged_at int")
    assert sorted(tuple(r) for r in stage_duplicate_files(lines).collect()) == [("a", "b", 2), ("c", "b", 2)]
