"""Feature vectors of the popularity model, on made-up rows worked out by hand."""

from __future__ import annotations

from tracklake.ml import features as FT


def test_vectors_hold_numbers_then_albums_then_artists(spark):
    assert len(FT.NUMERIC_FEATURES) == 6
    numbers = ", ".join(f"{name} double" for name in FT.NUMERIC_FEATURES)
    rows = [("s1", 50, 1.0, 0.0, 2.0, 0.0, 0.0, 3.0, 3, 2, 2, 1), ("s2", 0, *[0.0] * 6, 3, 2, 0, 0), ("s3", 7, *[0.0] * 5, 0.5, 3, 2, 1, 0)]
    coded = spark.createDataFrame(rows, f"song_id string, popularity int, {numbers}, album_levels int, artist_levels int, album_code int, artist_code int")
    got = {r.song_id: tuple(r)[1:] for r in FT.ml_assemble(coded).collect()}
    # Six numbers, two of three albums and one of two artists: the first level of each has no place.
    assert got == {"s1": (50.0, 9, [0, 2, 5, 7, 8], [1.0, 2.0, 3.0, 1.0, 1.0]), "s2": (0.0, 9, [], []), "s3": (7.0, 9, [5, 6], [0.5, 1.0])}
