"""The ten dashboard views as SQL over ``song``, ``album`` and ``artist``.

They return the rows of the functions of the same names in
:mod:`tracklake.operators.views`, and are planned like them: both sides of a join are
combined before it, with their numbers of copies, so repeated keys do not multiply.
``{as_of}`` stands for the day from which new songs are counted back.
"""

from __future__ import annotations

_POOL_COUNTS = """
WITH triples AS (SELECT DISTINCT song_id, popularity, artist_id FROM song),
pool AS (
    SELECT song_id FROM triples
    ORDER BY popularity DESC NULLS FIRST, song_id NULLS LAST, artist_id NULLS LAST LIMIT 50),
credits AS (
    SELECT artist_id, count(*) AS triples FROM triples
    WHERE song_id IN (SELECT song_id FROM pool) AND artist_id IS NOT NULL GROUP BY artist_id),
names AS (SELECT artist_id, artist_name, count(*) AS copies FROM artist GROUP BY artist_id, artist_name)
SELECT artist_name, sum(triples * copies) AS song_count
FROM credits JOIN names USING (artist_id) GROUP BY artist_name
"""

VIEW_SQL = {
    "top_5_artists_view": _POOL_COUNTS + "ORDER BY song_count DESC, artist_name NULLS LAST LIMIT 5",
    "bottom_5_artists_view": _POOL_COUNTS + "ORDER BY song_count, artist_name NULLS LAST LIMIT 5",
    "album_performance_comparison": """
SELECT album_id, album_name, total_popularity
FROM (SELECT DISTINCT album_id, name AS album_name FROM album)
JOIN (SELECT album_id, CAST(sum(DISTINCT popularity) AS BIGINT) AS total_popularity FROM song GROUP BY album_id) USING (album_id)
ORDER BY total_popularity DESC NULLS FIRST, album_id, album_name NULLS LAST
""",
    "album_release_periods": """
SELECT release_month, CAST(sum(DISTINCT popularity) AS BIGINT) AS total_popularity
FROM (SELECT DISTINCT album_id, trunc(release_date, 'MM') AS release_month FROM album)
JOIN (SELECT DISTINCT album_id, popularity FROM song) USING (album_id)
GROUP BY release_month ORDER BY release_month NULLS LAST
""",
    "listener_engagement_heatmap": """
SELECT day_of_week, total_popularity
FROM (SELECT dayofweek(song_added) AS place, date_format(song_added, 'EEEE') AS day_of_week,
             CAST(sum(popularity) AS BIGINT) AS total_popularity FROM song GROUP BY 1, 2)
ORDER BY place NULLS LAST
""",
    "artist_contributions": """
SELECT artist_name, count(DISTINCT song_id) AS song_count
FROM (SELECT DISTINCT artist_id, song_id FROM song) JOIN (SELECT DISTINCT artist_id, artist_name FROM artist) USING (artist_id)
GROUP BY artist_name ORDER BY song_count DESC, artist_name NULLS LAST
""",
    "song_duration_analysis": """
SELECT CAST(floor(duration_ms / 60000) AS BIGINT) AS duration_minutes, count(song_id) AS song_count
FROM song GROUP BY 1 ORDER BY 1 NULLS LAST
""",
    "new_vs_old_songs_performance": """
SELECT CASE WHEN song_added >= date_sub({as_of}, 20) THEN 'New' ELSE 'Old' END AS song_category,
       avg(popularity) AS avg_popularity, count(DISTINCT song_id) AS song_count
FROM song GROUP BY 1 ORDER BY 1
""",
    "top_albums_by_total_tracks": """
SELECT DISTINCT album_id, name AS album_name, total_tracks FROM album
ORDER BY total_tracks DESC NULLS FIRST, album_id NULLS LAST, album_name NULLS LAST
""",
    "top_bottom_artists": """
WITH facts AS (
    SELECT artist_id, album_id, sum(popularity) AS score, count(popularity) AS scores, sum(duration_ms) AS length, count(duration_ms) AS lengths
    FROM song GROUP BY artist_id, album_id),
albums AS (SELECT album_id, total_tracks, count(*) AS copies FROM album GROUP BY album_id, total_tracks),
names AS (SELECT artist_id, artist_name, count(*) AS copies FROM artist GROUP BY artist_id, artist_name),
pairs AS (
    SELECT artist_name, total_tracks, score, scores, length, lengths, CAST(albums.copies * names.copies AS DECIMAL(38, 0)) AS copies
    FROM facts JOIN albums USING (album_id) JOIN names USING (artist_id)),
metrics AS (
    SELECT artist_name,
           CAST(sum(score * copies) AS DOUBLE) / CAST(sum(scores * copies) AS DOUBLE) AS avg_popularity_score,
           CAST(sum(length * copies) AS DOUBLE) / CAST(sum(lengths * copies) AS DOUBLE) / 60000D AS avg_song_duration_min,
           CAST(sum(DISTINCT total_tracks) AS BIGINT) AS total_tracks_in_album
    FROM pairs GROUP BY artist_name)
SELECT * FROM (
    (SELECT * FROM metrics ORDER BY avg_popularity_score DESC NULLS FIRST, artist_name NULLS LAST LIMIT 5)
    UNION (SELECT * FROM metrics ORDER BY avg_popularity_score NULLS LAST, artist_name DESC NULLS FIRST LIMIT 5))
ORDER BY avg_popularity_score DESC NULLS FIRST, artist_name NULLS LAST
""",
}
