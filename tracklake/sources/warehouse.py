"""Warehouse tables: creation, validated loads of staged lines, preview and counts.

A warehouse is a folder with one Parquet dataset per table (``song``,
``album``, ``artist``) plus two bookkeeping datasets: ``_rejects`` (failing
staged lines with file, line and reason) and ``_loaded_files`` (one summary
row per staged file name ever loaded).  Loads are plain appends, as in the
warehouse the dashboards were built on: keys are not unique and nothing is
merged.

Every load, from a batch job or a stream, writes its own ``load=<id>`` folder in
each dataset and ends with a marker file ``_commits/<id>``.  Readers take
only loads with a marker, so a load that died half way never shows.  Tables from
before the warehouse can be named when it is created; they are read in place.

Staged lines are validated by position.  The first failing rule gives the
reason: ``stray_header`` (the line repeats the header), ``field_count``,
``missing_id``, ``bad_integer`` and ``bad_date``.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake import schemas
from tracklake.functions.casting import int_ok, strict_int
from tracklake.functions.dates import staged_date, staged_datetime_ok, strict_date_ok
from tracklake.sources.files import create_marker, exists, read_marker
from tracklake.sources.staged_csv import csv_scan, entity_of, parse_lines, snapshot_of

LOADED_FILES = "_loaded_files"
REJECTS = "_rejects"
COMMITS = "_commits"
REJECT_COLUMNS = "file_name string, line_no int, entity string, reason string"
SUMMARY_COLUMNS = ("file_name string, entity string, status string, rows_loaded bigint, "
                   "stray_headers bigint, failed_lines bigint")
DATASETS = schemas.TABLE_SCHEMAS | {REJECTS: REJECT_COLUMNS, LOADED_FILES: SUMMARY_COLUMNS}
#: The load that creates the tables, and how ids of loads start that bring new versions of files.
CREATED, VERSION = "created", "version-"
POLICIES = ("skip_file", "continue", "abort")

# Positions of integer and date fields per staged entity.
_INT_FIELDS = {"songs": [2, 4], "album": [3], "artist": []}
_DATETIME_FIELDS = {"songs": [5], "album": [], "artist": []}
_DATE_FIELDS = {"songs": [], "album": [2], "artist": []}


def _f(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _per_entity(fn) -> Column:
    """CASE over the entity column of ``fn(entity)``."""
    expr = None
    for entity in schemas.ENTITY_TABLE:
        c = fn(entity)
        expr = F.when(F.col("entity") == entity, c) if expr is None else \
            expr.when(F.col("entity") == entity, c)
    return expr


def _all_true(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def reject_reason(parsed: DataFrame, need_ids: bool = True) -> DataFrame:
    """Add ``reason``: the first failing validation rule of each parsed line, or null.

    Without ``need_ids`` a line may have a null in its id column.
    """
    header = _per_entity(lambda e: F.array(*[F.lit(h) for h in schemas.STAGED_HEADERS[e]]))
    width = _per_entity(lambda e: F.lit(len(schemas.STAGED_HEADERS[e])))
    ints_ok = _per_entity(lambda e: _all_true([_f(i).isNull() | int_ok(_f(i))
                                               for i in _INT_FIELDS[e]]))
    dates_ok = _per_entity(lambda e: _all_true(
        [_f(i).isNull() | staged_datetime_ok(_f(i)) for i in _DATETIME_FIELDS[e]]
        + [_f(i).isNull() | strict_date_ok(_f(i)) for i in _DATE_FIELDS[e]]))
    reason = (F.when(F.coalesce(F.col("fields") == header, F.lit(False)), F.lit("stray_header"))
              .when(F.size("fields") != width, F.lit("field_count"))
              .when(F.lit(need_ids) & _f(0).isNull(), F.lit("missing_id"))
              .when(~ints_ok, F.lit("bad_integer"))
              .when(~dates_ok, F.lit("bad_date")))
    return parsed.withColumn("reason", reason)


def load_rejects(lines: DataFrame) -> DataFrame:
    """Staged data lines that fail validation, with file, line, entity and reason."""
    checked = reject_reason(csv_scan(lines).where(F.col("entity") != ""))
    return (checked.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "entity", "reason"))


def typed_rows(checked: DataFrame, entity: str) -> DataFrame:
    """Cast passing lines of one entity by position into the table's declared columns."""
    rows = checked.where((F.col("entity") == entity) & F.col("reason").isNull())
    if entity == "songs":
        cols = [_f(0).alias("song_id"), _f(1).alias("song_name"),
                strict_int(_f(2)).alias("duration_ms"), _f(3).alias("url"),
                strict_int(_f(4)).alias("popularity"), staged_date(_f(5)).alias("song_added"),
                _f(6).alias("album_id"), _f(7).alias("artist_id")]
    elif entity == "album":
        cols = [_f(0).alias("album_id"), _f(1).alias("name"),
                F.when(strict_date_ok(_f(2)), _f(2).try_cast("date")).alias("release_date"),
                strict_int(_f(3)).alias("total_tracks"), _f(4).alias("url")]
    else:
        cols = [_f(0).alias("artist_id"), _f(1).alias("artist_name"),
                _f(2).alias("external_url")]
    return rows.select(*cols, snapshot_of(F.col("file_name")).alias("snapshot_id"),
                       F.col("file_name").alias("source_file"), "line_no")


def file_summary(checked: DataFrame, on_error: str = "skip_file") -> DataFrame:
    """Per staged file: entity, status, rows to load, stray headers and failed lines.

    ``checked`` may hold the files' own header lines (line 1), which count as nothing,
    so that a file without data lines has its row too.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")
    data = F.col("line_no") > 1
    per_file = (checked.groupBy("file_name", "entity")
                .agg(F.count_if(data & (F.col("reason") == "stray_header")).alias("stray_headers"),
                     F.count_if(data & F.col("reason").isNotNull() & (F.col("reason") != "stray_header"))
                     .alias("failed_lines"),
                     F.count_if(data & F.col("reason").isNull()).alias("passing")))
    if on_error == "skip_file":
        status = F.when(F.col("failed_lines") > 0, F.lit("skipped")).otherwise(F.lit("loaded"))
    elif on_error == "continue":
        status = F.lit("loaded")
    else:
        # One row per file, so a global window over the summary is small.
        any_fail = F.max(F.col("failed_lines")).over(Window.partitionBy()) > 0
        status = F.when(any_fail, F.lit("aborted")).otherwise(F.lit("loaded"))
    return (per_file.withColumn("status", status)
            .select("file_name", "entity", "status",
                    F.when(F.col("status") == "loaded", F.col("passing")).otherwise(F.lit(0))
                    .cast("bigint").alias("rows_loaded"),
                    F.col("stray_headers").cast("bigint"), F.col("failed_lines").cast("bigint")))


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def quoted_path(path: str) -> str:
    """A path as SQL reads files from it."""
    return "`" + path.replace("`", "``") + "`"


def create_tables(spark: SparkSession, warehouse: str, existing: dict[str, str] | None = None) -> None:
    """Create empty song, album and artist tables below ``warehouse``, unless they are there.

    ``existing`` names Parquet data from before the warehouse, by table.  Its rows
    belong to the tables from then on; they stay where they are and are not copied.
    """
    marker = f"{table_path(warehouse, COMMITS)}/{CREATED}"
    if exists(spark, marker):
        return
    for dataset, columns in DATASETS.items():
        spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(f"{table_path(warehouse, dataset)}/load={CREATED}")
    create_marker(spark, marker, json.dumps(existing or {}))


def dataset_query(spark: SparkSession, warehouse: str, dataset: str) -> str:
    """SQL for the rows of one dataset, as of the loads finished when it is run.

    Spark lists the files anew for each query that it reads from text, so a view of
    this statement shows later loads without being refreshed.  Where a stream loaded
    several versions of a file, the last one counts.
    """
    columns = DATASETS[dataset]
    names = ", ".join(columns.fieldNames() if isinstance(columns, T.StructType) else [c.split()[0] for c in columns.split(", ")])
    source = "source_file" if dataset in schemas.TABLE_SCHEMAS else "file_name"
    at = {name: quoted_path(table_path(warehouse, name)) for name in (dataset, COMMITS, LOADED_FILES)}
    rows = f"""
    WITH finished AS (SELECT element_at(split(path, '/'), -1) AS load FROM binaryFile.{at[COMMITS]}),
    versions AS (
        SELECT file_name AS versioned, max(load) AS newest FROM parquet.{at[LOADED_FILES]}
        WHERE startswith(load, '{VERSION}') AND load IN (SELECT load FROM finished) GROUP BY file_name)
    SELECT {names} FROM parquet.{at[dataset]} LEFT JOIN versions ON {source} = versioned
    WHERE load IN (SELECT load FROM finished) AND (newest IS NULL OR load = newest)"""
    existing = json.loads(read_marker(spark, f"{table_path(warehouse, COMMITS)}/{CREATED}")).get(dataset)
    return rows + (f" UNION ALL SELECT {names} FROM parquet.{quoted_path(existing)}" if existing else "")


def read_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The three tables, declared and lineage columns, as of the loads finished by now."""
    create_tables(spark, warehouse)
    return {table: spark.sql(dataset_query(spark, warehouse, table)) for table in schemas.TABLE_SCHEMAS}


def loaded_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """One summary row per staged file that was ever loaded or skipped."""
    create_tables(spark, warehouse)
    return spark.sql(dataset_query(spark, warehouse, LOADED_FILES))


def load_staged_lines(lines: DataFrame, warehouse: str, on_error: str = "skip_file",
                      loaded_at: Column | None = None, load_id: str | None = None,
                      need_ids: bool = True, version: bool = False) -> DataFrame:
    """Validate staged lines and append passing rows to the warehouse tables.

    Files already recorded in ``_loaded_files`` are left out, so each file
    name loads at most once across runs; equal content under two names loads
    twice.  Returns the ledger rows of the input's files.

    A stream gives each micro-batch its own ``load_id``.  A replayed batch then
    rewrites its unfinished load, or does nothing if that load was finished.  With
    ``version`` the files are newer versions: their rows take the place of those that
    files of the same names brought before.  Ids of such loads must rise.
    """
    spark = lines.sparkSession
    create_tables(spark, warehouse)
    if loaded_at is None:
        loaded_at = F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    load_id = (VERSION if version else "") + (load_id or f"run-{uuid.uuid4().hex}")
    if not exists(spark, f"{table_path(warehouse, COMMITS)}/{load_id}"):
        _write_load(lines, warehouse, on_error, loaded_at, load_id, need_ids)
    names = lines.select("file_name").distinct()
    return loaded_files(spark, warehouse).join(names, "file_name", "left_semi")


def _write_load(lines: DataFrame, warehouse: str, on_error: str, loaded_at: Column, load_id: str,
                need_ids: bool) -> None:
    spark = lines.sparkSession

    def write(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{table_path(warehouse, table)}/load={load_id}")

    fresh = lines.where(entity_of(F.col("file_name")) != "")
    if not load_id.startswith(VERSION):
        fresh = fresh.join(loaded_files(spark, warehouse).select("file_name"), "file_name", "left_anti")
    checked = reject_reason(parse_lines(fresh), need_ids).persist()
    summary = file_summary(checked, on_error).persist()
    data = checked.where(F.col("line_no") > 1)
    loadable = summary.where(F.col("status") == "loaded").select("file_name")
    passing = data.where(F.col("reason").isNull()).join(loadable, "file_name", "left_semi")
    for entity, table in schemas.ENTITY_TABLE.items():
        write(typed_rows(passing, entity).withColumn("loaded_at", loaded_at)
              .select(*[F.col(f.name).cast(f.dataType) for f in schemas.TABLE_SCHEMAS[table].fields], "line_no"), table)
    write(data.where(F.col("reason").isNotNull()).select("file_name", "line_no", "entity", "reason"), REJECTS)
    write(summary.withColumn("loaded_at", loaded_at), LOADED_FILES)
    create_marker(spark, f"{table_path(warehouse, COMMITS)}/{load_id}", load_id)  # Spark's readers pass over empty files
    summary.unpersist()
    checked.unpersist()


def loaded_lines(spark: SparkSession, warehouse: str, table: str, load_id: str) -> DataFrame:
    """The rows that one load brought to a table, with the ``line_no`` that each came from."""
    schema = T.StructType([*schemas.TABLE_SCHEMAS[table].fields, T.StructField("line_no", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{table_path(warehouse, table)}/load={load_id}")


def table_preview(table: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows sorted ascending by every column in table order, nulls first."""
    return table.orderBy(*[F.col(c).asc_nulls_first() for c in table.columns]).limit(n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, duplicates and null rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = """
SELECT 'song' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM song
UNION ALL SELECT 'album', CAST(COUNT(*) AS BIGINT) FROM album
UNION ALL SELECT 'artist', CAST(COUNT(*) AS BIGINT) FROM artist
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM song
ORDER BY song_id NULLS FIRST, song_name NULLS FIRST, duration_ms NULLS FIRST, url NULLS FIRST,
         popularity NULLS FIRST, song_added NULLS FIRST, album_id NULLS FIRST,
         artist_id NULLS FIRST, snapshot_id NULLS FIRST, source_file NULLS FIRST,
         loaded_at NULLS FIRST
LIMIT 10
"""
