"""Writing and listing named files through the Hadoop FileSystem of the session.

Spark names its own output files, but the staging layout has fixed names (one
CSV per entity and run, one JSON per snapshot).  ``write_named_files`` writes
all files of a job in ONE distributed, partitioned text write - every file's
lines are clustered into one task, sorted, and written as one part file - and
then moves each part file to its final name.  The moves are metadata calls on
the driver, one per file; no data passes through the driver.

A target that already exists is left as it is, so a rerun is a no-op instead of a
rewrite.  Callers give changed content another name.  The temporary write folder is created by the
call and removed by it.
"""

from __future__ import annotations

import urllib.parse
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RENAME_THREADS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of the files matching ``folder/pattern`` (metadata only)."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}"))
    return [] if found is None else [s.getPath().toString() for s in found if s.isFile()]


def write_named_files(df: DataFrame, name: Column | str, line: Column | str,
                      order: Column | str, root: str) -> list[str]:
    """Write each distinct ``name`` as one text file ``root/<name>`` of its lines.

    ``name`` is a relative path, ``line`` the text of one line (a line feed is
    appended), ``order`` sorts lines within a file.  Returns the relative
    names written now; names that already existed are skipped.
    """
    spark = df.sparkSession
    name_c = F.col(name) if isinstance(name, str) else name
    line_c = F.col(line) if isinstance(line, str) else line
    order_c = F.col(order) if isinstance(order, str) else order
    root = root.rstrip("/")
    tmp = f"{root}/_incoming-{uuid.uuid4().hex[:12]}"
    (df.select(name_c.alias("_name"), order_c.alias("_order"), line_c.alias("_line"))
     .repartition("_name")
     .sortWithinPartitions("_name", "_order")
     .select("_name", "_line")
     # Tasks put their files in place themselves, not the driver one after another.
     .write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("_name").text(tmp))
    fs, _ = _fs(spark, tmp)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    made: set[str] = set()

    # A move takes a few calls to the file system, as few as possible for many files.
    def place(status) -> str | None:
        src = status.getPath()
        rel = urllib.parse.unquote(src.toString().split("/")[-2][len("_name="):])
        dst, folder = Path(f"{root}/{rel}"), f"{root}/{rel}".rpartition("/")[0]
        if fs.exists(dst):
            return None
        if folder not in made:
            fs.mkdirs(Path(folder))
            made.add(folder)
        return rel if fs.rename(src, dst) else None

    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        written = [rel for rel in pool.map(place, fs.globStatus(Path(f"{tmp}/_name=*/part-*")) or []) if rel]
    fs.delete(Path(tmp), True)
    return written


def move(spark: SparkSession, paths: list[str], dst_folder: str) -> None:
    """Move files into ``dst_folder``, keeping their base names.

    A name that is taken there gets a further ending, so nothing stays behind and
    nothing is replaced.
    """
    if not paths:
        return
    fs, _ = _fs(spark, paths[0])
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(Path(dst_folder))

    def place(path: str) -> None:
        src = Path(path)
        stem, dot, ending = src.getName().rpartition(".")
        dst = Path(dst_folder, src.getName())
        if fs.exists(dst):
            dst = Path(dst_folder, f"{stem}~{uuid.uuid4().hex}{dot}{ending}")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {path} to {dst_folder}")

    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(place, paths))


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of all files below ``folder`` (metadata only).

    Names that start with a dot or underscore are left out, as Spark's readers do.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    root, found, each = fs.getFileStatus(p).getPath().toString(), [], fs.listFiles(p, True)
    while each.hasNext():
        status = each.next()
        path = status.getPath().toString()
        if not any(part.startswith((".", "_")) for part in path[len(root):].split("/")):
            found.append((path, status.getLen(), status.getModificationTime()))
    return found


def move_tree(spark: SparkSession, paths: list[str], root: str, dst_root: str) -> None:
    """Move files from below ``root`` to the same places below ``dst_root``."""
    fs, _ = _fs(spark, root)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = fs.makeQualified(Path(root)).toString() + "/"
    by_folder: dict[str, list[str]] = {}
    for path in paths:
        by_folder.setdefault(path.removeprefix(top).rpartition("/")[0], []).append(path)
    for folder, own in by_folder.items():
        move(spark, own, f"{dst_root.rstrip('/')}/{folder}".rstrip("/"))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file that is there whole or not at all."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    if not text:
        fs.create(p, True).close()
        return
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, p):
        raise OSError(f"could not create {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def file_path_text(col: Column) -> Column:
    """Decoded path text of ``_metadata.file_path`` (which is percent-encoded)."""
    return F.url_decode(F.regexp_replace(col, r"\+", "%2B"))
