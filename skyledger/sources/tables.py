"""Writing and finding layer tables: whole-table writes with a commit marker.

A table is a Parquet folder.  Spark's file committer writes task output to a
temporary area and moves it into place when the job commits, then writes a
``_SUCCESS`` marker; a folder without the marker is an interrupted write and
is never read as a finished table.  Versioned tables keep one such folder
per version (``v=000001`` ...) and readers take the highest committed one, so
replacing a table never exposes a half-written state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The folder column of tables stored in parts, such as one per month.
PART = "part"
#: Tables in parts that have this column are sorted by it within each file, so who reads one airport skips most of every file.
SORTED_BY = "origin_code"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of all files under ``path``, as one text."""
    fs, p, jvm = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toUri().getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return "\n".join(sorted(found))


def built_from(spark: SparkSession, path: str) -> str | None:
    """The digest stored by ``note_built_from`` beside a committed table, if any."""
    fs, p, jvm = _fs(spark, path.rstrip("/") + "/_built_from")
    if not (is_committed(spark, path) and fs.exists(p)):
        return None
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def note_built_from(spark: SparkSession, path: str, digest: str) -> None:
    """Record what a committed table was built from; replacing the table removes the record."""
    fs, p, _ = _fs(spark, path.rstrip("/") + "/_built_from")
    stream = fs.create(p, True)
    stream.writeUTF(digest)
    stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; readers see it whole or not at all."""
    fs, p, jvm = _fs(spark, path)
    unfinished = p.suffix("._writing")
    stream = fs.create(unfinished, True)
    stream.write(text.encode())
    stream.close()
    if not fs.rename(unfinished, p):
        raise OSError(f"{path} exists already")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def latest_text(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The highest number among the files ``1``, ``2``, ... of a folder, and that file's text; 0 and None without any."""
    fs, p, _ = _fs(spark, folder)
    numbers = [int(f.getPath().getName()) for f in (fs.listStatus(p) if fs.exists(p) else []) if f.getPath().getName().isdigit()]
    return (max(numbers), read_text(spark, f"{folder}/{max(numbers)}")) if numbers else (0, None)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", part: str | None = None, gathered: bool = False) -> None:
    """Write ``df`` whole as Parquet at ``path`` (``errorifexists`` or ``overwrite``), in one folder per value of the expression ``part``.

    ``gathered`` tells that rows of a part lie together already, as when they
    come from a table with the same parts: they are written as they are read.
    """
    if part is None:
        df.write.mode(mode).parquet(path)
        return
    _write_parted(df, path, part, gathered, mode)
    fs, parts, _ = _fs(df.sparkSession, f"{path.rstrip('/')}/{PART}=*")
    if not len(fs.globStatus(parts)):  # a table without rows has no part, hence no file that names its columns
        df.limit(0).write.parquet(f"{path.rstrip('/')}/{PART}=__HIVE_DEFAULT_PARTITION__")


def replace_parts(df: DataFrame, path: str, part: str, gathered: bool = False) -> None:
    """Replace the parts of the table at ``path`` that ``df`` has rows of; the files of all others stay."""
    _write_parted(df, path, part, gathered, "overwrite", partitionOverwriteMode="dynamic")


def write_parts(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` in one folder per value of ``part``, in place of what an interrupted write left there."""
    _write_parted(df, path, part, False, "overwrite")


def parts_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the parts under ``path``."""
    fs, p, _ = _fs(spark, f"{path.rstrip('/')}/{PART}=*")
    return [f.getPath().getName().removeprefix(f"{PART}=") for f in fs.globStatus(p)]


def _write_parted(df: DataFrame, path: str, part: str, gathered: bool, mode: str, **options: str) -> None:
    rows, conf = df.withColumn(PART, F.expr(part)), df.sparkSession.conf
    if SORTED_BY in df.columns:
        options[f"parquet.bloom.filter.enabled#{SORTED_BY}"] = "true"
    if not gathered:
        # Rebalancing gathers a part's rows in few files, and splits a part too large for one task.
        rows = rows.hint("rebalance", PART)
        if SORTED_BY in df.columns:
            rows = rows.sortWithinPartitions(PART, SORTED_BY)
        rows.write.options(**options).partitionBy(PART).mode(mode).parquet(path)
        return
    # With a file open for each of a task's few parts, Spark need not sort the rows by part, and they keep their order.
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "8")
    try:
        rows.write.options(**options).partitionBy(PART).mode(mode).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's own columns, without the one that names its parts."""
    return spark.read.parquet(path).drop(PART)


def read_parts(spark: SparkSession, path: str, parts: list) -> DataFrame:
    """The rows of some parts, given by their values; only their files are read."""
    return spark.read.parquet(path).where(among(F.col(PART), parts)).drop(PART)


def values_of(df: DataFrame, part: str) -> list:
    """The distinct values of a part expression: a calendar's worth, however many rows there are."""
    return [r[0] for r in df.select(F.expr(part)).distinct().collect()]


def among(column: Column, values: list) -> Column:
    """Whether ``column`` is one of ``values``; None among them stands for NULL."""
    known = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return known | column.isNull() if None in values else known


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under a versioned table's folder, ascending."""
    if not exists(spark, root):
        return []
    fs, p, _ = _fs(spark, root)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and is_committed(spark, st.getPath().toString()):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version``; an interrupted earlier try is replaced."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
