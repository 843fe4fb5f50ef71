"""Writing stored tables: versions that share files, views and CSV.

Plain Parquet has no transactions, so a load never touches the files readers use.
It writes new rows to the next version folder (``<root>/v=00000001``). Readers take
the highest version with a ``_SUCCESS`` marker, which is written last. A load that
stops half way leaves an incomplete folder nobody reads, and rerunning it starts a
fresh version.

A version may keep rows of earlier ones without copying them: its ``_parts`` file
lists the other folders that belong to it. So adding rows costs what is new. A draft is a version
without its marker: it can be read back by path and checked before it is published.
Paths go through the Hadoop FileSystem API, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="
PARTS_FILE = "_parts"
# A version with this many parts below the size limit writes them together.
MOST_SMALL_PARTS = 32
SMALL_PART_BYTES = 1 << 30


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(version, committed) of every version folder under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                n = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((n, bool(done)))
    return sorted(out)


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{n:08d}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    committed = [n for n, done in versions(spark, root) if done]
    return version_path(root, committed[-1]) if committed else None


def version_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the rows of the version at ``path``, its own last."""
    fs, p, jvm = _fs(spark, f"{path}/{PARTS_FILE}")
    if not fs.exists(p):
        return [path]
    source = fs.open(p)
    try:
        return [*jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8").splitlines(), path]
    finally:
        source.close()


def read_version(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of one version, published or not."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*version_parts(spark, path))


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, path, schema)


def _next_version(spark: SparkSession, root: str) -> str:
    taken = [n for n, _ in versions(spark, root)]
    return version_path(root, (max(taken) + 1) if taken else 1)


def publish_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path."""
    path = _next_version(df.sparkSession, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _is_small(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength() < SMALL_PART_BYTES


def draft_version(df: DataFrame, root: str, keep: str | None = None) -> str:
    """Write the next version without publishing it; return its path.

    It holds ``df`` and, if ``keep`` names an earlier version, all rows of that one, whose
    files it shares. Once many small parts have gathered, they are written together.
    """
    spark = df.sparkSession
    path = _next_version(spark, root)
    parts = version_parts(spark, keep) if keep else []
    if len(parts) >= MOST_SMALL_PARTS:
        small = [part for part in parts if _is_small(spark, part)]
        if len(small) >= MOST_SMALL_PARTS:
            parts = [part for part in parts if part not in small]
            df = df.unionByName(spark.read.schema(df.schema).parquet(*small))
    (df.write.mode("errorifexists")
       .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
    if parts:
        _write(spark, f"{path}/{PARTS_FILE}", "\n".join(parts))
    return path


def adopt_table(spark: SparkSession, table: str, root: str) -> str:
    """Make the Parquet table at ``table`` the next version under ``root``, without copying it."""
    path = _next_version(spark, root)
    _write(spark, f"{path}/{PARTS_FILE}", table)
    publish_draft(spark, path)
    return path


def _write(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def publish_draft(spark: SparkSession, path: str) -> None:
    """Let readers see a version written by :func:`draft_version`."""
    _write(spark, f"{path}/_SUCCESS", "")


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under a replaceable session view name."""
    df.createOrReplaceTempView(name)
    return df


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Headerless CSV with zone-less ``yyyy-MM-dd HH:mm:ss`` stamps, for bulk loaders."""
    (df.write.mode("errorifexists")
       .option("header", str(header).lower())
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
       .csv(path))
