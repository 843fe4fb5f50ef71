"""Explicit schemas of the landed and stored tables, and their readers.

Schemas are fixed here and never inferred: the landed price lines are text as
delivered, the stored tables carry the typed columns the reports rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_LANDING = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("region", T.StringType()),
    T.StructField("settlement_date", T.StringType()),
    T.StructField("total_demand", T.StringType()),
    T.StructField("rrp", T.StringType()),
    T.StructField("period_type", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType(), False),
])

LANDING_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampNTZType(), False),
    T.StructField("declared_lines", T.LongType()),
    T.StructField("content_md5", T.StringType()),
])

PRICE_STORE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("region", T.StringType(), False),
    T.StructField("settlement_date", T.TimestampNTZType(), False),
    T.StructField("total_demand", T.DecimalType(10, 2)),
    T.StructField("rrp", T.DecimalType(10, 2)),
    T.StructField("period_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    ])),
])

WEATHER_STORE = T.StructType([
    T.StructField("nem_hour", T.TimestampNTZType(), False),
    T.StructField("temperature_2m", T.DecimalType(5, 2)),
])

SCHEMAS = {
    "price_landing": PRICE_LANDING,
    "landing_batches": LANDING_BATCHES,
    "price_store": PRICE_STORE,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_store": WEATHER_STORE,
}

# Declared keys of the stored tables: columns that are never null, and unique keys by name.
KEYS = {
    "price_store": (["id", "region", "settlement_date"], {"id": ["id"], "key": ["region", "settlement_date"]}),
    "weather_store": (["nem_hour"], {"nem_hour": ["nem_hour"]}),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a folder of ``<name>.parquet`` tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``root`` as a file stream, whether it is a single file or a folder of files."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def price_landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_landing")


def landing_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_batches")


def price_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_store")


def weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads")


def weather_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_store")


# A delivery's id and landing time in its file or folder name, as in 1207_20260401T001000.csv.
_DELIVERY = r"(\d+_\d{8}T\d{6}(?:\.\d{1,6})?)[^/]*(?:/[^/]*)?$"


def _delivery() -> list[Column]:
    """File id and landing time: from the path where it names them, else its hash and change time.

    Each line of a file asks for them, so one regular expression reads the last two names of the path.
    """
    path = F.col("_metadata.file_path")
    named = F.regexp_extract(F.substring_index(path, "/", -2), _DELIVERY, 1)
    stamp = F.substring_index(named, "_", -1)
    stamp = F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2), F.lit(" "),
                     F.substring(stamp, 10, 2), F.lit(":"), F.substring(stamp, 12, 2), F.lit(":"), F.substring(stamp, 14, 9))
    return [F.coalesce(F.substring_index(named, "_", 1).try_cast("bigint"), F.xxhash64(path)).alias("batch_id"),
            F.coalesce(stamp.try_cast("timestamp_ntz"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz")).alias("landed_at")]


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all price CSV files under ``path`` in the shape of the landed table.

    Each file has a header line and five fields by position: region, settlement date,
    demand, price and period type. Fields keep their exact text; an unquoted empty field is
    NULL, a quoted one is empty. A line with more or fewer fields gets an unreadable
    settlement date that holds the whole line, so a load rejects its file and reports it.
    Quoted line breaks make a file unsplittable, so one task reads each file.
    """
    names = ["region", "settlement_date", "total_demand", "rrp", "period_type"]
    schema = ", ".join(f"{name} string" for name in [*names, "_malformed"])
    lines = (spark.read.schema(schema)
             .options(header=True, multiLine=True, escape='"', nullValue="\0", emptyValue="",
                      columnPruning=False, columnNameOfCorruptRecord="_malformed", recursiveFileLookup=True)
             .csv(path)
             .select(*names, "_malformed", F.monotonically_increasing_id().alias("_order"),
                     *_delivery()))
    malformed = F.col("_malformed").isNotNull()
    position = F.row_number().over(Window.partitionBy("batch_id").orderBy("_order"))
    return lines.select(
        "batch_id", "landed_at", position.alias("line_no"),
        F.when(malformed, F.coalesce("region", F.lit(""))).otherwise(F.col("region")).alias("region"),
        F.when(malformed, F.concat(F.lit("malformed line: "), "_malformed"))
        .otherwise(F.col("settlement_date")).alias("settlement_date"),
        "total_demand", "rrp", "period_type").select(*PRICE_LANDING.fieldNames())


def price_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Id, path and landing time of each file under ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(*_delivery(), F.col("path").alias("file_name"))


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """All weather reply files under ``path`` in the shape of the landed table, one row per file.

    A reply holds ``latitude``, ``longitude``, ``timezone`` and ``hourly``. Its id and fetch time come from
    the file, as for price files. ``file_name`` is the path, and ``unreadable`` marks files that are no
    JSON or hold a value of the wrong type; their fields are NULL.
    """
    fields = [f for f in WEATHER_PAYLOADS.fields if f.name not in ("payload_id", "fetched_at")]
    schema = T.StructType([T.StructField("reply", T.StructType(fields)), T.StructField("_broken", T.StringType())])
    batch_id, landed_at = _delivery()
    # Inside another object, text after the reply breaks it; alone, the parser would stop before that.
    wrapped = F.concat(F.lit('{"reply":'), F.col("content").cast("string"), F.lit("}"))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(batch_id.alias("payload_id"), landed_at.alias("fetched_at"), F.col("path").alias("file_name"),
                     F.is_valid_utf8(F.col("content").cast("string")).alias("_is_text"),
                     F.from_json(wrapped, schema, {"columnNameOfCorruptRecord": "_broken",
                                                   "allowNonNumericNumbers": "false"}).alias("_file")))
    readable = F.col("_is_text") & F.col("_file._broken").isNull() & F.col("_file.reply").isNotNull()
    return files.select("payload_id", "fetched_at",
                        *[F.when(readable, F.col(f"_file.reply.{f.name}")).alias(f.name) for f in fields],
                        "file_name", (~readable).alias("unreadable"))


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Declare a fixed-schema Parquet table at ``path``; a no-op when it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")
