"""Document-snapshot lines: one ``raw`` JSON text per document, tagged with its collection.

A daily dump lands as gzip NDJSON per collection; in the warehouse it is a table of
``(collection, raw)``. Typing parses each accepted line exactly once with a schema of string
leaves (see ``ledgerlake.functions.extjson``), keeps lines that are JSON objects, and keeps one
document per ``_id`` (identical repeated lines are one document).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.extjson import marked, unmarked
from ledgerlake.sources.tables import read_table

CORRUPT = "_corrupt_line"
# Name of the snapshot table under an input folder.
SNAPSHOT_TABLE = "doc_snapshot"
# Text that one task parses.
PART_BYTES = 256 << 20


def snapshot_lines(spark: SparkSession, root: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """The snapshot as a ``(collection, raw)`` frame."""
    return read_table(spark, root, table).select("collection", "raw")


def newest_dump(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str:
    """The last folder by name under ``root`` that holds the marker of a completed dump."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [s.getPath().getName() for s in fs.listStatus(path(root)) if s.isDirectory() and fs.exists(path(s.getPath(), marker))]
    if not done:
        raise FileNotFoundError(f"no completed snapshot under {root}")
    return f"{root.rstrip('/')}/{max(done)}"


def read_dump(spark: SparkSession, dump: str, collection: str) -> DataFrame:
    """The lines of one collection of a dump laid out as ``<collection>/*.json.gz``; none if it lacks the folder.

    Compressed files don't split, so their lines are dealt out before they are parsed: to as many tasks as the
    text needs at about ten times its compressed size.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{dump.rstrip('/')}/{collection}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], "collection string, raw string")
    parts = max(spark.sparkContext.defaultParallelism, 10 * fs.getContentSummary(path).getLength() // PART_BYTES)
    lines = spark.read.text(path.toString())
    return lines.select(F.lit(collection).alias("collection"), F.col("value").alias("raw")).repartition(int(parts))


def _schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])


def parse_collection(lines: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    """Parse one collection's lines into string leaves, keeping only JSON-object lines.

    Returns one row per accepted line with a column per requested top-level field (``_id``
    is always included). Lines must start with ``{`` and parse as an object.
    """
    names = ["_id"] + [f for f in fields if f != "_id"]
    parsed = (
        lines.filter((F.col("collection") == collection) & F.col("raw").startswith("{"))
        .select(F.from_json(marked("raw"), _schema(names), {"columnNameOfCorruptRecord": CORRUPT}).alias("d"))
        .filter(F.col("d").isNotNull() & F.col(f"d.{CORRUPT}").isNull())
        .select(*[(unmarked(F.col(f"d.`{n}`")) if n == "_id" else F.col(f"d.`{n}`")).alias(n) for n in names])
    )
    return parsed


def documents(lines: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    """One row per document ``_id`` of a collection, string leaves only."""
    return parse_collection(lines, collection, fields).filter(F.col("_id").isNotNull()).dropDuplicates(["_id"])
