"""Versioned Parquet tables: every write is a new immutable version folder, and a small pointer
file names the current one. Readers never see a half-written table, a path being read is never
overwritten, and replacing or merging a table is a pointer switch. Single writer per table.

Layout: ``<table>/v<NNNNNNNN>/part-*.parquet`` and numbered pointer files
``<table>/_pointers/<NNNNNNNNNN>`` holding ``<version>\\t<tag>``; the highest number is current.
The tag records what the version was built from (a snapshot id) so an unchanged input can skip
the rebuild. Nothing is ever deleted: old versions and pointers stay for readers and for the
storage's lifecycle rules.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_pointers"


@dataclass
class Version:
    name: str
    tag: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def newest_note(spark: SparkSession, folder: str) -> str | None:
    """The text of the highest-numbered file that ``add_note`` wrote to a folder, or None."""
    fs, base, jvm = _fs(spark, folder)
    if not fs.exists(base):
        return None
    names = [n for n in (st.getPath().getName() for st in fs.listStatus(base)) if n.isdigit()]
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, max(names)))
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def add_note(spark: SparkSession, folder: str, line: str) -> None:
    """Add the next numbered file with one line of text. It is written under a temporary name and renamed
    into place, so readers see it whole; nothing is deleted."""
    fs, base, jvm = _fs(spark, folder)
    fs.mkdirs(base)
    for _ in range(8):
        seq = max([int(n) for n in (st.getPath().getName() for st in fs.listStatus(base)) if n.isdigit()] or [0]) + 1
        tmp = jvm.org.apache.hadoop.fs.Path(base, f"{seq:010d}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(f"{line}\n".encode("utf-8")))
        finally:
            out.close()
        if fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(base, f"{seq:010d}")):
            return
    raise RuntimeError(f"could not add to {folder}")


def current_version(spark: SparkSession, table_path: str) -> Version | None:
    """The version named by the newest pointer file, or None for a table never written."""
    line = newest_note(spark, f"{table_path.rstrip('/')}/{POINTERS}")
    if line is None:
        return None
    name, _, tag = line.partition("\t")
    return Version(name, tag)


def _switch(spark: SparkSession, table_path: str, version: Version) -> None:
    """Point the table at a version by adding the next numbered pointer file."""
    add_note(spark, f"{table_path.rstrip('/')}/{POINTERS}", f"{version.name}\t{version.tag}")


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    v = current_version(spark, table_path)
    if v is None:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/{v.name}")


def replace_table(
    df: DataFrame,
    table_path: str,
    tag: str = "",
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    num_tasks: int | None = None,
) -> tuple[DataFrame, bool]:
    """Write ``df`` as the table's next version and switch to it, unless the current version was
    built from the same ``tag`` (then nothing is written). Returns the current table and whether
    a new version was written.

    Partitioned writes are range-partitioned on the partition columns plus a row hash: the ranges
    are balanced by sampled row counts, so a busy partition value (a month holding a third of the
    rows) is split over several tasks, while each task covers a contiguous run of values and
    writes few files. Sorting within partitions keeps min/max statistics tight for lookups.
    """
    spark = df.sparkSession
    out = df
    if partition_by:
        keys = [F.col(c) for c in partition_by] + [F.xxhash64(*[F.col(c) for c in df.columns])]
        out = out.repartitionByRange(num_tasks, *keys) if num_tasks else out.repartitionByRange(*keys)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    for attempt in range(8):
        cur = current_version(spark, table_path)
        if cur is not None and tag and cur.tag == tag:
            return read_current(spark, table_path), False
        base = int(cur.name[1:]) if cur else 0
        name = f"v{base + 1 + attempt:08d}"
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(f"{table_path.rstrip('/')}/{name}")
        except Exception as exc:
            # Another writer took this version name first: look again at what is current.
            if "already exists" in str(exc) or "PATH_ALREADY_EXISTS" in str(exc):
                continue
            raise
        _switch(spark, table_path, Version(name, tag))
        return read_current(spark, table_path), True
    raise RuntimeError(f"could not write a new version of {table_path}")


def row_hash(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON form; equal rows hash equally, NULL fields included by name."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows (by row hash)."""
    ha = a.select(row_hash(a).alias("h")).groupBy("h").count()
    hb = b.select(row_hash(b).alias("h")).groupBy("h").count()
    return ha.join(hb, ["h", "count"], "full_outer").join(ha.join(hb, ["h", "count"]), ["h", "count"], "left_anti").isEmpty()


def table_path(spark: SparkSession, base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"
