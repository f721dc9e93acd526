"""Many tables published as one release.

Each run writes its tables to a folder of its own. One manifest then names the folder of every table, with its
rows, and the newest manifest is the warehouse: readers find all tables of one run or all of an earlier one. A
run that stops before its manifest changes nothing.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.store import add_note, newest_note

MANIFESTS = "_manifests"


@dataclass
class Table:
    path: str
    rows: int
    repeated_keys: int


@dataclass
class Release:
    """``tag`` says what the tables were built from."""

    tag: str
    tables: dict[str, Table]


def current_release(spark: SparkSession, base: str) -> Release | None:
    text = newest_note(spark, f"{base.rstrip('/')}/{MANIFESTS}")
    if text is None:
        return None
    found = json.loads(text)
    return Release(found["tag"], {name: Table(**table) for name, table in found["tables"].items()})


def publish(spark: SparkSession, base: str, release: Release) -> None:
    add_note(spark, f"{base.rstrip('/')}/{MANIFESTS}", json.dumps(asdict(release)))


def read_released(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the current release."""
    release = current_release(spark, base)
    if release is None:
        raise FileNotFoundError(f"nothing was published under {base}")
    return spark.read.parquet(release.tables[name].path)
