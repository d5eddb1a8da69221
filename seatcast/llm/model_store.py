"""Save and load fitted models so that later jobs can apply them to new data.

A model consists of tables, written and read by executors, and a few plain values. Each save writes
its tables to a new subfolder before updating the manifest. A save that fails while writing tables
therefore leaves the previous model intact, and jobs that already loaded it can keep reading it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatcast.sources.storage import LARGE_ROWS, read_manifest, write_manifest


def save_model(folder: str, kind: type, tables: Sequence[DataFrame], **values) -> None:
    """Save tables and JSON-serializable values without deleting anything in the folder."""
    version = uuid.uuid4().hex
    names = [f"{version}/{i}" for i in range(len(tables))]
    for name, df in zip(names, tables, strict=True):
        df.write.options(**LARGE_ROWS).parquet(f"{folder}/{name}")
    manifest = {"kind": kind.__name__, "tables": names, "values": values}
    write_manifest(tables[0].sparkSession, folder, manifest)


def load_model(
    spark: SparkSession, folder: str, kind: type
) -> tuple[list[DataFrame], dict]:
    """Load the last completed save's tables and values. Raise if the model type is not ``kind``."""
    manifest = read_manifest(spark, folder)
    if manifest.get("kind") != kind.__name__:
        raise ValueError(f"{folder} holds no {kind.__name__}")
    tables = [spark.read.parquet(f"{folder}/{name}") for name in manifest["tables"]]
    return tables, manifest["values"]
