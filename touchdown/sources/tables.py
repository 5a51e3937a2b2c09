"""Input tables and raw capture folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_capture_folder(spark: SparkSession, path: str, glob: str = "*.json", one_per_line: bool = False) -> DataFrame:
    """Read every stored capture under ``path``: file_name, received_at (the
    file's modification time) and body.

    A capture is a whole file, named by it, or with ``one_per_line`` a line that
    starts with its name and a tab, as ``write_documents`` stores them; files of
    such lines may be compressed, with .gz after the name that ``glob`` asks for.  Whole
    files cannot be split, so each is one task input; keep them small and compact
    them into tables early."""
    glob = f"{{{glob},{glob}.gz}}" if one_per_line else glob
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path, wholetext=not one_per_line)
    name, body = F.col("_metadata.file_name"), F.col("value")
    if one_per_line:
        name = F.concat(F.substring_index("value", "\t", 1), F.lit(".json"))
        body = F.substring(F.col("value"), F.instr("value", "\t") + 1, F.length("value"))
    return files.select(name.alias("file_name"), F.col("_metadata.file_modification_time").alias("received_at"), body.alias("body"))
