"""Reading and writing tables.

Tables are folders of Parquet named after the table, read with their declared
schema so that a missing column fails loudly and types never drift. Writes
either replace a table, by a new version beside the old one, or append to it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lossdev.sources import schemas


def scan_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing is stored there. Spark itself looks, so any file system works."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``name.parquet`` in ``folder``, or else ``name``, under its declared schema when it has one (no footer
    inference, and a missing column fails at once)."""
    schema = schemas.ALL_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    found = scan_if_present(reader, os.path.join(folder, f"{name}.parquet"))
    return found if found is not None else reader.parquet(os.path.join(folder, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV extract of raw table ``name`` with every text as it stands in the file.

    Quoted line breaks, doubled quotes, outer blanks and placeholders such as ``N/A`` survive. A quoted empty
    field is an empty text, a field with nothing in it is null. The header's names must be the declared ones, in
    order. The load time and the file's name are stamped on each row. As a line break may stand in a text, a file
    can't be cut: each is read by one task, so a large extract should come in many files.
    """
    schema = schemas.RAW_TABLES[name]
    data_fields = [f for f in schema.fields if not f.name.startswith("_")]
    reader = spark.read.schema(type(schema)(data_fields)).options(
        header=True, enforceSchema=False, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return reader.csv(path).select(
        *[F.col(f.name) for f in data_fields],
        F.current_timestamp().alias("_loaded_at"),
        F.col("_metadata.file_name").alias("_source_file"),
    )


VERSIONS = "current_versions"
# Beside a table's name: rows newer than those stored under the name, and the claims whose rows they replace.
NEWER, REPLACED = "/newer", "/replaced"


def write_version(df: DataFrame, folder: str, name: str) -> str:
    """Write new contents of table ``name`` beside those that readers see; returns the path for ``publish``."""
    path = os.path.join(folder, "versions", name, str(uuid.uuid4()))
    df.write.parquet(path, compression="zstd")
    return path


def publish(spark: SparkSession, folder: str, paths: dict[str, str]) -> None:
    """Let readers of ``folder`` see the given contents of each table, all of them from the same moment.

    One small file that appears as a whole makes the switch, so a job that stops before it leaves the old tables as
    they were. Earlier versions stay for whoever still reads them; removing them is left to the store's retention rules.

    A table may keep its stored rows and replace those of some claims: ``paths`` then also has its name with ``NEWER`` and ``REPLACED``.
    """
    now = time.time_ns()
    rows = [(name, os.path.relpath(path, folder), now) for name, path in paths.items()]
    append_table(spark.createDataFrame(rows, "name string, path string, published long").coalesce(1), folder, VERSIONS)


def replace_table(df: DataFrame, folder: str, name: str) -> str:
    """Replace the contents of table ``name`` in ``folder``; returns their path. Readers see the old or the new ones."""
    path = write_version(df, folder, name)
    publish(df.sparkSession, folder, {name: path})
    return path


def append_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> str:
    """Append rows to table ``name`` in ``folder``, creating it on first use."""
    path = os.path.join(folder, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def published(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """The paths that table ``name`` was last published with; empty where it never was."""
    versions = scan_if_present(spark.read, os.path.join(folder, VERSIONS))
    if versions is None:
        return {}
    times = versions.where(F.col("name").isin(name, name + NEWER, name + REPLACED)).groupBy("published")
    latest = times.agg(F.collect_list(F.struct("name", "path")).alias("paths")).orderBy(F.desc("published")).first()
    return {at["name"]: os.path.join(folder, at["path"]) for at in latest["paths"]} if latest else {}


def read_written(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table this library wrote, in its latest published version, or None when it was never written."""
    paths = published(spark, folder, name)
    rows = scan_if_present(spark.read, paths.get(name, os.path.join(folder, name)))
    if name + NEWER not in paths:
        return rows
    return replace_claims(rows, spark.read.parquet(paths[name + REPLACED]), spark.read.schema(rows.schema).parquet(paths[name + NEWER]))


# So many claim ids can go to every task, so that the rows they are looked up for needn't move.
FEW_CLAIMS = 500_000


def of_claims(rows: DataFrame, claims: DataFrame, how: str) -> DataFrame:
    """``rows`` of the given claims (``left_semi``) or of all others (``left_anti``); a null claim id is a claim like any other."""
    ids = claims.select(F.col("claim_id").alias("_claim"))
    if claims.count() <= FEW_CLAIMS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col("claim_id").eqNullSafe(F.col("_claim")), how)


def replace_claims(rows: DataFrame, claims: DataFrame, newer: DataFrame) -> DataFrame:
    """``rows`` with those of the given claims replaced by ``newer``."""
    return of_claims(rows, claims, "left_anti").unionByName(newer)
