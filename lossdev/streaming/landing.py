"""Land new extract files as they arrive, exactly once.

A batch landing replaces the whole table on each load. When extract files
arrive over time, this job instead picks up only files not landed before: a
file stream with the declared schema, stamped with the load time and file
name, appended to the landing table. The stream's checkpoint records which
files were landed, so a restarted or failed job neither skips nor repeats a
file. ``availableNow`` processes what is there and stops, so it runs as a
scheduled batch job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.sources import schemas


def land_new_files(spark: SparkSession, name: str, source_dir: str, landing_dir: str, checkpoint_dir: str,
                   fmt: str = "csv") -> StreamingQuery:
    """Append the rows of files in ``source_dir`` not landed yet to ``landing_dir``.

    ``name`` is one of the four raw tables; text columns stay text, so dirty
    values survive. A NULL transaction amount lands as the empty string.
    """
    schema = schemas.RAW_TABLES[name]
    data_fields = [f for f in schema.fields if not f.name.startswith("_")]
    reader = spark.readStream.schema(type(schema)(data_fields))
    if fmt == "csv":
        reader = reader.option("header", True)
    stream = reader.format(fmt).load(source_dir)
    if name == "claims_transactions":
        stream = stream.withColumn("amount", F.coalesce("amount", F.lit("")))
    stream = stream.select(
        *[F.col(f.name) for f in data_fields],
        F.current_timestamp().alias("_loaded_at"),
        F.col("_metadata.file_name").alias("_source_file"),
    )
    return (
        stream.writeStream.format("parquet")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
