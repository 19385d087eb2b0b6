"""Structured Streaming versions of the ingest, enrichment and running-count marts.

Every stream keeps its progress in a checkpoint folder, so a stop at any point
and a restart continue exactly once:

* enrichment appends to a file sink, whose commit log records each batch;
* ingest merges each micro-batch into the curated log with an anti join
  against the days the batch touches, so replaying a batch adds nothing;
* running counts keep their aggregation state in the checkpoint and upsert
  the changed keys (update output mode) into a stored table, which is
  idempotent for a replayed batch.

No watermark drops late rows: late events land in their own day, and the
aggregation state is keyed by day, city or tag, which stays small.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventmarts import schemas
from eventmarts.functions.events import explode_tags
from eventmarts.functions.geo import nearest_city
from eventmarts.sources import raw
from eventmarts.sources.lake import flatten, read_events
from eventmarts.sources.sinks import filesystem, has_files, path_exists, remove_own_folder

RAW_LINES = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("line", T.StringType())])


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder that receives Parquet files, or one file."""
    fs, p = filesystem(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def run(query: StreamingQuery) -> None:
    """Wait for a stream started with ``availableNow`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- enrichment ----------------------------------------------------------------


def city_enrichment_stream(
    spark: SparkSession, events_path: str, cities: DataFrame, out: str, checkpoint: str, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Label streamed events with their nearest city and append them, partitioned by date."""
    stream = flatten(read_stream(spark, events_path, schemas.EVENTS, max_files)).select(*schemas.FLAT_NAMES)
    enriched = nearest_city(stream, cities).drop("timezone")
    writer = enriched.writeStream.format("parquet").option("path", out).partitionBy("date").outputMode("append")
    return _start(writer, checkpoint, once)


# --- ingest --------------------------------------------------------------------


def _merge_batch(log_root: str, rejects_root: str) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = raw.parse_lines(batch).persist()
        bad = raw.rejects(parsed)
        if has_files(spark, rejects_root):
            bad = bad.subtract(spark.read.parquet(rejects_root))
        bad.distinct().write.mode("append").parquet(rejects_root)
        valid = raw.valid_events(parsed)
        days = [r["date"] for r in valid.select("date").distinct().collect()]
        if days:
            if path_exists(spark, os.path.join(log_root, "_SUCCESS")) or has_files(spark, log_root):
                stored = read_events(spark, log_root).select(*schemas.FLAT_NAMES).where(F.col("date").isin(days))
                valid = valid.subtract(stored)
            raw.to_stored(valid).write.mode("append").partitionBy("date", "event_type").parquet(log_root)
        parsed.unpersist()

    return merge


def ingest_stream(
    spark: SparkSession,
    lines_path: str,
    log_root: str,
    rejects_root: str,
    checkpoint: str,
    once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest the raw feed continuously into the curated log, each row once, late rows in their own day."""
    stream = read_stream(spark, lines_path, RAW_LINES, max_files)
    writer = stream.writeStream.foreachBatch(_merge_batch(log_root, rejects_root))
    return _start(writer, checkpoint, once)


# --- running counts ------------------------------------------------------------------


def store_batch(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores what each micro-batch changed in a folder of its own.

    A batch that is replayed after a stop replaces its own folder and nothing
    else, so a write that failed part way loses no other key.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    return store


def latest_rows(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row that each key got in its last micro-batch."""
    values = [c for c in stored.columns if c not in (*keys, "batch")]
    last = stored.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("last"))
    return last.select(*keys, *[F.col("last")[c].alias(c) for c in values])


def zone_daily_counts_stream(
    spark: SparkSession, events_path: str, cities: DataFrame, table: str, checkpoint: str, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Running located events per day, city and event type; read them with ``latest_rows``."""
    stream = flatten(read_stream(spark, events_path, schemas.EVENTS, max_files)).select("event_type", "date", "lat", "lon")
    located = nearest_city(stream.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()), cities)
    counts = located.groupBy("date", "zone_id", "event_type").agg(F.count("*").alias("events"))
    writer = counts.writeStream.outputMode("update").foreachBatch(store_batch(table))
    return _start(writer, checkpoint, once)


def tag_author_stream(
    spark: SparkSession, events_path: str, table: str, checkpoint: str, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Running uses and first use per ``(tag, author)``; read them with ``latest_rows``.

    Distinct authors per tag are the non-NULL authors among a tag's stored
    pairs (see ``tag_author_summary``); streaming state is keyed by pair.
    """
    stream = flatten(read_stream(spark, events_path, schemas.EVENTS, max_files)).where(F.col("event_type") == "message")
    pairs = explode_tags(stream, F.col("message_from").alias("author"), "ts")
    per_pair = pairs.groupBy("tag", "author").agg(F.count("*").alias("uses"), F.min("ts").alias("first_ts"))
    writer = per_pair.writeStream.outputMode("update").foreachBatch(store_batch(table))
    return _start(writer, checkpoint, once)


def tag_author_summary(pairs: DataFrame) -> DataFrame:
    """Per tag: distinct non-NULL authors, uses and first use, from the stored pair table."""
    return latest_rows(pairs, ["tag", "author"]).groupBy("tag").agg(
        F.count("author").alias("authors"),
        F.sum("uses").cast("bigint").alias("uses"),
        F.min("first_ts").alias("first_ts"),
    )
