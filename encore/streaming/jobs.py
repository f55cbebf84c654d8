"""Continuous staging, fact emission and table maintenance with Structured Streaming.

Sources are raw-lines tables arriving as files (``file_key, line_no, line``). Every query is
restartable from its checkpoint without losing or repeating rows:

* staged rows and rejects go to Parquet file sinks, which commit each micro-batch exactly once;
* fact rows are written per micro-batch to ``batch_id=<n>`` with overwrite, so a replayed batch
  rewrites the same output; ids continue after the largest id of earlier batches;
* hourly counts and latest-wins tables are stateful aggregations (state in the checkpoint);
  each trigger writes the complete, small result as a new version ``batch_id=<n>``, and readers
  take the newest version.

No watermark drops anything: hourly windows and per-key maxima are kept for the life of the
query, which bounds state by the number of hours and keys, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_ids
from encore.operators import dimensions, model
from encore.plans.warehouse import stored
from encore.schemas import RAW_LINES
from encore.sources import jsonload


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      ) -> DataFrame:
    """Stream of raw lines from Parquet files landing under ``path``."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer) -> None:
    """Run a stream over everything available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Newest complete version of a table written as ``batch_id=<n>`` versions."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max("batch_id").alias("_m"))
    return df.join(newest, df["batch_id"] == newest["_m"], "left_semi").drop("batch_id")


def stage_events_stream(lines: DataFrame, staging_path: str, rejects_path: str,
                        checkpoint: str, load_time) -> None:
    """Append staged events and quarantined rejects as the lines arrive."""
    rows = jsonload.stage_events(lines, quarantine=True)
    rejects = jsonload.load_rejects(lines, jsonload.STAGING_EVENTS, load_time=load_time)
    _run(rows.writeStream.format("parquet").option("path", staging_path)
         .option("checkpointLocation", f"{checkpoint}/rows").outputMode("append"))
    _run(rejects.writeStream.format("parquet").option("path", rejects_path)
         .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append"))


def songplays_stream(lines: DataFrame, songs: DataFrame, out_path: str, checkpoint: str) -> None:
    """Emit fact rows by matching streamed play events to the static catalog.

    Ids are dense within a batch and continue after the largest id of earlier batches, so they
    are unique; a replayed batch recomputes the same offset and overwrites its own output.
    """
    spark = lines.sparkSession
    facts = model.fact_rows(jsonload.stage_events(lines, quarantine=True), songs)

    def write(batch: DataFrame, batch_id: int) -> None:
        start = 0
        try:
            prev = spark.read.parquet(out_path).where(F.col("batch_id") < batch_id)
            top = prev.agg(F.max("songplay_id")).first()[0]
            start = 0 if top is None else top + 1
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
        numbered = with_dense_ids(stored(batch, "facts"), "songplay_id", model.SONGPLAY_ORDER,
                                  start=start)
        numbered.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    _run(facts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def _versioned_complete(agg: DataFrame, out_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    _run(agg.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint))


def hourly_plays_stream(lines: DataFrame, songs: DataFrame, out_path: str,
                        checkpoint: str) -> None:
    """Play counts per whole UTC hour of start_time, late events included."""
    facts = model.fact_rows(jsonload.stage_events(lines, quarantine=True), songs)
    start = F.col("start_time")  # without a zone; date_trunc would go through the session's
    hour = start - F.make_dt_interval(mins=F.minute(start), secs=F.second(start))
    agg = facts.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("plays"))
    _versioned_complete(agg, out_path, checkpoint)


def hourly_plays_view(spark: SparkSession, out_path: str) -> DataFrame:
    t = latest_version(spark, out_path)
    return t.select("window_start",
                    F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                    "plays")


def users_latest_stream(lines: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep one row per user from their latest event as events stream in."""
    cand = dimensions.user_candidates(jsonload.stage_events(lines, quarantine=True))
    _versioned_complete(dimensions.best_candidates(cand, "user_id"), out_path, checkpoint)


def users_latest_view(spark: SparkSession, out_path: str) -> DataFrame:
    return dimensions.latest_users(latest_version(spark, out_path))


def catalog_upserts_stream(lines: DataFrame, listing: DataFrame, out_path: str,
                           checkpoint: str) -> None:
    """Keep one row per song from the most recently written file as catalog files arrive."""
    songs = jsonload.stage_songs(lines, quarantine=True, with_source=True)
    cand = dimensions.song_candidates(songs, listing)
    _versioned_complete(dimensions.best_candidates(cand, "song_id"), out_path, checkpoint)


def songs_latest_view(spark: SparkSession, out_path: str) -> DataFrame:
    return dimensions.latest_songs(latest_version(spark, out_path))

