"""Incremental loads: new-file ingestion, fact appends, day reloads and latest-wins upserts.

Durability comes from Spark's job commit: each step writes one Parquet output in one job, and a
job that stops midway commits nothing (its files stay under a hidden ``_temporary`` folder that
readers skip). State that a rerun needs (which files were loaded, which version of a table is
current) is kept in those committed outputs, never only in driver memory.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from encore.operators import dimensions, model
from encore.plans.warehouse import Warehouse, stored
from encore.schemas import EVENT_COLUMNS, LOAD_ERRORS, SONGPLAY, STAGING_EVENTS
from encore.sources import jsonload
from encore.sources.raw import LOG_PREFIX, key_date


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files under ``path``; None if there are none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


# -- new-file ingestion ----------------------------------------------------------------------

class FileLedger:
    """Staged rows, rejects and loaded-file markers of an incremental load, in one folder.

    Every batch is a single Parquet write holding all three kinds of rows, so a batch is
    either entirely recorded (its files count as loaded and their rows as staged) or not at
    all. Batches are partitions ``batch=<id>`` of ``<root>/batches``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/batches"

    def _all(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)

    def loaded_files(self) -> DataFrame:
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], "file_key string")
        return df.where(F.col("kind") == "file").select("file_key").distinct()

    def staged(self) -> DataFrame:
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], STAGING_EVENTS.schema)
        return df.where(F.col("kind") == "row").select(*EVENT_COLUMNS)

    def rejects(self) -> DataFrame:
        df = self._all()
        if df is None:
            return self.spark.createDataFrame([], LOAD_ERRORS)
        return df.where(F.col("kind") == "reject").select(
            *[F.col(f"err_{f.name}").alias(f.name) for f in LOAD_ERRORS.fields])

    def write_batch(self, lines: DataFrame, load_time: _dt.datetime,
                    listed: DataFrame | None = None) -> None:
        """Stage ``lines`` (all lines of the batch's files) as one atomic batch. ``listed`` holds the
        keys (file_key) of further files that count as loaded, such as those without lines."""
        parsed = jsonload.parse_once(lines, STAGING_EVENTS)
        rows = parsed.where(F.size("_errors") == 0)
        rejects = jsonload.reject_log(parsed, load_time)
        files = lines.select("file_key")
        files = (files if listed is None else files.unionByName(listed)).distinct()
        null = F.lit(None)
        ev_null = [null.cast("string").alias(c) for c in EVENT_COLUMNS]
        err_null = [null.cast(f.dataType).alias(f"err_{f.name}") for f in LOAD_ERRORS.fields]
        part_rows = rows.select(F.lit("row").alias("kind"), "file_key", *EVENT_COLUMNS, *err_null)
        part_rej = rejects.select(
            F.lit("reject").alias("kind"), F.col("filename").alias("file_key"), *ev_null,
            *[F.col(f.name).cast(f.dataType).alias(f"err_{f.name}") for f in LOAD_ERRORS.fields])
        part_files = files.select(F.lit("file").alias("kind"), "file_key", *ev_null, *err_null)
        batch = part_rows.unionByName(part_rej).unionByName(part_files)
        batch_id = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{self.path}/batch={batch_id}")


def ingest_new_log_files(ledger: FileLedger, lines: DataFrame, load_time: _dt.datetime,
                         batch_key: Column | None = None,
                         after_batch: Callable[[int], None] | None = None,
                         listing: DataFrame | None = None) -> DataFrame:
    """Stage, file by file all-or-nothing, the lines of files the ledger has not recorded.

    With ``batch_key`` (for instance the file date) new files are staged in one batch per
    distinct key value, in ascending order; the distinct values are a small set brought to
    the driver. ``after_batch`` is called with the batch number after each commit. A rerun
    after a stop skips every committed file and stages the rest exactly once. Files of the storage
    ``listing`` without lines are recorded with the last batch.
    """
    empty = None
    if listing is not None:
        keys = listing.select(F.col("key").alias("file_key")).where(
            F.col("file_key").startswith(LOG_PREFIX) & ~F.col("file_key").endswith("/"))
        empty = (keys.join(lines.select("file_key"), "file_key", "left_anti")
                 .join(ledger.loaded_files(), "file_key", "left_anti"))
    new = lines.join(ledger.loaded_files(), "file_key", "left_anti")
    if batch_key is None:
        ledger.write_batch(new, load_time, empty)
        if after_batch:
            after_batch(0)
    else:
        keyed = new.withColumn("_bk", batch_key)
        values = [r["_bk"] for r in keyed.select("_bk").distinct().orderBy("_bk").collect()]
        for i, v in enumerate(values):
            cond = F.col("_bk").isNull() if v is None else F.col("_bk") == F.lit(v)
            ledger.write_batch(keyed.where(cond).drop("_bk"), load_time,
                               empty if i == len(values) - 1 else None)
            if after_batch:
                after_batch(i)
    return ledger.staged()


# -- fact appends ----------------------------------------------------------------------------

def append_songplays(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Append fact rows of new events, numbering them after the stored maximum id."""
    top = wh.max_value(SONGPLAY.name, "songplay_id") if wh.exists(SONGPLAY.name) else None
    if not wh.exists(SONGPLAY.name):
        wh.create_table(SONGPLAY)
    first_id = 0 if top is None else top + 1
    facts = stored(model.fact_rows(events, songs), "facts")  # numbering reads them twice
    wh.append(SONGPLAY, model.number_plays(facts, first_id))


class CatalogMatcher:
    """Keeps the fact table complete as catalog files arrive: only records of files not matched
    before are joined with the staged events, and stored fact rows stay as they are.

    Which files were matched is a table of its own. Before an append, its files and the first id it
    will use are noted; so a run after a stop can tell whether the append was committed."""

    FILES, PENDING = "matched_catalog_files", "matching_catalog_files"

    def __init__(self, wh: Warehouse):
        self.wh = wh
        if not wh.exists(SONGPLAY.name):
            wh.create_table(SONGPLAY)
        if not wh.exists(self.FILES):
            wh.spark.sql(f"CREATE TABLE {wh.fq(self.FILES)} (file_key STRING) USING parquet")

    def _next_id(self) -> int:
        top = self.wh.max_value(SONGPLAY.name, "songplay_id")
        return 0 if top is None else top + 1

    def _finish(self) -> None:
        """Records the noted files if their append was committed, and drops the note."""
        if self.wh.exists(self.PENDING):
            noted = self.wh.table(self.PENDING)
            first = noted.agg(F.min("first_id")).first()[0]
            if first is not None and self._next_id() > first:
                (noted.select("file_key").join(self.wh.table(self.FILES), "file_key", "left_anti")
                 .write.insertInto(self.wh.fq(self.FILES)))
            self.wh.drop_table(self.PENDING)

    def match(self, events: DataFrame, songs_with_source: DataFrame) -> None:
        """Append the facts of ``events`` that match records of new files. ``songs_with_source`` may
        hold records of old files too."""
        self._finish()
        first_id = self._next_id()
        new = songs_with_source.join(self.wh.table(self.FILES), "file_key", "left_anti")
        (new.select("file_key").distinct().withColumn("first_id", F.lit(first_id).cast("bigint"))
         .write.saveAsTable(self.wh.fq(self.PENDING)))
        facts = stored(model.fact_rows(events, new), "new-facts")
        self.wh.append(SONGPLAY, model.number_plays(facts, first_id))
        self._finish()


# -- day reloads -----------------------------------------------------------------------------

class DayPartitionedStaging:
    """Staged events stored with their source file and partitioned by the file's date, so
    one day can be replaced atomically with a static partition overwrite."""

    def __init__(self, wh: Warehouse, name: str = "staging_events_by_day"):
        self.wh = wh
        self.name = name
        self.errors = f"{name}_rejects"

    def create(self) -> None:
        cols = ", ".join(["`file_key` string"] + [f"`{c}` string" for c in EVENT_COLUMNS]
                         + ["`file_date` date"])
        self.wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.wh.fq(self.name)} ({cols}) "
                          "USING parquet PARTITIONED BY (file_date)")
        ecols = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in LOAD_ERRORS.fields]
                          + ["`file_date` date"])
        self.wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.wh.fq(self.errors)} ({ecols}) "
                          "USING parquet PARTITIONED BY (file_date)")

    @staticmethod
    def _staged_and_rejected(lines: DataFrame, load_time: _dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Rows and rejects of ``lines``, which are parsed once and stored."""
        parsed = jsonload.parse_once(lines, STAGING_EVENTS)
        rows = parsed.where(F.size("_errors") == 0).select(
            "file_key", *EVENT_COLUMNS, key_date(F.col("file_key")).alias("file_date"))
        return rows, jsonload.reject_log(parsed, load_time).withColumn(
            "file_date", key_date(F.col("filename")))

    def load_all(self, lines: DataFrame, load_time: _dt.datetime) -> None:
        self.create()
        rows, rejects = self._staged_and_rejected(lines, load_time)
        rows.write.insertInto(self.wh.fq(self.name), overwrite=True)
        rejects.write.insertInto(self.wh.fq(self.errors), overwrite=True)

    def reload_day(self, lines: DataFrame, day: _dt.date, load_time: _dt.datetime) -> None:
        """Replace the rows (and rejects) staged from files dated ``day`` with a fresh staging
        of those files; other days are untouched. Idempotent. The parse of the lines is stored in full
        before either part is replaced, so a reload that fails on its lines changes nothing."""
        # The date in the key can be pushed to the scan; the exact test follows.
        day_lines = lines.where(F.col("file_key").contains(f"/{day:%Y/%m/%d}/")
                                & (key_date(F.col("file_key")) == F.lit(day)))
        rows, rejects = self._staged_and_rejected(day_lines, load_time)
        self._replace_day(self.name, rows, day)
        self._replace_day(self.errors, rejects, day)

    def _replace_day(self, name: str, rows: DataFrame, day: _dt.date) -> None:
        spark, mode = self.wh.spark, "spark.sql.sources.partitionOverwriteMode"
        if rows.isEmpty():  # a dynamic overwrite would leave the old rows
            spark.sql(f"INSERT OVERWRITE TABLE {self.wh.fq(name)} PARTITION "
                      f"(file_date = DATE'{day.isoformat()}') SELECT * FROM {{rows}}",
                      rows=rows.drop("file_date"))
            return
        before = spark.conf.get(mode)
        spark.conf.set(mode, "dynamic")  # removes the old files when all new ones are written
        try:
            rows.write.insertInto(self.wh.fq(name), overwrite=True)
        finally:
            spark.conf.set(mode, before)

    def staged(self) -> DataFrame:
        return self.wh.table(self.name).select(*EVENT_COLUMNS)


# -- latest-wins upserts ---------------------------------------------------------------------

class LatestTable:
    """A de-duplicated table kept in ranked-candidate form ``(key, _r)`` so that later rows
    can be merged in: the merge is ``max(_r)`` per key over the stored rows and the new ones,
    written as a replacement that is swapped in only after it was written."""

    def __init__(self, wh: Warehouse, name: str, key: str):
        self.wh, self.name, self.key = wh, name, key

    def current(self) -> DataFrame | None:
        return self.wh.table(self.name) if self.wh.exists(self.name) else None

    def upsert(self, candidates: DataFrame) -> None:
        cur = self.current()
        merged = candidates if cur is None else cur.unionByName(candidates)
        best = dimensions.best_candidates(merged, self.key)
        nxt = f"{self.name}__next"
        self.wh.drop_table(nxt)
        best.write.saveAsTable(self.wh.fq(nxt))
        self.wh.swap_in(self.name, nxt)


def upsert_users(table: LatestTable, events: DataFrame) -> DataFrame:
    table.upsert(dimensions.user_candidates(events))
    return dimensions.latest_users(table.current())


def upsert_songs(table: LatestTable, songs_with_source: DataFrame,
                 listing: DataFrame | None) -> DataFrame:
    table.upsert(dimensions.song_candidates(songs_with_source, listing))
    return dimensions.latest_songs(table.current())


def upsert_artists(best: LatestTable, pairs_name: str, songs_with_source: DataFrame,
                   listing: DataFrame | None) -> DataFrame:
    """Artists keep their best record plus the distinct (artist_id, song_id) pairs seen."""
    cand = dimensions.artist_candidates(songs_with_source, listing)
    best.upsert(cand.drop("song_id"))
    wh = best.wh
    pairs = cand.select("artist_id", "song_id")
    if wh.exists(pairs_name):
        pairs = wh.table(pairs_name).unionByName(pairs)
    nxt = f"{pairs_name}__next"
    wh.drop_table(nxt)
    pairs.distinct().write.saveAsTable(wh.fq(nxt))
    wh.swap_in(pairs_name, nxt)
    return dimensions.latest_artists(best.current(), wh.table(pairs_name))


def split_by_date(lines: DataFrame, cutoff: _dt.date) -> Sequence[DataFrame]:
    """Lines of files dated on or before ``cutoff`` and of later files."""
    d = key_date(F.col("file_key"))
    return [lines.where(d <= F.lit(cutoff)), lines.where((d > F.lit(cutoff)) | d.isNull())]
