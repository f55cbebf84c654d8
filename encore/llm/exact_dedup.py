"""Exact deduplication against a persistent index of text digests.

Two texts are equal when nothing but white space tells them apart; null counts as empty. The index
is a Parquet table bucketed and sorted by the SHA-256 digest of the text without white space. New
rows are first summed up to one row per digest, then go through a sort-merge anti-join with the
index, for which the index itself is neither shuffled nor sorted again, and digests not found are
appended. Everything runs as Spark expressions.

Of equal texts in one batch, the one with the most characters stays, then the smallest id; ids that
are null come last. A text that the index already knew keeps its earlier row, and no new one stays.
Repeated rows with one id and text are one document: all are marked alike, and ``drop_copies``
leaves one. An empty table adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import stored
from encore.plans.warehouse import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str):
    return F.unhex(F.sha2(F.encode(F.regexp_replace(
        F.coalesce(F.col(f"`{text}`"), F.lit("")), WHITE_SPACE, ""), "UTF-8"), 256))


class DigestIndex:
    """A stored set of text digests with the id of the document that stays for each.

    ``location``: a folder of an existing index, or of a new one. ``buckets`` must stay the same
    for one folder; by default the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digests_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, n_rows BIGINT, "
                  f"batch STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                  f"INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Adds the texts of ``docs`` and returns for each row doc_id, digest, keep_id, group_size
        (rows with this text in the batch that brought it) and kept."""
        batch = uuid.uuid4().hex
        prints = stored(docs.select(
            F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), text_digest(text).alias("digest"),
            F.coalesce(F.char_length(F.col(f"`{text}`")), F.lit(0)).alias("chars")), "digests")
        best = F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id"))
        groups = prints.groupBy("digest").agg(F.max_by("doc_id", best).alias("keep_id"),
                                              F.count("*").alias("n_rows"))
        known = self.spark.table(self.table)
        new = groups.join(known.hint("merge"), "digest", "left_anti")
        (new.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest")
         .write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        # Stored apart, so that both sides of the last join are shuffled and a text with very many
        # copies can be split over tasks.
        answers = stored(groups.select("digest").join(
            self.spark.table(self.table).hint("merge"), "digest"), "digests")
        return (prints.join(answers, "digest")
                .select("doc_id", "digest", "keep_id", F.col("n_rows").alias("group_size"),
                        ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
                        .alias("kept")))


def drop_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are new to ``index``, one for each text."""
    kept = index.add(docs, doc_id, text).filter("kept").select(
        F.col("doc_id").alias("_keep"), F.col("digest").alias("_keep_digest"))
    once = kept.distinct()
    repeated = kept.count() > once.count()
    rows = docs.withColumn("_digest", text_digest(text))
    rows = rows.join(once, F.col(f"`{doc_id}`").eqNullSafe(F.col("_keep"))
                     & (F.col("_digest") == F.col("_keep_digest")), "left_semi")
    if repeated:  # rows with one id and text stand for one document
        rows = rows.dropDuplicates([doc_id, "_digest"])
    return rows.select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row of ``documents``: which row stays of those with an equal text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.add(docs).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one row of ``docs`` for each text."""
    return drop_copies(docs, DigestIndex(spark, new_run_dir(spark, "digest-index")))
