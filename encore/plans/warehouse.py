"""Stored tables of the star schema in a Spark catalog database.

Tables are Parquet, created with their declared schema before loading. Staging tables are
bucketed and sorted by their distribution key; model tables are range-partitioned and sorted by
their sort key on every write, so Parquet min/max statistics prune scans on those keys.

Writes are whole Spark jobs: a job that fails (for instance on a NOT NULL guard) commits
nothing, so a failed append leaves the table as it was. Replacing a table writes a new table
first and swaps it in only after the write succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.checks import guard_not_null
from encore.schemas import ALL_TABLES, BY_NAME, LOAD_ERRORS, STAGING, TableSpec

LOAD_ERRORS_TABLE = "load_errors"
REPLACING_TABLE = "tables_being_replaced"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the cluster's ``spark.checkpoint.dir``, else the
    session's checkpoint directory, else the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one run."""
    return f"{work_root(spark)}/encore-runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the shared work folder, and read
    back: later steps neither repeat its work nor depend on one executor's disk."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """A catalog database holding the seven tables and the load-error log."""

    def __init__(self, spark: SparkSession, location: str | None = None,
                 database: str | None = None, buckets: int | None = None,
                 range_partitions: int | None = None):
        """Creates the database at ``location``; without one, ``database`` exists already.
        Staging tables have as many ``buckets`` as the session has shuffle partitions by default."""
        self.spark = spark
        self.db = database or f"encore_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.range_partitions = range_partitions
        if location:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{location.rstrip('/')}'")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Warehouse:
        """A warehouse that an earlier session stored in ``folder``, for sessions whose catalog does
        not know it. Its tables are registered where they lie."""
        wh = cls(spark, folder)
        columns = {spec.name: spec.ddl() for spec in ALL_TABLES}
        columns[LOAD_ERRORS_TABLE] = _ddl(LOAD_ERRORS)
        for name, ddl in columns.items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.fq(name)} ({ddl}) USING parquet "
                      f"LOCATION '{folder.rstrip('/')}/{name}'")
        return wh

    # -- naming --------------------------------------------------------------------------------
    def fq(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.db}`.`{name}`")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.fq(name))

    # -- DDL -----------------------------------------------------------------------------------
    def _layout_clause(self, spec: TableSpec) -> str:
        if spec.layer == STAGING and spec.dist_key:
            return (f" CLUSTERED BY (`{spec.dist_key}`) SORTED BY (`{spec.sort_key}`)"
                    f" INTO {self.buckets} BUCKETS")
        return ""

    def create_table(self, spec: TableSpec, name: str | None = None) -> None:
        self.spark.sql(f"CREATE TABLE {self.fq(name or spec.name)} ({spec.ddl()}) USING parquet"
                       + self._layout_clause(spec))

    def drop_table(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(name)}")

    def ensure_load_errors(self) -> None:
        if not self.exists(LOAD_ERRORS_TABLE):
            self.spark.sql(f"CREATE TABLE {self.fq(LOAD_ERRORS_TABLE)} ({_ddl(LOAD_ERRORS)}) "
                           "USING parquet")

    def reset_tables(self, specs: list[TableSpec] = ALL_TABLES) -> None:
        """Drop, then recreate, every table with its declared schema and layout."""
        for spec in specs:
            self.drop_table(spec.name)
        for spec in specs:
            self.create_table(spec)
        self.ensure_load_errors()

    # -- writes --------------------------------------------------------------------------------
    def _shaped(self, spec: TableSpec, df: DataFrame, as_stored: bool = False) -> DataFrame:
        """``df`` in the layout of its table. Rows that come ``as_stored`` in that layout are only
        sorted within their files, not dealt out again."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        df = guard_not_null(df.select(*cols), spec.name, spec.required)
        if as_stored:  # the writer sorts buckets by itself
            return df if spec.layer == STAGING else df.sortWithinPartitions(spec.sort_key)
        if spec.layer == STAGING:  # by bucket, so that each gets one file
            df = df.repartition(self.buckets, spec.dist_key)
        else:
            ranges, key = [spec.sort_key], spec.sort_key
            if key != "songplay_id":  # rows of one user or artist can then lie in several files
                df = df.withColumn("_spread", F.monotonically_increasing_id())
                ranges.append("_spread")
            df = (df.repartitionByRange(self.range_partitions, *ranges) if self.range_partitions
                  else df.repartitionByRange(*ranges)).sortWithinPartitions(key).drop("_spread")
        return df

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows positionally in declared column order; NULL in a required column fails
        the job before anything is committed."""
        self._shaped(spec, df).write.insertInto(self.fq(spec.name))

    def append_rejects(self, rejects: DataFrame) -> None:
        self.ensure_load_errors()
        rejects.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_ERRORS.fields]) \
            .write.insertInto(self.fq(LOAD_ERRORS_TABLE))

    def write_next(self, spec: TableSpec, df: DataFrame, as_stored: bool = False) -> str:
        """Write a replacement for ``spec`` under a side name; returns that name. With ``as_stored``,
        ``df`` is a part of the stored table's rows, which keep their places."""
        nxt = f"{spec.name}__next"
        self.drop_table(nxt)
        self.create_table(spec, nxt)
        self._shaped(spec, df, as_stored).write.insertInto(self.fq(nxt))
        return nxt

    def swap_in(self, name: str, nxt: str) -> None:
        """Make the side table ``nxt`` the current table ``name``. The former one is kept as
        ``<name>__old`` until the new one has its place, so a stop in between loses neither."""
        old = f"{name}__old"
        if self.exists(name):
            self.drop_table(old)
            self.spark.sql(f"ALTER TABLE {self.fq(name)} RENAME TO {self.fq(old)}")
        self.spark.sql(f"ALTER TABLE {self.fq(nxt)} RENAME TO {self.fq(name)}")
        self.drop_table(old)

    def replace_together(self, replacements: dict[str, str]) -> None:
        """Swap in several side tables (by the name of the table each replaces) that belong together.
        Their names are stored first, so that ``finish_replacing`` can end what a stop cut short."""
        self.spark.createDataFrame(list(replacements.items()), "name string, next string") \
            .coalesce(1).write.saveAsTable(self.fq(REPLACING_TABLE))
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """End a ``replace_together`` that was begun; does nothing if there is none."""
        if self.exists(REPLACING_TABLE):
            for name, nxt in self.table(REPLACING_TABLE).collect():
                if self.exists(nxt):
                    self.swap_in(name, nxt)
                self.drop_table(f"{name}__old")
            self.drop_table(REPLACING_TABLE)

    def max_value(self, name: str, column: str) -> int | None:
        row = self.table(name).agg(F.max(column).alias("m")).first()
        return None if row is None else row["m"]

    def row_counts(self, names: list[str]) -> DataFrame:
        """table_name, row_count of each stored table, in the given order."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), F.lit(i).alias("_o"), "row_count")
                 for i, n in enumerate(names)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("_o").select("table_name", F.col("row_count").cast("bigint"))


def spec(name: str) -> TableSpec:
    return BY_NAME[name]
