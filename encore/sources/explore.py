"""Exploration of raw landing data: listings, sizes, raw lines, inferred schemas and key
inventories. Everything runs distributed over all objects; nothing is downloaded one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.jsonrec import number_text_is_integer, single_object, with_marked_line
from encore.functions.sizes import size_mb, utf8_bytes
from encore.sources.raw import LOG_PREFIX, SONG_PREFIX


def file_manifest(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix``, folder markers and empty objects included."""
    return (listing.where(F.col("key").startswith(prefix))
            .select("bucket", "key", size_mb(F.col("size_bytes")).alias("size_mb")))


def dataset_size_summary(listing: DataFrame) -> DataFrame:
    """Object counts and sizes per (bucket, top-level prefix)."""
    slash = F.instr(F.col("key"), "/")
    prefix = F.when(slash > 0, F.substring(F.col("key"), 1, slash)).otherwise(F.col("key"))
    return (listing.groupBy("bucket", prefix.alias("prefix"))
            .agg(F.count(F.lit(1)).alias("objects"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                 F.max("last_modified").alias("newest"))
            .withColumn("total_mb", size_mb(F.col("total_bytes")))
            .select("bucket", "prefix", "objects", "empty_objects", "total_bytes", "total_mb",
                    "newest"))


def read_raw_lines(lines: DataFrame, file_key: str | None = None) -> DataFrame:
    """Raw lines with their file, unparsed; optionally of one file only."""
    if file_key is not None:
        lines = lines.where(F.col("file_key") == file_key)
    return lines.select(F.col("file_key").alias("filename"), "line_no",
                        F.col("line").alias("raw_line"))


def listing_load_gaps(listing: DataFrame, *line_tables: DataFrame,
                      prefixes: tuple[str, ...] = (LOG_PREFIX, SONG_PREFIX)) -> DataFrame:
    """Reconcile listed objects with the lines loaded from them, per key.

    Lines are aggregated per file before the full outer join, so the join sees one row per
    object on each side.
    """
    in_scope = None
    for p in prefixes:
        c = F.col("key").startswith(p)
        in_scope = c if in_scope is None else in_scope | c
    listed = listing.where(in_scope).select(F.col("key").alias("_lkey"), "size_bytes")
    loaded = None
    for t in line_tables:
        part = t.select("file_key", (utf8_bytes(F.col("line")) + 1).alias("_b"))
        loaded = part if loaded is None else loaded.unionByName(part)
    per_key = loaded.groupBy("file_key").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("_b").cast("bigint").alias("line_bytes"))
    j = listed.join(per_key, listed["_lkey"] == per_key["file_key"], "full_outer")
    line_bytes = F.coalesce(F.col("line_bytes"), F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(F.col("_lkey"), F.col("file_key")).alias("key"),
        F.col("_lkey").isNotNull().alias("listed"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        line_bytes.alias("line_bytes"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.coalesce(line_bytes == F.col("size_bytes"), F.lit(False)).alias("size_matches"))


def _objects(lines: DataFrame) -> DataFrame:
    """The lines that are exactly one JSON object, with it as ``_v``.

    They come out of a generator: Spark would move a filter below the parse and so parse twice.
    """
    marked = with_marked_line(lines.where(F.col("line") != ""), "_marked")
    record = F.array_compact(F.array(single_object(F.col("line"), F.col("_marked"))))
    return marked.select(*lines.columns, F.explode(record).alias("_v"))


def discover_schema(datasets: dict[str, DataFrame]) -> DataFrame:
    """Top-level keys of the records of each dataset, how often they occur, how often they are
    null, and the JSON kinds of their non-null values.

    Only lines that are exactly one JSON object count. Kinds are string, boolean, object,
    array, integer (a number written without fraction or exponent) and number.
    """
    out = None
    for name, lines in datasets.items():
        marked = with_marked_line(lines.where(F.col("line") != ""), "_marked")
        values = marked.select("line", F.explode(  # of other lines, this gives no row
            single_object(F.col("line"), F.col("_marked"), "map<string,variant>")))
        # Only a number beyond 64 bits needs the line to tell how it is written.
        large = F.abs(F.try_variant_get("value", "$", "double")) >= 2.0 ** 63
        written = F.element_at(F.from_json("line", "map<string,string>"), F.col("key"))
        held = F.col("_type")
        kind = (F.when(held == "VOID", F.lit(None))
                .when(held == "STRING", "string").when(held == "BIGINT", "integer")
                .when(held == "BOOLEAN", "boolean").when(held.startswith("OBJECT"), "object")
                .when(held.startswith("ARRAY"), "array")
                .when(large & number_text_is_integer(written), "integer").otherwise("number"))
        counts = (values.withColumn("_type", F.schema_of_variant("value"))
                  .groupBy(F.col("key").alias("key_name"), kind.alias("_kind"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        per_key = (counts.groupBy("key_name")
                   .agg(F.sum("_n").alias("records"),
                        F.coalesce(F.sum(F.when(F.col("_kind").isNull(), F.col("_n"))),
                                   F.lit(0)).alias("null_records"),
                        F.sort_array(F.collect_set("_kind")).alias("kinds"))
                   .select(F.lit(name).alias("dataset"), "key_name", "records", "null_records",
                           "kinds"))
        out = per_key if out is None else out.unionByName(per_key)
    return out


def inferred_schema(lines: DataFrame) -> str:
    """Merged schema of all records, inferred in one distributed aggregation.

    Keys with conflicting value types become VARIANT. Returns a Spark DDL type string.
    """
    row = (_objects(lines)
           .agg(F.schema_of_variant_agg("_v").alias("s"))
           .first())
    text = row["s"] if row and row["s"] else "OBJECT<>"
    return _to_ddl(T.DataType.fromDDL(text.replace("OBJECT<", "STRUCT<")))


def _to_ddl(kind: T.DataType) -> str:
    """``kind`` as a type that files can hold: text for values that are always null, and VARIANT for
    objects that are always empty."""
    if isinstance(kind, T.ArrayType):
        return f"array<{_to_ddl(kind.elementType)}>"
    if isinstance(kind, T.StructType) and kind.fields:
        fields = [f"`{f.name.replace('`', '``')}`: {_to_ddl(f.dataType)}" for f in kind]
        return f"struct<{', '.join(fields)}>"
    if isinstance(kind, T.StructType):
        return "variant"
    return "string" if isinstance(kind, T.NullType) else kind.simpleString()


def _told_apart(kind: T.DataType, taken: tuple[str, ...] = ()) -> T.DataType:
    """``kind`` with a number after each name that differs only in case from an earlier one, or from
    those in ``taken``: tables hold no two such columns."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_told_apart(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    written, used, fields = {n.lower() for n in kind.names}, {n.lower() for n in taken}, []
    for f in kind:
        name, i = f.name, 1
        while name.lower() in used or (i > 1 and name.lower() in written):
            i += 1
            name = f"{f.name}_{i}"
        used.add(name.lower())
        fields.append(T.StructField(name, _told_apart(f.dataType)))
    return T.StructType(fields)


def read_json_inferred(lines: DataFrame) -> DataFrame:
    """Records of all files with no declared schema, stacked by column name.

    The schema is inferred over every record (not a sample), then each record is read into it;
    a column absent from a record is NULL. ``file_key`` identifies the source object. Keys compare
    exactly: of ``userId`` and ``userid``, the second becomes the column ``userid_2``.
    """
    ddl = inferred_schema(lines)
    if ddl == "variant":  # no record has a key
        return _objects(lines).select("file_key")
    columns = _told_apart(T.DataType.fromDDL(ddl), ("file_key",))
    rec = F.try_variant_get(F.col("_v"), "$", ddl).cast(columns)
    return _objects(lines).select("file_key", rec.alias("_r")).select("file_key", "_r.*")


def read_json_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """Whole JSON documents, one or a list of them in each file whose address starts with
    ``prefix``, stacked by column name with an inferred schema."""
    return (spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
            .json(prefix + "*"))
