"""Bulk JSON loads through positional path mappings, with field-level rejects.

A load reads raw lines (see :mod:`encore.sources.raw`), accepts a line only if it is exactly one
JSON object, fills the i-th column of the target table from the i-th JSON path of the mapping,
converts typed columns, and checks required columns. One parse serves both outputs: the staged
rows and a reject log with one row per malformed line (code 1), per typed value that does not
convert (code 2) and per missing required value (code 3).

Without quarantine a single reject fails the load: the check is a ``raise_error`` guard inside
the same scan, so the write job aborts before it commits and nothing is written, at no cost of a
separate validation pass.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.jsonrec import (accept_repeated_keys, field_text, marked_line, path_key,
                                      plain_texts, record_texts, typed_value, where_plain)
from encore.plans.warehouse import stored
from encore.schemas import (ERR_BAD_VALUE, ERR_MALFORMED, ERR_MISSING_REQUIRED, FRACTION_COLUMNS,
                            STAGING_EVENTS, STAGING_SONGS, TableSpec)

_ERR = "struct<colname:string,type:string,position:int,raw_field_value:string,err_code:int,err_reason:string>"

REASON_MALFORMED = "not exactly one JSON object"
REASON_MISSING = "required value missing or null"


class LoadRejected(RuntimeError):
    """A load without quarantine met a rejected record."""


@dataclass(frozen=True)
class MappedColumn:
    name: str
    dtype: T.DataType
    key: str
    position: int
    required: bool

    @property
    def type_name(self) -> str:
        return self.dtype.simpleString()


def mapped_columns(spec: TableSpec, paths: Sequence[str] | None = None) -> list[MappedColumn]:
    """Pair the table's columns with JSON keys by position.

    Without ``paths`` each column reads the key of its own name. A mapping whose length differs
    from the column count is an error, raised before any data is read. Paths are applied
    literally: a misspelt key simply matches nothing and yields NULL in every row.
    """
    fields = spec.schema.fields
    if paths is None:
        keys = [f.name for f in fields]
    else:
        paths = list(paths)
        if len(paths) != len(fields):
            raise ValueError(
                f"mapping has {len(paths)} paths but table {spec.name} has {len(fields)} columns")
        keys = [path_key(p) for p in paths]
    return [MappedColumn(f.name, f.dataType, k, i + 1, f.name in spec.required)
            for i, (f, k) in enumerate(zip(fields, keys))]


def _err(col: MappedColumn | None, raw: Column | None, code: int, reason: Column | str) -> Column:
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return F.struct(
        F.lit(col.name if col else None).cast("string").alias("colname"),
        F.lit(col.type_name if col else None).cast("string").alias("type"),
        F.lit(col.position if col else None).cast("int").alias("position"),
        (raw if raw is not None else F.lit(None)).cast("string").alias("raw_field_value"),
        F.lit(code).cast("int").alias("err_code"),
        reason_col.alias("err_reason"),
    )


def _with_texts(lines: DataFrame, cols: Sequence[MappedColumn], keys: Sequence[str]) -> DataFrame:
    """``lines`` with the texts of ``keys`` as the struct ``_texts``, NULL where a line is no record.
    Most lines are read directly; only the others are parsed to the VARIANT ``_marked``."""
    accept_repeated_keys(lines.sparkSession)
    line = F.col("line")
    fractions = {c.key for c in cols if c.name in FRACTION_COLUMNS}
    signed = {c.key for c in cols if isinstance(c.dtype, T.IntegerType)}
    lines = lines.withColumn("_found", plain_texts(line, keys, fractions))
    lines = lines.withColumn("_plain", where_plain(F.col("_found"), keys, fractions, signed))
    lines = lines.withColumn("_marked", F.when(F.col("_plain").isNull(), marked_line(line)))
    lines = lines.withColumn("_other", record_texts(line, F.col("_marked"), keys))
    record = F.try_variant_get("_marked", "$[0]", "variant")
    other = F.struct(*[field_text(record, key, line, F.col(f"_other._{i}")).alias(f"_{i}")
                       for i, key in enumerate(keys)])
    return lines.withColumn("_texts", F.coalesce("_plain", F.when(F.col("_other").isNotNull(), other)))


def parse_lines(lines: DataFrame, spec: TableSpec, paths: Sequence[str] | None = None,
                keep: Sequence[str] = ("file_key", "line_no", "line"),
                checked_only: bool = False) -> DataFrame:
    """Parse non-empty raw lines into the table's columns plus an ``_errors`` array.

    Empty lines are skipped. Columns of ``keep`` are carried through for lineage. With
    ``checked_only``, columns that can't cause an error are left out.
    """
    cols = mapped_columns(spec, paths)
    if checked_only:
        cols = [c for c in cols if c.required or not isinstance(c.dtype, T.StringType)]
    keys = list(dict.fromkeys(c.key for c in cols))
    base = _with_texts(lines.where(F.col("line") != "").select(*dict.fromkeys([*keep, "line"])), cols,
                       keys)
    ok = F.col("_texts").isNotNull()
    rec = F.try_variant_get("_marked", "$[0]", "variant")  # only few values need it

    values, checks = [], []
    for c in cols:
        text = F.col(f"_texts._{keys.index(c.key)}")
        if isinstance(c.dtype, T.StringType):
            values.append(text.alias(c.name))
            if c.required:
                checks.append(F.when(text.isNull(), _err(c, None, ERR_MISSING_REQUIRED, REASON_MISSING)))
        else:
            type_name = "double" if isinstance(c.dtype, T.DoubleType) else "int"
            v = typed_value(rec, c.key, type_name, text)
            values.append(v.cast(c.dtype).alias(c.name))
            checks.append(F.when(text.isNotNull() & v.isNull(),
                                 _err(c, text, ERR_BAD_VALUE, f"cannot convert value to {c.type_name}")))
            if c.required:
                checks.append(F.when(text.isNull(), _err(c, None, ERR_MISSING_REQUIRED, REASON_MISSING)))

    field_errors = F.filter(F.array(*checks), lambda e: e.isNotNull()) if checks else \
        F.array().cast(f"array<{_ERR}>")
    errors = F.when(ok, field_errors).otherwise(
        F.array(_err(None, None, ERR_MALFORMED, REASON_MALFORMED)))
    return base.select(*keep, *values, errors.cast(f"array<{_ERR}>").alias("_errors"))


def parse_once(lines: DataFrame, spec: TableSpec, paths: Sequence[str] | None = None,
               with_source: bool = False) -> DataFrame:
    """The parse of ``lines`` as a stored table, for a load that writes both its rows
    (:func:`accepted_rows`) and its rejects (:func:`reject_log`). Of accepted lines, the text is not
    stored again."""
    parsed = parse_lines(lines, spec, paths)
    line = F.when(F.size("_errors") > 0, F.col("line"))
    source = ["file_key", "line_no"] if with_source else ["file_key"]
    return stored(parsed.select(*source, line.alias("line"), *spec.column_names, "_errors"),
                  f"parsed-{spec.name}")


def accepted_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.where(F.size("_errors") == 0).select(*spec.column_names)


def load_records(lines: DataFrame, spec: TableSpec, paths: Sequence[str] | None = None,
                 quarantine: bool = False, with_source: bool = False) -> DataFrame:
    """Accepted records in the table's columns, one row per accepted line.

    Without ``quarantine`` any reject fails the query when it runs. ``with_source`` keeps
    ``file_key`` and ``line_no`` in front of the table columns.

    Accepted rows come out of a generator (``inline`` of a zero- or one-element array) rather
    than a filter: Catalyst pushes filters below projections and exchanges, which would parse
    every line twice and before the scan is rebalanced; a generator stays where it is.
    """
    parsed = parse_lines(lines, spec, paths, keep=("file_key", "line_no"))
    src = ["file_key", "line_no"] if with_source else []
    row = F.struct(*[F.col(c) for c in src + spec.column_names])
    row_type = f"array<{row_type_ddl(spec, src)}>"
    accepted = F.size("_errors") == 0
    if quarantine:
        rejected = F.array().cast(row_type)
    else:
        msg = F.concat(F.lit(f"load of {spec.name} rejected a record ("),
                       F.coalesce(F.col("_errors")[0]["err_reason"], F.lit("")), F.lit(") in "),
                       F.coalesce(F.col("file_key"), F.lit("?")), F.lit(" line "),
                       F.coalesce(F.col("line_no").cast("string"), F.lit("?")))
        rejected = F.raise_error(msg).cast(row_type)
    return parsed.select(F.inline(F.when(accepted, F.array(row)).otherwise(rejected)))


def row_type_ddl(spec: TableSpec, src: Sequence[str]) -> str:
    fields = [f"{c}:{'int' if c == 'line_no' else 'string'}" for c in src]
    fields += [f"`{f.name}`:{f.dataType.simpleString()}" for f in spec.schema.fields]
    return "struct<" + ",".join(fields) + ">"


def load_rejects(lines: DataFrame, spec: TableSpec, paths: Sequence[str] | None = None,
                 load_time: _dt.datetime | None = None) -> DataFrame:
    """Reject log of a load: one row per malformed line or bad field."""
    return reject_log(parse_lines(lines, spec, paths, checked_only=True), load_time)


def reject_log(parsed: DataFrame, load_time: _dt.datetime | None = None) -> DataFrame:
    """The rejects among parsed lines."""
    load_time = load_time or _dt.datetime(1970, 1, 1)
    # inline of the (mostly empty) error array, not a filter, for the reason in load_records; of the
    # bare column, Spark would derive such a filter by itself
    errors = F.when(F.size("_errors") > 0, F.col("_errors"))
    exploded = parsed.select("file_key", "line", F.inline(errors))
    return exploded.select(
        F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("starttime"),
        F.col("file_key").alias("filename"),
        "colname", "type", "position",
        F.col("line").alias("raw_line"),
        "raw_field_value", "err_code", "err_reason")


def stage_events(lines: DataFrame, paths: Sequence[str] | None = None,
                 quarantine: bool = False, with_source: bool = False) -> DataFrame:
    """Event log as the 18-column text staging table; ``ts`` is required."""
    return load_records(lines, STAGING_EVENTS, paths, quarantine, with_source)


def stage_songs(lines: DataFrame, paths: Sequence[str] | None = None,
                quarantine: bool = False, with_source: bool = False) -> DataFrame:
    """Song catalog as the typed 10-column staging table; both ids are required."""
    return load_records(lines, STAGING_SONGS, paths, quarantine, with_source)


def load_errors(log_lines: DataFrame, song_lines: DataFrame, load_time: _dt.datetime,
                log_paths: Sequence[str] | None = None,
                song_paths: Sequence[str] | None = None) -> DataFrame:
    """Rejects of both loads in one log."""
    return (load_rejects(log_lines, STAGING_EVENTS, log_paths, load_time)
            .unionByName(load_rejects(song_lines, STAGING_SONGS, song_paths, load_time)))


def latest_load_errors(errors: DataFrame, n: int = 4, brief: bool = False) -> DataFrame:
    """The ``n`` newest rejects: starttime descending, then filename, raw_line and position."""
    top = errors.orderBy(F.col("starttime").desc_nulls_last(), F.col("filename").asc_nulls_first(),
                         F.col("raw_line").asc_nulls_first(),
                         F.col("position").asc_nulls_first()).limit(n)
    if brief:
        return top.select("colname", "type", "raw_field_value", "err_reason")
    return top
