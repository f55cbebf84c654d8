"""JSON record access on raw text lines, kept JVM-side.

A raw line is accepted as a record only if it is exactly one JSON object. Spark's JSON readers
keep the first object of a line holding two and drop the rest. So a line is parsed as the first
element of an array whose second one is a mark: truncated text makes no array, and with a second value
or anything after the object, the mark is not in its place. Values are then read from the VARIANT that
this single parse gives, which looks keys up with exact spelling and yields NULL for absent keys and
JSON nulls.

Reading many texts out of a VARIANT takes longer than the parse. :func:`plain_texts` reads them directly
from most lines, and leaves those to the VARIANT whose texts could differ.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A mapping path reads one top-level key: $['key'] (or the dotted form $.key).
_BRACKET_PATH = re.compile(r"^\$\[\s*'((?:[^'\\]|\\.)*)'\s*\]$")
_DOT_PATH = re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$")


def path_key(path: str) -> str:
    """Key named by a top-level JSON path such as ``$['artist_id']``."""
    m = _BRACKET_PATH.match(path) or _DOT_PATH.match(path)
    if not m:
        raise ValueError(f"unsupported JSON path {path!r}; expected $['key']")
    return m.group(1).replace("\\'", "'")


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def variant_path(key: str) -> str:
    """VARIANT path literal for a top-level key, safe for any key text."""
    return "$[" + '"' + key.replace("\\", "\\\\").replace('"', '\\"') + '"' + "]"


# Follows a line where it is parsed; no line holds it by chance.
MARK = "end of line 7c1f0d6b9e2a4853"


def marked_line(line: Column) -> Column:
    """VARIANT of the array ``[line, MARK]``, NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{MARK}"]')))


def single_object(line: Column, marked: Column, kind: str = "variant") -> Column:
    """The line's record as a VARIANT or another type, from its ``marked_line``; NULL unless the line
    is exactly one JSON object."""
    alone = line.rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get(marked, "$[1]", "string") == MARK)
    return F.when(alone, F.try_variant_get(marked, "$[0]", kind))


def with_marked_line(lines: DataFrame, name: str) -> DataFrame:
    """``lines`` with the ``marked_line`` of each as column ``name``."""
    accept_repeated_keys(lines.sparkSession)
    return lines.withColumn(name, marked_line(F.col("line")))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets an object repeat a key, of which the last value counts; VARIANT parsing refuses such
    objects by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Text that a JSON reader may write in another form than the VARIANT does: of a number with a fraction
# or an exponent, an object or an array. Strings of such a form count as well.
_OTHER_FORM = r'^(-?[0-9]+[.E]|[\[{]|"-?Infinity"$)'


def plain_texts(line: Column, keys: Sequence[str], fractions: Sequence[str] = ()) -> Column:
    """Texts of the given different top-level keys, read from the line without a VARIANT: an array of
    the record and the mark, or of something else if the line is no record. ``fractions`` are keys whose
    numbers mostly have a fraction. See :func:`where_plain` for the lines that this suffices for."""
    found = ",".join(f"`{k.replace('`', '``')}`:{'variant' if k in fractions else 'string'}" for k in keys)
    both = F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{MARK}":""}}]')),
                       f"array<struct<{found},`{MARK}`:string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    texts = ",".join(f"_{i}:string" for i in range(len(keys)))
    return both.cast(f"array<struct<{texts},_mark:string>>")


def where_plain(found: Column, keys: Sequence[str], fractions: Sequence[str] = (),
                signed: Sequence[str] = ()) -> Column:
    """The texts ``found`` by :func:`plain_texts`, as a struct like that of :func:`record_texts`, where
    they are certain to equal those of :func:`field_text`; else NULL. Keys of ``signed`` must not begin
    with a minus sign, as it then matters whether they are numbers."""
    record = F.get(found, F.lit(0))
    plain = record.isNotNull() & (F.size(found) == 2) & (F.get(found, F.lit(1))["_mark"] == "")
    for i, key in enumerate(keys):
        text = record[f"_{i}"]
        other = text.rlike("E|Infinity$" if key in fractions else _OTHER_FORM)
        if key in signed:
            other |= text.startswith("-")
        plain &= ~F.coalesce(other, F.lit(False))
    return F.when(plain, F.struct(*[record[f"_{i}"].alias(f"_{i}") for i in range(len(keys))]))


def field(record: Column, key: str) -> Column:
    """Value of a top-level key as a VARIANT (NULL when absent)."""
    return F.try_variant_get(record, variant_path(key), "variant")


def record_texts(line: Column, marked: Column, keys: Sequence[str]) -> Column:
    """Texts of the given different top-level keys of the line's ``single_object``, found in one pass
    and without a copy of the record: a struct with the fields ``_0``, ``_1`` and so on, as names that
    differ only in case would be ambiguous. NULL where there is no such object."""
    found = ",".join(f"`{k.replace('`', '``')}`:string" for k in keys)
    return single_object(line, marked, f"struct<{found}>").cast(
        f"struct<{','.join(f'_{i}:string' for i in range(len(keys)))}>")


def field_text(record: Column, key: str, line: Column, text: Column) -> Column:
    """Text of a top-level key, given as ``text`` from :func:`record_texts`: strings decoded, numbers
    as their numeric text, objects and arrays as JSON; NULL for an absent key or a JSON null. Numbers
    too large for exact digits in a VARIANT are taken from ``line`` as they are written there."""
    schema = T.StructType([T.StructField(key, T.StringType())])
    # The plain searches spare most texts the pattern.
    inexact = ((text.contains("E") | text.endswith("Infinity"))
               & text.rlike(r"^-?[0-9.]+E[0-9]+$|^-?Infinity$")
               & (F.schema_of_variant(field(record, key)) != "STRING"))
    exact = F.from_json(line, schema)[key]
    # Beyond the range of doubles, only the line itself has the digits.
    written = F.regexp_extract(line, rf'"\Q{key}\E"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    exact = F.when(exact.rlike('^"-?Infinity"$'), written).otherwise(exact)
    return F.when(inexact, exact).otherwise(text)


def value_kind(value: Column) -> Column:
    """Coarse JSON kind of a VARIANT value: string, boolean, number, object, array,
    or NULL for a JSON null or a missing value. Integral and fractional numbers are
    both 'number' here; see :func:`number_text_is_integer`."""
    s = F.schema_of_variant(value)
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


# Text forms accepted when a typed column is given as a JSON string.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_TEXT = r"^[0-9]+$"
INTEGER_TEXT = r"^-?[0-9]+$"


def typed_value(record: Column, key: str, type_name: str, text: Column) -> Column:
    """Read a key as ``double`` or ``int`` under the staging rules, from its ``text``; NULL when absent
    or unconvertible. ``record`` is only needed for an int with a minus sign.

    A value is convertible from a JSON number, or from a string holding a decimal number (double) or
    only decimal digits (int); doubles must be finite and ints must fit in 32 bits.
    """
    # The text tells numbers from all other kinds but strings. Only a sign needs the kind.
    if type_name == "double":
        number = text.try_cast("double")
        value = F.when(text.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)
    elif type_name == "int":
        ok_text = text.rlike(DIGITS_TEXT) | (text.rlike(INTEGER_TEXT)
                                             & (value_kind(field(record, key)) == "number"))
        value = F.when(ok_text, text.try_cast("int"))
    else:
        raise ValueError(f"unsupported typed column {type_name}")
    return value


def number_text_is_integer(raw_text: Column) -> Column:
    """Whether a number's rendered text has neither fraction nor exponent."""
    return raw_text.rlike(INTEGER_TEXT)
