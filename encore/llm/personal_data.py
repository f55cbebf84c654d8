"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Each kind has a pattern that proposes spans from left to right, a test of the proposed text and a
score. Card numbers must pass the Luhn check and account numbers (IBAN) leave 1 modulo 97; proposals
that fail are dropped and not tried again at another length. A word such as "phone" within ``NEAR``
characters before a span adds ``CONTEXT`` to its score. Spans below ``LEAST`` are dropped: e-mail
addresses, IP addresses, card numbers and international phone numbers reach it by themselves, while
local phone numbers and social security numbers need such a word, since other numbers look like them.

Everything runs as Spark expressions, row by row. The pieces between proposals give their places: a
running sum of lengths, taken over ``CHUNK`` proposals at a time so that a text with very many of them
takes no quadratic time. Places count code points; ends are exclusive.

Null and empty texts have no spans. Repeated rows get equal results, null ids stay null, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 500
NEAR = 50
CONTEXT = 0.4
LEAST = 0.5
PHONE_WORDS = "phone|call|tel|mobile|fax"
SPAN = "struct<kind: string, start: long, end: long, score: double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_account(value: Column) -> Column:
    """The first four characters go to the end, letters count from 10, and 1 must be left."""
    code = F.regexp_replace(value, " ", "")
    signs = F.split(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), "")

    def add(rest: Column, sign: Column) -> Column:
        letter = sign >= "A"
        number = F.when(letter, F.ascii(sign) - 55).otherwise(F.ascii(sign) - 48)
        return ((rest * F.when(letter, 100).otherwise(10) + number) % 97).cast("int")
    return F.char_length(code).between(15, 34) & (
        F.aggregate(F.filter(signs, lambda s: s != ""), F.lit(0), add) == 1)


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """Texts without ``hint`` have no such span and are passed over. ``pattern`` proposes; possessive
    quantifiers and the test of the character before keep it linear in the text without changing what
    is found first."""

    name: str
    hint: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column]
    words: str


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.6, lambda v: F.lit(True), "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         0.5, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), r"\bip\b|address|host|server"),
    Kind("card", "(?:[0-9][ -]?){12}[0-9]", r"[0-9](?:[ -]?[0-9])++", 0.6, _is_card,
         "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.5,
         lambda v: F.char_length(_digits(v)).between(9, 15), PHONE_WORDS),
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}"
         r"(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.6, _is_account, "iban|account|bank"),
    # The first form takes up international numbers, which have a kind of their own.
    Kind("local_phone", "[0-9]{3}[ .-][0-9]{4}", r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9])"
         r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", 0.2,
         lambda v: ~v.startswith("+"), PHONE_WORDS),
    Kind("social_security", "[0-9]-[0-9]{2}-[0-9]{4}",
         "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2,
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), r"\bssn\b|social security"),
)
BASE = ("email", "ip", "card", "phone")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order."""
    # Each proposal with the piece of text before it; the last piece has no proposal.
    found = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda before, value: F.struct(
            F.char_length(before).cast("bigint").alias("gap"), value.alias("value"),
            F.char_length(value).cast("bigint").alias("size"),
            F.right(before, F.lit(NEAR)).alias("before")))

    def placed(items: Column) -> Column:
        """``items`` with their starts, counted from the first one's gap."""
        def add(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            return F.struct((start + x["size"]).alias("at"), F.concat(state["out"], F.array(F.struct(
                start.alias("start"), x["size"].alias("size"), x["value"].alias("value"),
                x["before"].alias("before")))).alias("out"))
        empty = F.array().cast("array<struct<start:bigint,size:bigint,value:string,before:string>>")
        return F.aggregate(items, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("out")),
                           add)

    def score(x: Column) -> Column:
        near = F.lower(x["before"]).rlike(kind.words)
        return F.lit(kind.score) + F.when(near, CONTEXT).otherwise(0.0)

    def spans(chunk: Column, offset: Column) -> Column:
        sure = F.filter(chunk["out"], lambda x: kind.confirm(x["value"]) & (score(x) >= LEAST))
        return F.transform(sure, lambda x: F.struct(
            F.lit(kind.name).alias("kind"), (offset + x["start"]).alias("start"),
            (offset + x["start"] + x["size"]).alias("end"), score(x).alias("score")))

    def join(state: Column, chunk: Column) -> Column:
        return F.struct((state["at"] + chunk["at"]).alias("at"),
                        F.concat(state["out"], F.array(spans(chunk, state["at"]))).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"),
                     F.array().cast(f"array<array<{SPAN}>>").alias("out"))
    proposals = F.filter(found, lambda x: x["value"].isNotNull())
    return F.flatten(_bound(proposals, lambda items: F.aggregate(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / CHUNK).cast("int")),
                    lambda i: placed(F.slice(items, i * CHUNK + 1, CHUNK))),
        start, join)["out"]))


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end, score), by kind as in ``KINDS``, then by
    start. Spans of different kinds may overlap."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def found(kind: Kind) -> Column:
        # Only e-mail addresses do without digits, and many texts have none.
        hinted = whole.rlike(kind.hint) if kind.name == "email" else (
            whole.rlike("[0-9]") & whole.rlike(kind.hint))
        return F.when(hinted, _spans(whole, kind)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return docs.withColumn(name, F.concat(*[found(kind) for kind in KINDS]))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans that need no context,
    and all spans as ``kind:start:end``."""
    docs = find_personal_data(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return docs.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256)
        .alias("base_sha256"), written(F.col("spans")).alias("spans"))
