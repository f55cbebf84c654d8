"""Quality classification by importance resampling with hashed n-gram models.

Two bag-of-n-grams models, each a table of ``BUCKETS`` hashed one- and two-word counts, tell how
likely target text (labelled good) and raw text (everything) would produce a document. The log of
their ratio is its importance weight. Adding Gumbel noise to the weights and taking the k greatest
sums draws k documents without replacement, in proportion to their weights.

A fifth of the good labelled documents is held out of the target model. k is the number of documents
whose weight reaches the level that all but a thousandth of these reach, less ``MARGIN``: a draw then
keeps nearly every document like the target, and only documents near that level depend on chance. The
noise comes from a hash of the row, so the same rows give the same draw.

A few unwanted words barely move the weight of a long text, so texts labelled unwanted (toxic ones)
get a ratio of their own: target over unwanted text, by words that each document counts once. Only
strong evidence is added up, below ``STRONG`` a word, which does not grow with the length of a clean
text. Near copies count as one document here, or a large group would make its own words look unwanted.
A second draw by this weight works like the first, without ``MARGIN``; what both keep is kept.

The models of labelled text learn from at most ``LABELLED`` documents of a kind, those with the
smallest hashes; the raw model counts every whole text. Null and empty texts have weight 0 and ties at
the last place all stay. Repeated rows are judged alike. Without any good labelled document nothing can
be told, and everything stays; without unwanted ones the second weight is 0. An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.frames import limit_batches, stored, with_text_columns
from encore.llm.near_dedup import near_copies
from encore.llm.words import ngrams, split_words, text_slices

BUCKETS = 1 << 20
PARTS = 64
PRIOR = 8.0
LABELLED = 200_000
MARGIN = 5.0
WORD_PRIOR = 3.0
STRONG = -2.0


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Text index and bucket of each n-gram, single words first, and the number of these."""
    words = split_words(texts, lower=False)
    found = [ngrams(words, n) for n in (1, 2)]
    return (np.concatenate([t for t, _ in found]),
            (np.concatenate([h for _, h in found]) % np.uint64(BUCKETS)).astype(np.int64),
            len(found[0][0]))


def _once_a_text(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(text * BUCKETS + bucket), BUCKETS)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, hashes = ngrams(split_words(texts, lower=False), 1)
    return _once_a_text(text, (hashes % np.uint64(BUCKETS)).astype(np.int64))


def one_of_near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """One text of each group of near copies, by runs of two words as the models count them."""
    texts = stored(docs.select(F.col(f"`{text}`").alias("text")).distinct()
                   .withColumn("id", F.xxhash64("text")), "labelled")
    copies = near_copies(texts, words=2, doc_id="id").filter("NOT kept").select(
        F.col("doc_id").alias("id"))
    return texts.join(copies, "id", "left_anti").select(F.col("text").alias(text))


def bucket_counts(docs: DataFrame, text: str = "text", find=_buckets) -> np.ndarray:
    """How often each bucket that ``find`` returns, of n-grams by default, occurs in all texts. Each task sums up what it reads; its sums
    are added up by part of the table, in a stream, and only the whole table comes back."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                total += np.bincount(find(part)[1], minlength=BUCKETS)
        yield from as_parts(dict(enumerate(total.reshape(PARTS, -1))))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(n, np.int64)
        yield from as_parts(sums)

    def as_parts(sums: dict[int, np.ndarray]):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()),
             pa.array([n.tobytes() for n in sums.values()], pa.binary())], names=["part", "n"])

    limit_batches()
    rows = (docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "part int, n binary")
            .repartition("part").mapInArrow(add, "part int, n binary").collect())
    out = np.zeros((PARTS, BUCKETS // PARTS), np.int64)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["n"], np.int64)
    return out.ravel()


def log_ratios(target: np.ndarray, raw: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """Log of target over raw probability by bucket. ``prior`` counts drawn from the raw model are
    added to each bucket, so that the absence of a rare n-gram from the target says little."""
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + prior) / (expected + prior))


def with_weights(docs: DataFrame, ratios: np.ndarray, word_ratios: np.ndarray,
                 text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight`` and ``unwanted_weight`` of each whole text."""
    # Two tables of 4 MB, whatever the input.
    shared = docs.sparkSession.sparkContext.broadcast(
        (ratios.astype(np.float32), np.where(word_ratios < STRONG, word_ratios, 0).astype(np.float32)))

    def weigh(texts: pa.Array) -> list:
        by_ngram, by_word = shared.value
        text_, bucket, n_words = _buckets(texts)
        strong = np.flatnonzero(by_word[bucket[:n_words]])
        where, word = _once_a_text(text_[strong], bucket[strong])
        return [np.bincount(at, by[b], minlength=len(texts)).astype(np.float64)
                for at, by, b in ((text_, by_ngram, bucket), (where, by_word, word))]

    return with_text_columns(docs, text, "log_weight double, unwanted_weight double", weigh)


def kth_greatest(df: DataFrame, column: str, k: int) -> float:
    """The k-th greatest value of ``column``, found by counting in ever narrower ranges."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    while high > low:
        step = (high - low) / 1000
        if low + step <= low or high - step >= high:
            break
        cell = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        above = 0
        cells = df.filter(F.col(column).between(low, high)).groupBy(cell.alias("c")).agg(
            F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).collect()
        for r in sorted(cells, key=lambda r: -r["c"]):
            if above + r["n"] >= k:
                k, low, high = k - above, r["a"], r["b"]
                break
            above += r["n"]
    return low


def resample(docs: DataFrame, good: DataFrame, unwanted: DataFrame | None = None,
             text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight`` and ``unwanted_weight``, the perturbed ``draw_key`` and
    ``unwanted_key``, and ``kept``. ``good`` and ``unwanted`` hold texts in a column of the same
    name."""
    weights = {"log_weight": "draw_key", "unwanted_weight": "unwanted_key"}
    held_out = F.pmod(F.xxhash64(F.col(f"`{text}`")), F.lit(5)) == 0
    target = bucket_counts(good.filter(~held_out), text)
    levels = [None]
    if target.sum():
        ratios = log_ratios(target, bucket_counts(docs, text))
        word_ratios = log_ratios(*[
            bucket_counts(one_of_near_copies(texts, text), text, _distinct_words)
            for texts in (good.filter(~held_out), good.limit(0) if unwanted is None else unwanted)], WORD_PRIOR)
        levels = with_weights(good.filter(held_out), ratios, word_ratios, text).agg(
            *[F.percentile_approx(w, 0.001, 100_000) for w in weights]).first()
    if levels[0] is None:
        return docs.withColumns({c: F.lit(0.0) for c in [*weights, *weights.values()]}
                                | {"kept": F.lit(True)})
    row = [F.col(f"`{c}`") for c in [text, *[c for c in docs.columns if c != text]]]

    def noise(n: int):
        chance = (F.pmod(F.xxhash64(F.lit(seed + n), *row), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return -F.log(-F.log(chance))

    weighed = with_weights(docs.withColumns({k: noise(n) for n, k in enumerate(weights.values())}),
                           ratios, word_ratios, text)
    weighed = weighed.withColumns({k: F.col(k) + F.col(w) for w, k in weights.items()})
    # Only the numbers are stored; the texts are weighed once more on the way out.
    keys = stored(weighed.select(*weights, *weights.values()), "importance")
    kept = F.lit(True)
    for (weight, key), level in zip(weights.items(), (levels[0] - MARGIN, levels[1])):
        k = keys.filter(F.col(weight) >= level).count()
        kept &= F.col(key) >= kth_greatest(keys, key, k)
    return weighed.withColumn("kept", kept)


def labelled_texts(docs: DataFrame, labels: DataFrame, which: str, most: int = LABELLED) -> DataFrame:
    """Texts of documents with a label for which ``which`` holds, ``most`` at most."""
    ids = labels.filter(which).select(F.col("doc_id").alias("_labelled")).distinct()
    ids = ids.orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    # At most ``most`` ids of 8 bytes, so the texts need not be shuffled.
    return docs.join(F.broadcast(ids), F.col("doc_id") == F.col("_labelled"), "left_semi").select("text")


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``resample`` towards what is labelled good, and away from what is labelled toxic."""
    return resample(docs, *labelled_kinds(docs, labels))


def labelled_kinds(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts labelled good, and texts labelled toxic."""
    return (labelled_texts(docs, labels, "quality = 1 AND coalesce(toxic, 0) = 0"),
            labelled_texts(docs, labels, "toxic = 1"))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return resample_by_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")


def likely_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that importance resampling keeps."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    # Own names for the other columns, which may be called like those of ``resample``.
    named = docs.toDF(*["text" if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)])
    kept = resample(named, *labelled_kinds(docs, labels)).filter("kept")
    return kept.select(*named.columns).toDF(*docs.columns)
