"""Text operators against plain Python on small made-up documents, odd rows included."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import (bpe, exact_dedup, importance, near_dedup, ngram_model, packing, preference,
                        quality_rules, sentencepiece_codec, sharding, token_store)
from encore.llm.elias_fano import EliasFano
from encore.plans.warehouse import new_run_dir

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n):
    draw = np.random.default_rng(seed)
    return [f"w{x}" for x in draw.integers(0, 4000, n)]


def rows():
    base = words(1, 60)
    near = [*base[:30], "changed", *base[31:]]
    return [(1, " ".join(base), "x"), (2, " ".join(base).upper(), None), (3, " ".join(near), "x"),
            (4, None, "x"), (5, "", "x"), (6, " \n", "x"), (7, "two words", "x"),
            (8, " ".join(words(2, 30_000)), "x"), (9, "a  b\n\n c\té 日本 ▁ <|endoftext|>", "x"),
            (10, "spam " * 400, "x"), (11, " ".join(base) + "\n", "x"),
            (12, " ".join(words(3, 50)), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert [i for i, r in got.items() if r.kept] == [1, 2, 3, 8, 11, 12]
    assert got[10].n_repeat_words == 400 and got[8].n_words == 30_000
    assert quality_rules.judge(none).count() == 0


def test_exact_dedup_in_batches(spark, docs, none):
    index = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digests"), 4)
    got = {r.doc_id: r for r in index.add(docs).collect()}
    assert got[1].keep_id == 11 and got[1].group_size == 2 and not got[1].kept
    assert {got[i].keep_id for i in (4, 5, 6)} == {6}
    again = index.add(docs.filter("doc_id = 1").withColumn("doc_id", F.lit(99))).first()
    assert again.keep_id == 11 and not again.kept
    assert index.add(none).count() == 0
    fresh = exact_dedup.DigestIndex(spark, new_run_dir(spark, "digests"), 4)
    assert exact_dedup.drop_copies(docs.unionAll(docs), fresh).count() == 9


def test_near_copies(docs, none):
    got = {r.doc_id: r for r in near_dedup.near_copies(docs, words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == {
        **{i: i for i in range(1, 13)}, 2: 1, 3: 1, 11: 1}
    assert got[7].n_shingles == 1 and got[4].n_shingles == 0
    assert near_dedup.near_copies(none).count() == 0


def test_ngram_scores(docs, none):
    frame = docs.select("doc_id", "text", (F.col("doc_id") % 5 == 1).alias("held_out"))
    got = {r.doc_id: r for r in ngram_model.score_texts(frame).collect()}
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t, _ in rows()}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (got[i].n_tokens, got[i].train_tokens) == (len(own), n)
        assert abs(got[i].base_score - base) < 1e-6 * max(1, abs(base))
        assert got[i].score < 0
    assert ngram_model.score_texts(frame.limit(0)).count() == 0


def test_importance(spark, docs, none):
    good = [(i, " ".join(f"good{x % 50}" for x in range(i, i + 60))) for i in range(60)]
    bad = [(100 + i, " ".join(f"bad{x % 50}" for x in range(i, i + 60))) for i in range(60)]
    both = spark.createDataFrame(good + bad, "doc_id long, text string")
    got = importance.resample(both, both.filter("doc_id < 100").select("text")).filter("kept")
    assert {r.doc_id for r in got.collect()} == set(range(60))
    assert importance.resample(docs, none.select("text")).filter("kept = true").count() == 12


def test_importance_drops_long_texts_with_a_few_unwanted_words(spark):
    # "vile" and "nasty" are the made-up unwanted words; half of the texts with them have labels.
    texts = [words(i, 300) for i in range(400)]
    for i in range(300, 400):
        texts[i][i % 300] = "vile"
        texts[i][(i * 7) % 290 + 5] = "nasty"
    table = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(400, None), (401, "")]
    labels = [(i, 1, int(i >= 300)) for i in range(0, 400, 2)] + [(None, None, None), (0, 1, None)]
    got = importance.resample_by_labels(
        spark.createDataFrame(table, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    dropped = {r.doc_id for r in got.filter("NOT kept").collect()}
    assert len(dropped & set(range(300, 400))) >= 95
    assert len(dropped - set(range(300, 400))) <= 5


def test_only_near_copies_count_as_one_text(spark):
    shared = " ".join(f"shared{i}" for i in range(10))
    texts = [f"{shared} {' '.join(words(i, 30))}" for i in range(100)]
    copies = [" ".join([*words(100, 60)[:i], "changed", *words(100, 60)[i:]]) for i in range(60)]
    table = spark.createDataFrame([(t,) for t in texts + copies], "text string")
    got = {r.text for r in importance.one_of_near_copies(table).collect()}
    assert got >= set(texts) and len(got) == 101


def whole_ids(text, end):
    tokenizer = bpe.encoder(bpe.default_file())._tokenizer
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_token_store_round_trip(spark, docs):
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(docs, path, bpe.default_file())
    got, start = token_store.read_tokens(spark, path).orderBy("doc_id").collect(), 0
    for r, (i, text, _) in zip(got, rows(), strict=True):
        ids = whole_ids(text, 0)
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_token_store_finds_single_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 100)
    path = new_run_dir(spark, "tokens")
    repeated = docs.unionAll(docs.filter("doc_id IN (3, 4)")).unionAll(
        docs.filter("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))
    token_store.write_tokens(repeated, path, bpe.default_file())
    wanted = spark.createDataFrame([(1,), (3,), (3,), (8,), (12,), (99,), (None,)], "doc_id long")
    got = token_store.find_tokens(spark, path, wanted).collect()
    every = token_store.read_tokens(spark, path).collect()
    assert sorted(got, key=lambda r: r.start) == sorted(
        (r for r in every if r.doc_id in (1, 3, 8, 12, None)), key=lambda r: r.start)
    assert len(got) == 6


def test_elias_fano():
    values = np.cumsum(np.random.default_rng(0).integers(0, 3000, 5000))
    coded = EliasFano.of(values)
    assert coded.values().tolist() == values.tolist()
    assert [coded.select(i) for i in range(0, 5000, 97)] == values[::97].tolist()


def test_packing_covers_every_token_once(docs, none):
    got = packing.pack_documents(docs, bpe.default_file()).collect()
    for i, text, _ in rows():
        own = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = np.array(whole_ids(text, 1), "<u4").tobytes()
        assert b"".join(r.ids for r in own) == ids
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    for s in {r.sequence_id for r in got}:
        window = sorted((r for r in got if r.sequence_id == s), key=lambda r: r.offset)
        size = sum(r.length for r in window)
        assert [r.offset for r in window] == np.cumsum([0, *[r.length for r in window]])[:-1].tolist()
        assert size <= 2048 and window[0].padded_length in (size, 2048)
    assert packing.pack_documents(none, bpe.default_file()).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, none):
    data = [(i, f"copy {i % 10}" if i < 100 else f"single {i}") for i in range(803)]
    got = sharding.assign_shards(spark.createDataFrame(data, "doc_id long, text string")).collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes.values()) == {100, 101} and len(got) == 803
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n))
               for s, n in sizes.items())
    texts = {(r.doc_id % 10, r.shard) for r in got if r.doc_id < 100}
    assert len(texts) <= 14  # 10 groups, nearly all in one shard each
    assert sharding.assign_shards(none).count() == 0


def test_shards_split_only_groups_that_fit_into_none(spark):
    def shards_by_text(texts):
        got = sharding.assign_shards(spark.createDataFrame(
            list(enumerate(texts)), "doc_id long, text string")).collect()
        sizes = Counter(r.shard for r in got)
        assert len(got) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
        assert len({(r.shard, r.slot) for r in got}) == len(texts)
        found = {}
        for r in got:
            found.setdefault(texts[r.doc_id], set()).add(r.shard)
        return found

    pairs = [f"pair {i // 2}" for i in range(240)]
    found = shards_by_text(["large"] * 800 + pairs + [f"single {i}" for i in range(1360)])
    assert len(found.pop("large")) == 3 and {len(x) for x in found.values()} == {1}
    found = shards_by_text([f"pair {i // 2}" for i in range(2400)])  # no other rows make room
    assert {len(x) for x in found.values()} == {1}


def test_preferences_share_the_common_prefix(spark):
    # Made-up turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, None, None)]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (2, 0, None, None)]
    schema = "conv_id long, turn long, role string, text string"
    got = preference.format_preferences(*(spark.createDataFrame(x, schema)
                                          for x in (chosen, rejected))).collect()
    assert sorted((r.conv_id, r.part) for r in got) == [
        (1, "chosen"), (1, "prompt"), (1, "rejected"), (2, "prompt")]
    assert {r.rendered[r.loss_start:r.loss_end] for r in got if r.loss_end} == {
        "good<|end|>", "bad<|end|>"}


def test_sentencepiece_round_trip_and_best_path(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert all(r.decoded == r.text for r in got)
    pieces = {"a": (0, -1.0), "b": (1, -1.0), "ab": (2, -1.5), "abb": (3, -1.7), "b ": (4, -0.1)}
    codec = sentencepiece_codec.Codec(pieces, list(range(10, 266)))

    def best(text):  # over all ways to cut the text
        return 0.0 if not text else max(
            [s + best(text[len(p):]) for p, (_, s) in pieces.items() if text.startswith(p)]
            or [float("-inf")])

    scores = {x: s for x, s in pieces.values()}
    for text in ("abb", "aabbab", "babb b abb"[:4], "abab"):
        assert abs(sum(scores[x] for x in codec.best_path(text)) - best(text)) < 1e-9


def test_merge_ranks_serve_as_probabilities():
    import sentencepiece
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "The committee is only here to read what was often written before the first of May."
    merged = sentencepiece.SentencePieceProcessor(model_file=model).encode(text)
    assert len(sentencepiece_codec.codec(model).encode(text)) <= len(merged)
