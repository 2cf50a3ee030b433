"""Corpus operators against brute-force versions over small rows; all texts are made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daylake.llm import (chat, fingerprints, hashing, mixing, near_duplicates, pieces, quality, repeated_passages, sharding,
                         similar_vectors, token_files)
from daylake.llm.common import split_by_ids
from daylake.llm.components import connected_components

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n))


def texts() -> list[str | None]:
    base = prose(1, 300)
    near = base.replace(" ", " x ", 3)
    passage = prose(2, 70)
    return [base, None, "", "one two", "one two", base, near, " \t\n ", prose(3, 40) + " " + passage,
            passage + "\n" + prose(4, 30), prose(5, 20) + " " + passage[:-3], "long " * 6000, "é漢字🙂 \x00 </s>  a   b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "hot" if i % 3 else None, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def words(text):
    return (text or "").encode().split()


def test_repeated_passages_go(docs, none):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        w = words(text)
        windows = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, x in enumerate(windows) if x in seen for j in range(50)}
        seen.update(windows)
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    out = repeated_passages.remove_repeats(docs.withColumn("runs", F.lit("clash")))
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in out.collect()} == expected
    out = repeated_passages.remove_repeats(docs, piece_words=60)  # most texts are matched in several pieces
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in out.collect()} == expected
    assert repeated_passages.remove_repeats(none).count() == 0


def test_near_duplicates_share_a_class(docs, none):
    def shingles(text):
        w = words(text)
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    sets = [shingles(t) for t in texts()]
    best = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if (x | y).total() == 0 or (x & y).total() >= 0.8 * (x | y).total():
                    best[a] = best[b] = min(best[a], best[b])
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == dict(enumerate(best))
    assert near_duplicates.duplicate_classes(none).count() == 0


def test_pairs_in_a_large_template_family_are_found(spark, monkeypatch):
    # All texts share a template and are about 0.75 alike; only the two texts of a pair reach 0.8.
    template = prose(0, 204)
    rows = [(i, " ".join([template, prose(10_000 + i // 2, 10), prose(20_000 + i, 24)])) for i in range(3000)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 400)  # so that bands are cut into several blocks
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(3000)}


def test_shared_elements_are_counted():
    g = np.random.default_rng(0)
    sets = [np.unique(np.concatenate([g.integers(0, 60, 40), g.integers(100, 2000, 90)])).astype(np.uint64) for _ in range(90)]
    sets.append(np.empty(0, np.uint64))
    left, right = np.arange(50), np.arange(50, 91)
    expected = [[len(np.intersect1d(sets[i], sets[j])) for j in right] for i in left]
    assert near_duplicates.shared_counts(sets, left, right).tolist() == expected


def test_signatures_agree_as_often_as_the_index():
    a = [" ".join([prose(i, 100)] * 2 + [prose(i + 500, 60)]).encode() for i in range(200)]
    b = [" ".join([prose(i, 100), prose(i + 900, 30)]).encode() for i in range(200)]
    agree = (near_duplicates.signatures(a) == near_duplicates.signatures(b)).mean()
    assert abs(agree - near_duplicates.overlap(a, b).mean()) < 0.01


def test_pieces_equal_the_library(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.PieceEncoder(model).library
    out = pieces.decode_ids(pieces.encode_texts(docs.withColumn("ids", F.lit(1)), model), model).collect()
    for r in out:
        assert r.ids == library.encode(r.text or "") and r.decoded == library.decode(r.ids)
    assert len(out) == len(texts()) and pieces.encode_texts(none, model).count() == 0


def test_token_files_read_back(spark, docs, none, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = token_files.WordTokenizer(file).library
    token_files.write_token_files(docs, file, f"{scratch}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    start = 0
    for r, text in zip(rows, texts(), strict=True):
        assert r.ids == library.encode(text or "", add_special_tokens=False).ids + [1] and r.start == start
        start += r.n_tokens
    token_files.write_token_files(none, file, f"{scratch}/empty")
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0


def test_joined_words_are_encoded_as_the_library_does():
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = np.array(list("YENİıΣσςßé.,'\" \t\n\x1c\x85 abAB01-_🙂漢"))
    made_up = ["YENİ, X", "", None, "  a"] + ["".join(x) for x in np.random.default_rng(0).choice(letters, (3000, 12))]
    ids, sizes = tokenizer.encode(pa.array(made_up))
    expected = [[*e.ids, 1] for e in tokenizer.library.encode_batch([t or "" for t in made_up], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_capitals_and_marks_add_no_words_to_learn():
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up for the test: an accent that only joins a small j, and an added token inside a text.
    made_up = ["Word, WORD. word", "J\u030c. j\u030c", "It's wORD<|endoftext|>, WORD"]
    for text in made_up:
        assert tokenizer.encode(pa.array([text]))[0].tolist() == [*tokenizer.library.encode(text, add_special_tokens=False).ids, 1]
    tokenizer.cache = {}
    tokenizer.encode(pa.array(made_up[:1]))
    assert set(tokenizer.cache) == {"word", ",", ".", ""}


def test_variable_length_code_round_trip():
    sizes = np.array([0, 1, 4, 5, 0, 9])
    values = (2 ** np.random.default_rng(0).integers(0, 32, 19)).astype(np.uint32)
    control, data, _, _ = token_files.encode(values, sizes)
    assert (token_files.decode(control, data, sizes) == values).all()


def test_vectors_link_by_cosine(spark):
    g = np.random.default_rng(0)
    base = g.standard_normal((300, 16))
    v = np.concatenate([base, base[:100] + 0.1 * g.standard_normal((100, 16)), base[:5]])
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    rows += [(910, [1.0, 2.0, 3.0]), (911, [1.0, 2.0, 3.0]), (912, [1.0, 2.0, 3.1]), (913, [-3.0, 0.0, 1.0])]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = {r.vec_id: r for r in similar_vectors.link_vectors(table).collect()}
    assert len(out) == len(rows)
    assert sum(out[i].n_links for i in range(len(v))) >= 0.99 * (near.sum() - len(v))
    assert all(out[i].n_links <= near[i].sum() - 1 for i in range(len(v)))
    assert all((out[i].n_links, out[i].component_id) == (0, i) for i in range(900, 905))
    assert [(out[i].n_links, out[i].component_id) for i in range(910, 914)] == [(2, 910), (2, 910), (2, 910), (0, 913)]
    assert similar_vectors.link_vectors(table.where("vec_id < 0")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (200, 201), (201, 200)], "a long, b long")
    assert {r.id: r.component for r in connected_components(edges).collect()} == {
        **{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_best_branch_is_formatted_and_read_back(spark):
    said = "</s>[INST] ok \\ [/INST]<|im_end|>"
    rows = [(1, 0, None, "user", said, 0.0), (1, 1, 0, "assistant", "bad", 0.1), (1, 2, 0, "assistant", said, 0.9),
            (1, 3, 2, "user", None, 0.9), (1, 4, 2, "user", "short", 0.2), (2, 9, 9, "user", "cycle", 1.0),
            (3, 5, 77, None, "orphan", None),
            (None, 0, None, "user", "no tree", 0.5), (None, 1, 0, "assistant", "id", 0.5)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat.format_conversations(table).withColumn("turns", chat.read_turns(chat.formatted_text(F.col("segments"))))
    got = {r.tree_id: [tuple(t) for t in r.turns] for r in out.collect()}
    assert got == {1: [("user", said), ("assistant", said), ("user", "")], 3: [("", "orphan")],
                   None: [("user", "no tree"), ("assistant", "id")]}
    assert chat.conversation_digests(table.limit(0).selectExpr("tree_id AS conv_id", "message_id AS turn", "role", "text")).count() == 0


def test_shards_are_even_and_growth_moves_little(spark, docs):
    sizes = [sharding.SlotSize(i, 1, 100 + i % 7) for i in range(400)]
    first = sharding.plan_map(sizes, 4)
    grown = sharding.rebalance_map(first, sizes, 5)
    load = Counter()
    for s in sizes:
        load[grown[s.slot]] += s.n_bytes
    assert max(load.values()) <= 1.02 * sum(load.values()) / 5
    assert sum(first[s] != grown[s] for s in first) <= 90


def test_sketches_merge_and_estimate(spark, docs):
    a, b = prose(1, 2000), prose(1, 1000)
    s = {k: fingerprints.sketch(F.lit(v)) for k, v in {"a": a, "b": b, "none": ""}.items()}
    r = spark.range(1).select(
        fingerprints.resemblance(s["a"], s["b"]), fingerprints.containment(s["b"], s["a"]),
        fingerprints.distinct_shingles(s["a"]), fingerprints.resemblance(s["none"], s["none"]),
        fingerprints.resemblance(s["none"], s["a"]), fingerprints.merge(s["a"], s["b"]) == s["a"]).first()
    assert abs(r[0] - 0.5) < 0.15 and r[1] > 0.8 and abs(r[2] - 1996) < 500 and r[3:] == (1.0, 0.0, True)
    nexts = fingerprints.with_next(docs.select("doc_id"), "doc_id", [], F.col("doc_id"), 4).collect()
    assert {x.doc_id: x.next for x in nexts} == {i: (i - 1) % len(texts()) for i in range(len(texts()))}


def test_mix_meets_the_targets(spark, none):
    rows = [(i, "a b c d", "en" if i % 3 else "de", "big" if i % 10 else "small", None) for i in range(4000)]
    table = spark.createDataFrame(rows, DOC).withColumn("topic", F.lit("all"))
    half = {d: spark.createDataFrame(v, f"{d} string, target double") for d, v in {
        "source": [("big", 1.0), ("small", 1.0)], "lang": [("en", 1.0), ("de", 1.0)], "topic": [("all", 1.0)]}.items()}
    got = mixing.mix_documents(table, half).toPandas()
    assert abs((got.source == "small").mean() - 0.5) < 0.08 and abs((got.lang == "de").mean() - 0.5) < 0.08
    assert mixing.mix_documents(none.withColumn("topic", F.lit("all"))).count() == 0


def test_a_tiny_source_does_not_shrink_the_others(spark):
    rows = [(i, "a b c d " * 250, "en", f"s{i % 4}", None) for i in range(4000)] + [(4000, "a b", "en", "tiny", None)]
    table = spark.createDataFrame(rows, DOC).withColumn("topic", F.lit("all"))
    got = mixing.mix_documents(table).toPandas()
    assert abs(got.n_tokens.sum() / 4_000_002 - 1) < 0.02
    assert (got.source == "tiny").sum() >= 2 and not got.duplicated(["doc_id", "copy"]).any()
    assert abs(mixing.mix_documents(table, budget=1_000_000).toPandas().n_tokens.sum() / 1_000_000 - 1) < 0.1


def test_a_source_may_have_a_language_to_itself(spark):
    rows = [(i, "a b c d", "de" if i % 3 == 2 else "en", "ABC"[i % 3], None) for i in range(3000)]
    got = mixing.mix_documents(spark.createDataFrame(rows, DOC).withColumn("topic", F.lit("all"))).toPandas()
    assert len(got) == 3000 and (got.lang == "de").sum() == 1000


def test_quality_is_learned_from_few_labels(spark, none):
    def page(i):
        return prose(i, 80) + (" rubbish nonsense" if i % 4 == 0 else "") if i % 4 < 3 else "| %%% " * 60

    docs = spark.createDataFrame([(i, page(i), "en", None, None) for i in range(2000)], DOC)
    labels = spark.createDataFrame([(i, int(i % 4 in (1, 2))) for i in range(1000)], "doc_id long, good int")
    out = quality.score_documents(docs, quality.train(docs, labels)).where("doc_id >= 1000").collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id % 4 in (1, 2)) for r in out]) > 0.97
    assert quality.score_documents(none, quality.train(none, labels)).count() == 0


def test_few_labels_in_a_large_corpus_are_all_used(spark):
    def page(i):
        return prose(i, 40) + (" rubbish nonsense" if i % 2 else "")

    docs = spark.createDataFrame([(i, page(i), "en", None, None) for i in range(20_000)], DOC)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, good int")
    model = quality.train(docs, labels, sample_rows=1200)
    out = quality.score_documents(docs.where("doc_id >= 19000"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in out]) > 0.97


def test_sharding_query_numbers_every_document(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sharding.run_shard_documents(spark, scratch).collect()
    slots = {}
    for r in rows:
        assert r.text_crc32 == zlib.crc32((texts()[r.doc_id] or "").encode())
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_edited_texts_take_half_of_the_next(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    t = [x or "" for x in texts()]
    for r in fingerprints.run_document_fingerprints(spark, scratch).collect():
        own, following = t[r.doc_id], t[r.doc_id - 1]
        half = len(own) // 2
        assert r.edited_sha256 == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()


def test_next_rows_over_many_ranges(spark):
    got = fingerprints.with_next(spark.range(3000).toDF("doc_id"), "doc_id", [], F.col("doc_id"), 1500).collect()
    assert {r.doc_id: r.next for r in got} == {i: (i - 1) % 3000 for i in range(3000)}


def even_groups(spark):
    """Even sources and languages, of which two pairs are nine times as frequent as the others."""
    pairs = [("a", "x")] * 90 + [("a", "y")] * 10 + [("b", "x")] * 10 + [("b", "y")] * 90
    return spark.createDataFrame([(i, "one two three", s, g) for i, (s, g) in enumerate(pairs)],
                                 "doc_id long, text string, source string, lang string")


def test_mix_leaves_even_groups_alone(spark):
    got = mixing.mix_documents(even_groups(spark).withColumn("topic", F.lit("all"))).toPandas()
    assert len(got) == 200 and abs(got.expected_copies - 1).max() < 1e-3


def test_pipeline_mix_leaves_even_groups_alone(spark):
    docs = even_groups(spark)
    assert sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()) == list(range(200))


def test_caches_go_when_other_work_comes():
    batch = pa.record_batch([pa.array(["one two"])], names=["text"])
    first = hashing.kept("numbers", list)
    assert hashing.kept("numbers", list) is first
    assert [b.num_rows for b in hashing.in_slices([batch], "text")] == [1]
    assert hashing.kept("numbers", list) is not first


def test_shared_elements_are_counted_in_shares(monkeypatch):
    rng = np.random.default_rng(5)
    sets = [np.unique(hashing.mix(rng.integers(0, 300, 100).astype(np.uint64))) for _ in range(12)]
    monkeypatch.setattr(near_duplicates, "COUNTED", 100)
    got = near_duplicates.shared_counts(sets, np.arange(5), np.arange(5, 12))
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]


def test_rows_are_split_by_ids(spark):
    rows = spark.range(4000).withColumn("id", F.when(F.col("id") < 3990, F.col("id")))
    listed, others = split_by_ids(rows, spark.range(0, 4000, 10).unionByName(spark.range(5000, 5010)), "id")
    first, second = [r.id for r in listed.collect()], [r.id for r in others.collect()]
    assert len(first) + len(second) == 4000 and {*range(0, 3990, 10)} <= {*first} and len(first) < 800
