"""The corpus operators against brute force, round trips and held-out rows.

All texts, secrets and vectors here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import sys
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from monthcast.llm import (byte_bpe, exact_dedup, mixing, near_dedup, queries, resharding, secrets, toxicity, training_order,
                           url_rules, vector_graph)

WORDS = [a + b for a in "ba ke li mo nu sa te vi wo zu".split() for b in "ra del min tok sur pan".split()]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a null id, repeated rows, a very long text and clashing column names."""
    rng = random.Random(4)
    long = _text(rng, 30_000)
    rows = [(1, "one two\tthree", "a", 7), (2, "one  two three", "b", 7), (3, None, None, 7), (4, "", "a", None),
            (5, long, "a", 7), (6, long + " end", "a", 7), (None, "one two three", "b", 7), (7, "same", "b", 7),
            (7, "same", "b", 7), (8, "日本 é ½ 🙂", None, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def test_exact_groups(odd_docs, no_docs):
    got = {(r["doc_id"], r["text_sha256"]): (r["keep_id"], r["group_size"])
           for r in exact_dedup.duplicate_groups(odd_docs, fan_in=2).collect()}
    rows = [(r["doc_id"], re.sub(r"[ \t-\r]+", " ", r["text"] or "")) for r in odd_docs.collect()]
    for doc, text in rows:
        same = [i for i, t in rows if t == text]
        want = min((i for i in same if i is not None), default=None), len(same)
        assert got[doc, hashlib.sha256(text.encode()).hexdigest()] == want
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({t for _, t in rows})
    assert exact_dedup.duplicate_groups(no_docs).count() == 0 == exact_dedup.drop_copies(no_docs).count()


def test_mix_reaches_targets(spark, no_docs):
    rng = random.Random(5)
    rows = [(i, _text(rng, 20), "abc"[i % 3] if i % 7 else None) for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source").agg(F.sum(F.expr("size * copies")).alias("taken"), F.max("target").alias("target"),
                                         F.max("source_size").alias("size"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.15 and r["target"] <= 3 * r["size"] and r["most"] <= 3
    assert mixing.mixed_documents(no_docs).count() == 0


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(10)
    rows = [(i, _text(rng, min(int(8 * rng.paretovariate(0.9)), 300)), f"s{i % 12:02}") for i in range(480)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source").agg(F.sum(F.expr("size * copies")).alias("taken"),
                                         F.max("target").alias("target")).collect():
        assert abs(r["taken"] / r["target"] - 1) < 0.1


def test_mix_keeps_odd_rows_whole(odd_docs):
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.count() == odd_docs.count() and mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_flow_moves_the_fewest_bytes():
    old, size = np.repeat(np.arange(3), 50), np.full(150, 10)
    new = resharding.assign_blocks(old, size, resharding.equal_capacities(1500, 5))
    assert np.bincount(new, size).tolist() == [300] * 5
    assert (size * (old != new)).sum() == 600  # three shards keep all they have room for
    flow = resharding.minimum_cost_flow([4, 4], [4, 4], [[1, 2], [1, 5]])
    assert (flow * [[1, 2], [1, 5]]).sum() == 12


def test_shards_have_gapless_slots(odd_docs, no_docs):
    placed = resharding.reshard(odd_docs, 2, 3).collect()
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == odd_docs.count() and resharding.reshard(no_docs, 2, 3).count() == 0


def test_secrets_by_shape_and_entropy(spark, odd_docs):
    random_key = "q7Zp2Lx9Vb4Kt8Rw3Ny6Hd1M"
    text = f"🙂 Password = 'hunter2x' secret=token: abcdefgh AKIA{'B7' * 9} {'0a' * 14} see {random_key} ok {'word' * 9}"
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = secrets.find_secrets(frame).select(secrets.spans_text(F.col("secret_spans")).alias("s")).first()["s"]
    found = [(k, text[int(a):int(b)]) for k, a, b in (span.split(":") for span in row.split(","))]
    assert found[0] == ("assign", "Password = 'hunter2x") and ("hex", "0a" * 14) in found
    assert ("access", "AKIA" + "B7" * 9) in found
    entropy = [t for k, t in found if k == "entropy"]
    assert len(entropy) == 1 and entropy[0] in random_key
    assert secrets.find_secrets(odd_docs).where("size(secret_spans) > 0").isEmpty()


def test_random_keys_of_every_alphabet_are_found(spark):
    rng, low = random.Random(12), "abcdefghijklmnopqrstuvwxyz"
    kinds = {"upper": low.upper() + "234567", "lower": low + "0123456789", "mixed": low + low.upper() + "0123456789",
             "letters": low + low.upper(), "small": low}
    rows = [(f"{kind} {n}", "key " + "".join(rng.choice(chars) for _ in range(n)))  # made-up keys
            for kind, chars in kinds.items() for n in (20, 24, 32) for _ in range(300)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "kind string, text string"))
    missed = {r["kind"]: r["missed"] for r in found.groupBy("kind").agg(
        F.avg((F.size("secret_spans") == 0).cast("int")).alias("missed")).collect()}
    assert all(share <= (0.1 if kind.startswith("small") else 0.04) for kind, share in missed.items()), missed
    words = ["Geschwindigkeitsbegrenzung", "internationalization", "getElementsByClassName", "some/path/of-plain_words/here"]
    plain = spark.createDataFrame([(w,) for w in words], "text string")
    assert secrets.find_secrets(plain).where("size(secret_spans) > 0").isEmpty()


def test_near_copies_against_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(6)
    rows = []
    for group in range(12):
        base = _text(rng, 200).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(200)] = rng.choice(WORDS) + "x"
            rows.append((group * 10 + copy, " ".join(words)))
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r["class_id"] for r in classes.collect()}
    assert all(got[i] == i // 10 * 10 for i in got if i % 10 <= 3)  # at least 0.85 alike
    assert all(got[i] // 10 == i // 10 for i in got)
    odd = near_dedup.near_duplicate_classes(odd_docs).where("doc_id in (3, 4, 5, 6)").collect()
    assert {r["doc_id"]: r["class_id"] for r in odd} == {3: 3, 4: 3, 5: 5, 6: 5}
    assert near_dedup.drop_near_copies(odd_docs).count() == 5
    assert near_dedup.drop_near_copies(no_docs).count() == 0


def test_copies_of_copies_share_a_class(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(6):
        group = [_text(rng, 200).split()]
        while len(group) < 30:
            words = list(rng.choice(group))
            for _ in range(3):
                words[rng.randrange(200)] = rng.choice(WORDS) + "x"
            group.append(words)
        texts += [" ".join(words) for words in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_dedup.word_weights(docs)
    doc, code, weight = near_dedup.weighted_shingles(texts, idf)
    keys = near_dedup.band_keys(near_dedup.weighted_samples(doc, code, weight, len(texts)))
    sets = [dict(zip(code[doc == i].tolist(), weight[doc == i].tolist())) for i in range(len(texts))]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and (keys[i] == keys[j]).any():
                both = sum(min(w, sets[j].get(c, 0)) for c, w in sets[i].items())
                if both >= near_dedup.SIMILARITY * (sum(sets[i].values()) + sum(sets[j].values()) - both):
                    low, high = sorted((want[i], want[j]))
                    want = [low if w == high else w for w in want]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_toxicity_on_held_out_texts(spark, odd_docs):
    rng = random.Random(7)
    bad = ["grumblex", "snarfing", "blightor"]
    texts, labels = [], []
    for i in range(800):
        words = _text(rng, 60).split()
        labels.append(int(i % 6 == 0))
        for _ in range(3 * labels[-1]):
            words[rng.randrange(60)] = rng.choice(bad)
        texts.append(" ".join(words))
    model = toxicity.train(texts[:500], labels[:500])
    frame = spark.createDataFrame(list(enumerate(texts[500:])), "doc_id long, text string")
    scored = toxicity.score_documents(frame, model).collect()
    right = sum((r["toxicity"] >= toxicity.THRESHOLD) == bool(labels[500 + r["doc_id"]]) for r in scored)
    assert right >= 0.97 * len(scored)
    spans = [r["text"].encode()[s["start"]:s["end"]].decode() for r in scored for s in r["toxic_spans"]]
    assert sum(any(b in s for b in bad) for s in spans) >= 0.9 * len(spans) > 0
    assert toxicity.score_documents(odd_docs, model).where("toxicity between 0 and 1").count() == odd_docs.count()


def test_chain_marginals_equal_enumeration():
    model = toxicity.ChainField(np.arange(1, 4, dtype=np.uint64))
    model.weights, model.step = np.array([1.5, -0.5, 0.7, 0.0]), np.array([[0.0, 0.3], [-0.2, 1.0]])
    places = np.array([[0], [1], [2], [0], [2]])
    total, toxic = 0.0, np.zeros(5)
    for case in range(32):
        states = [case >> k & 1 for k in range(5)]
        energy = sum(s * (model.weights[p[0]] + model.bias) for s, p in zip(states, places))
        energy += sum(model.step[a, b] for a, b in zip([0, *states], states))
        total += np.exp(energy)
        toxic += np.exp(energy) * np.array(states)
    for before in (0, 150):  # alone, and as the end of a longer batch
        shifted = np.concatenate([np.zeros((before, 1), int), places])
        got, _ = model.marginals(shifted, np.array([before, 5]))
        assert np.allclose(got[before:], toxic / total)


def test_training_order_is_a_permutation(spark, scratch_dir, odd_docs, no_docs):
    order = training_order.FeistelOrder(1000, key=3)
    slots = order.slot(np.arange(1000))
    assert sorted(slots) == list(range(1000)) and (order.number(slots) == np.arange(1000)).all()
    odd_docs.write.parquet(f"{scratch_dir}/docs")
    stored = spark.read.parquet(f"{scratch_dir}/docs")
    rows = training_order.write_training_order(training_order.byte_ids(stored), stride=64, shard_rows=100).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows))) and all(len(r["record"]) == 64 for r in rows)
    text = b"".join(r["record"][:r["length"]] for r in sorted(rows, key=lambda r: r["part"]) if r["doc_id"] == 5)
    assert text[:-1].decode() == stored.where("doc_id = 5").first()["text"]
    assert training_order.write_training_order(training_order.byte_ids(no_docs)).count() == 0


def test_training_order_resumes_at_a_byte_offset(spark, scratch_dir, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = training_order.token_ids(odd_docs, path)
    rows = training_order.write_training_order(ids, stride=64, shard_rows=100, folder=f"{scratch_dir}/order").collect()
    assert len(rows) > 300
    for r in rows:
        [file] = glob.glob(f"{scratch_dir}/order/shard={r['slot'] // 100}/part-*")
        with open(file, "rb") as shard:
            shard.seek(r["slot"] % 100 * 64)
            assert shard.read(64) == r["record"]


def test_training_order_leaves_no_shuffled_records(spark, scratch_dir):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {file.getName(): file.length() for file in map(files.apply, range(files.size())) if "shuffle_" in file.getName()}

    spark.range(2000).select(F.col("id").alias("doc_id"), F.encode(F.sha2(F.col("id").cast("string"), 512), "UTF-8").alias("ids")
                             ).write.parquet(f"{scratch_dir}/ids")
    before, ids = set(shuffled()), spark.read.parquet(f"{scratch_dir}/ids")
    rows = training_order.write_training_order(ids, stride=64, shard_rows=700, folder=f"{scratch_dir}/order")
    for _ in range(50):  # Spark removes files in the background
        left = sum(size for name, size in shuffled().items() if name not in before)
        if left < 20_000:  # the counts
            break
        time.sleep(0.2)
    assert left < 20_000 and rows.count() == 6000
    sizes = [os.path.getsize(file) for file in sorted(glob.glob(f"{scratch_dir}/order/shard=*/part-*"))]
    assert sizes == [700 * 64] * 8 + [400 * 64] and os.path.exists(f"{scratch_dir}/order/_SUCCESS")


def test_training_slots_hold_token_ids(spark, scratch_dir, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    odd_docs.where("doc_id < 7").write.parquet(f"{scratch_dir}/documents.parquet")
    want = {r["doc_id"]: r["ids"] for r in odd_docs.where("doc_id < 7").select(
        "doc_id", byte_bpe.encode_text(F.col("text"), path).alias("ids")).collect()}
    length = {r["doc_id"]: r["n"] for r in queries.training_slots(spark, scratch_dir, path).groupBy("doc_id").agg(
        F.sum("length").alias("n")).collect()}
    assert length == {doc: 2 * len(ids) + 2 for doc, ids in want.items()}
    rows = training_order.token_ids(odd_docs.where("doc_id < 7"), path).collect()
    assert all(np.frombuffer(r["ids"], "<u2").tolist() == [*want[r["doc_id"]], 0xFFFF] for r in rows)


def test_longest_url_rule_wins(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/x?y", "http://example.net/fr", "https://net/", "http://xnet/", "no url", None, "http://a.net"]
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [tuple(r) for r in url_rules.judge_urls(frame, rules).orderBy("page_id").select("rule", "verdict").collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), ("net/", "block")] + [(None, "allow")] * 4


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[100:200] = points[100]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_graph.nearest(frame, frame.where("vec_id % 50 = 0"), k=10, shard_rows=600).collect()
    hits = 0
    for q in range(0, 1500, 50):
        score = points.astype(float) @ points[q].astype(float)
        want = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        hits += len({r["vec_id"] for r in got if r["query_id"] == q} & set(want))
    assert hits >= 0.9 * 300 and len(got) == 300


def test_bpe_equals_plain_merging():
    tiktoken = pytest.importorskip("tiktoken")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, decoder, rng = byte_bpe.TextEncoder(ranks), byte_bpe.StreamDecoder({i: t for t, i in ranks.items()}), random.Random(9)
    texts = ["", "  a  b\n c", "x" * 3000, "日本語 é½ 🙂👩‍👧", "don't I'll", _text(rng, 500)]
    texts += ["".join(rng.choice(" \n'stabc12é!日🙂\x1c") for _ in range(40)) for _ in range(2000)]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == plain.encode_ordinary(text) and "".join(decoder.decode(ids, step=3)) == text
    small = byte_bpe.BpeTransducer(ranks, limit=50)  # forgets all the time, and settles every 7 bytes
    for text in texts:
        for piece in encoder.split.findall(text)[:50]:
            assert small.encode(piece.encode(), block=7) == encoder.transducer.encode(piece.encode())


def test_new_words_share_bpe_states():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    rng = random.Random(4)
    syllables = ["th", "ion", "er", "qu", "an", "le", "ó", "st", "É", "wh", "ing", "日", "0"]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 9))).encode() for _ in range(4000)]
    words += [b"", b"a" * 64, b"ab" * 40, "é".encode() * 500]
    alone, together, small = (byte_bpe.BpeTransducer(ranks, limit) for limit in (10**6, 10**6, 50))
    want = [alone.encode(word) for word in words]
    assert len(alone.states) < 2000
    for transducer in (together, small):
        for start in range(0, len(words), 999):
            ids = transducer.encode_all(words[start:start + 999])
            assert [np.frombuffer(i, np.int32).tolist() for i in ids] == want[start:start + 999]


def test_other_stages_free_the_encoder_of_a_worker(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = odd_docs.select("doc_id", "text").repartition(8)

    def workers(batches):
        sum(map(len, batches))
        yield pd.DataFrame({"pid": [os.getpid()], "kept": ["_monthcast_kept" in sys.modules]})

    def keeping():
        return {r["pid"] for r in docs.mapInPandas(workers, "pid long, kept boolean").where("kept").collect()}

    docs.select(F.sum(F.size(byte_bpe.encode_text(F.col("text"), path)))).collect()
    before = keeping()
    for _ in range(3):  # so that every worker gets a task
        near_dedup.word_weights(docs)
    assert before and not keeping()


def test_token_round_trip_keeps_odd_texts(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_and_decode(F.col("text"), path).alias("coded")
    rows = odd_docs.select("text", coded, byte_bpe.encode_text(F.col("text"), path).alias("ids")).collect()
    assert all(r["coded"]["decoded"] == (r["text"] or "") and r["coded"]["ids"] == r["ids"] for r in rows)
    assert no_docs.select(coded).count() == 0


def test_secrets_in_texts_full_of_matches(spark):
    rows = [(1, "xkcdq-" * 30_000), (2, ("0a" * 14 + " ") * 100_000)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: (r["n"], r["last"]) for r in found.select(
        "doc_id", F.size("secret_spans").alias("n"), F.try_element_at("secret_spans", F.lit(-1))["end"].alias("last")).collect()}
    assert got == {1: (0, None), 2: (100_000, 100_000 * 29 - 1)}


def test_very_long_hosts_meet_their_rule(spark):
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "example.com/de/x")], "page_id long, url string")
    row = url_rules.judge_urls(pages, [("block", "example.com", "/de/"), ("allow", "com", "/")]).first()
    assert (row["rule"], row["verdict"]) == ("example.com/de/", "block")


def test_without_labels_nothing_is_toxic(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        model = toxicity.train(*zip(*toxicity.training_sample(docs, labels)))
        scored = toxicity.score_documents(docs, model)
        assert scored.count() == docs.count() and scored.where("toxicity > 0.01 or toxicity is null").isEmpty()

def test_texts_without_a_partner_are_left_out_before_they_are_shuffled(spark):
    texts = spark.range(3000).selectExpr("unhex(md5(cast(id as string))) node", "id")
    wanted = texts.where("id % 100 = 0")
    found = {r.id for r in near_dedup._likely(texts, wanted.select("node")).collect()}
    assert {r.id for r in wanted.collect()} <= found and len(found) < 60
    plan = near_dedup._likely(texts, wanted.select("node"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
