"""Near-duplicate classes by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of shingles of five words.  Improved consistent
weighted sampling picks one shingle per hash so that two texts pick the
same with probability equal to their weighted Jaccard similarity.  Texts
that agree on a whole band of picks share a bucket and are then compared on
their full shingle sets.

A bucket may hold a third of the corpus, so its pairs are never listed.
Each bucket has one leader, the text that meets the most others over all
buckets, and every other text is compared with it.  What two texts share is at
most what either shares with the leader, plus what both add to it.  So a text
that the leader does not link can only be similar to one that adds a shingle it
adds too, or to a lighter one.  The former meet in smaller buckets, one for each
added shingle, the latter by weight.  No link between classes of a bucket is
lost, and texts that differ from the leader each in their own way never meet.
Verified links are joined to classes as connected components.  Equal texts are
one node throughout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import WordArrays, mix64, release_kept, stored, text_blocks, whole_text
from monthcast.llm.components import connected_components
from monthcast.operators.forecast import ship_package_with_tasks

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
TEXTS_PER_LEADER = 500  # beyond, the leader's comparisons are spread over several tasks
SMALL_BUCKET = 16  # up to here all texts of different classes are compared
SLACK = 1e-3  # covers rounding in sums of weights
WORD_CLASSES = 1 << 18  # words share document frequencies by hash, which bounds that table
NODE_CLASSES = 1 << 24  # texts share a bit by hash when those wanted are looked for, which bounds the bitmaps


def _node():
    """Identity of a text: equal texts are one node."""
    return F.unhex(F.md5(whole_text(F.col("text")))).alias("node")


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency, from 1 to 2, of each word class over all documents."""
    def count(batches):
        release_kept()
        seen, total = np.zeros(WORD_CLASSES + 1, np.int64), 0
        for batch in batches:
            for a, b in text_blocks(batch["text"]):
                words = WordArrays(batch["text"].iloc[a:b])
                pairs = np.unique(words.doc * WORD_CLASSES + (words.hashes() % WORD_CLASSES).astype(np.int64))
                seen[:-1] += np.bincount(pairs % WORD_CLASSES, minlength=WORD_CLASSES)
                total += b - a
        seen[-1] = total
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"word_class": used, "n": seen[used]})

    counted = (docs.select("text").mapInPandas(count, "word_class int, n long")
               .groupBy("word_class").agg(F.sum("n")).collect())  # at most WORD_CLASSES + 1 rows
    n = np.zeros(WORD_CLASSES + 1)
    for word_class, documents in counted:
        n[word_class] = documents
    total = max(n[-1], 1)
    return (1 + np.log((total + 1) / (n[:-1] + 1)) / np.log(total + 1)).astype(np.float32)


def weighted_shingles(texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and TF-IDF weight of every distinct shingle, by text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = WordArrays(texts)
    hashes = words.hashes()
    weight = idf[(hashes % WORD_CLASSES).astype(np.int64)]
    first = np.concatenate([[0], np.cumsum(words.count)])[:-1]
    size = np.minimum(words.count, SHINGLE)
    left = first[words.doc] + words.count[words.doc] - np.arange(len(hashes))  # words to the end of the text
    begins = left >= size[words.doc]
    at, length = np.flatnonzero(begins), size[words.doc[begins]]
    code, total = np.zeros(len(at), np.uint64), np.zeros(len(at), np.float32)
    for k in range(SHINGLE):
        spot = np.minimum(at + k, max(len(hashes) - 1, 0))
        inside = k < length
        code = np.where(inside, (code + hashes[spot]) * np.uint64(0x9FB21C651E98DF25), code)
        total += np.where(inside, weight[spot], 0)
    doc, code = words.doc[at], mix64(code)
    key = (doc.astype(np.uint64) << np.uint64(44)) | (code >> np.uint64(20))
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0]) if len(key) else np.zeros(0, bool)
    start = np.flatnonzero(new)
    repeats = np.diff(np.concatenate([start, [len(key)]]))
    one = order[start]
    return doc[one], code[one], ((1 + np.log(repeats)) * total[one] / length[one]).astype(np.float32)


def _gamma_parts(code: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two uniform numbers in (0, 1] and the mixed hash they come from."""
    h = (code ^ np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    high = (h >> np.uint64(40)).astype(np.float32)
    low = ((h >> np.uint64(16)) & np.uint64(0xFFFFFF)).astype(np.float32)
    return (high + 1) * np.float32(2 ** -24), (low + 1) * np.float32(2 ** -24), h


def weighted_samples(doc, code, weight, texts: int, hashes: int = BANDS * ROWS) -> np.ndarray:
    """One consistent sample per text and hash, as 32-bit fingerprints (texts without shingles: 0)."""
    out = np.zeros((texts, hashes), np.uint32)
    if not len(doc):
        return out
    start = np.flatnonzero(np.concatenate([[True], np.diff(doc) != 0]))
    log_weight = np.log(weight)
    salts = mix64(np.arange(1, 2 * hashes + 1, dtype=np.uint64))
    for k in range(hashes):
        a, b, h = _gamma_parts(code, int(salts[2 * k]))
        c, d, g = _gamma_parts(code, int(salts[2 * k + 1]))
        r = -np.log(a * b)
        shift = (g & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        level = np.floor(log_weight / r + shift)
        # Logarithm of the sampling key, kept positive so that its bits sort
        # like numbers; the fingerprint below it rides along to the minimum.
        key = np.log(np.maximum(-np.log(c * d), np.float32(1e-12))) - r * (level - shift + 1) + np.float32(128)
        mark = ((h + level.astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        packed = (np.maximum(key, np.float32(0)).view(np.uint32).astype(np.uint64) << np.uint64(32)) | mark
        out[doc[start], k] = np.minimum.reduceat(packed, start).astype(np.uint32)
    return out


def band_keys(samples: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit bucket key per band of ``rows`` samples."""
    keys = []
    for band in range(samples.shape[1] // rows):
        key = np.full(len(samples), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            key = mix64(key * np.uint64(0x9FB21C651E98DF25) + samples[:, k])
        keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, node and bucket keys of each document; none for texts without words."""
    def sign(batches):
        release_kept()
        for batch in batches:
            for a, b in text_blocks(batch["text"], 1 << 18):
                part = batch.iloc[a:b]
                doc, code, weight = weighted_shingles(part["text"], idf)
                keys = band_keys(weighted_samples(doc, code, weight, b - a))
                has_words = np.isin(np.arange(b - a), doc)
                yield pd.DataFrame({"doc_id": part["doc_id"], "node": part["node"],
                                    "buckets": [k if w else k[:0] for k, w in zip(keys, has_words)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _node(), "text").mapInPandas(
        sign, f"doc_id {kind}, node binary, buckets array<long>")


def _likely(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is among ``nodes``, and a few others.

    All tasks get the hashes of the wanted nodes as bitmaps, 2 MB at most, so
    that a join after this need not shuffle every text.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(NODE_CLASSES))
    wanted = (nodes.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_map"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    bit = F.expr("shiftright(cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_place) div 8 as int) + 1, 1)), 16, 10) as int), "
                 "cast(bitmap_bit_position(_place) % 8 as int)) & 1")
    return (texts.withColumn("_place", place).join(F.broadcast(wanted), F.bitmap_bucket_number("_place") == F.col("_map"))
            .where(bit == 1).select(*texts.columns))


def _compare(idf: np.ndarray, threshold: float):
    """Compare each text with its leader: similarity, weights and what it adds.

    ``added`` holds the shingles in which the text outweighs its leader and
    ``excess`` by how much; both stay empty where the text shares small buckets only.
    """
    def compare(batches):
        release_kept()
        for batch in batches:
            rows, known = [], (None, None)
            for mine, lead, n in zip(batch["text"], batch["lead_text"], batch["n"]):
                if known[0] is None or known[0] != lead:
                    known = (lead, weighted_shingles([lead], idf)[1:])
                code, weight = weighted_shingles([mine], idf)[1:]
                _, x, y = np.intersect1d(code, known[1][0], assume_unique=True, return_indices=True)
                common = np.minimum(weight[x], known[1][1][y])
                size, shared = weight.sum(dtype=float), common.sum(dtype=float)
                excess = weight.astype(float)
                excess[x] -= common
                at = np.flatnonzero(excess > 0)[:None if n > SMALL_BUCKET else 0]
                rows.append((shared >= threshold * (size + known[1][1].sum(dtype=float) - shared), size, shared,
                             code[at].view(np.int64), excess[at]))
            yield pd.concat([batch[["a", "b"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["similar", "size", "shared", "added", "excess"])], axis=1)
    return compare


def _judged(led: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Every leader ``a`` compared with the texts ``b`` that it leads, once each.

    A leader of very many texts is copied, so that several tasks share them.
    """
    pairs = stored(led.groupBy("a", F.col("node").alias("b")).agg(F.max("n").alias("n")), "pairs-to-judge")
    shares = F.ceil(F.col("n") / TEXTS_PER_LEADER).cast("int")
    lead_texts = _likely(texts, pairs.select(F.col("a").alias("node")))
    led_texts = _likely(texts, pairs.select(F.col("b").alias("node")))
    leaders = (pairs.groupBy("a").agg(F.max("n").alias("n")).withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
               .join(lead_texts.select(F.col("node").alias("a"), F.col("text").alias("lead_text")), "a").drop("n"))
    return stored(pairs.withColumn("share", F.pmod(F.hash("b"), shares)).join(led_texts.withColumnRenamed("node", "b"), "b")
                  .join(leaders, ["a", "share"]).select("a", "b", "text", "lead_text", pairs["n"])
                  .mapInPandas(_compare(idf, threshold),
                               "a binary, b binary, similar boolean, size double, shared double, added array<long>, excess array<double>"),
                  "judged-pairs")


def _open_buckets(rows: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold texts of different classes, with their count ``n``.

    Of several buckets with the same texts one is enough.
    """
    buckets = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("known").alias("low"), F.max("known").alias("high"),
                                          F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("low != high").groupBy("members", "n").agg(F.min("bucket").alias("bucket")))
    return rows.join(buckets.select("bucket", "n"), "bucket")


def _links(nodes: DataFrame, docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """Verified links ``(a, b)`` between different texts; they join all similar texts of a bucket."""
    rows = stored(_open_buckets(nodes.select(F.explode("buckets").alias("bucket"), "node", F.col("node").alias("known"))),
                  "shared-buckets")
    meets = rows.groupBy("node").agg(F.sum("n").alias("meets"))
    texts = stored(_likely(docs.select(_node(), whole_text(F.col("text")).alias("text")), meets)
                   .groupBy("node").agg(F.any_value("text").alias("text"))
                   .join(meets.select("node"), "node", "left_semi"), "candidate-texts")
    active = rows.join(meets, "node")
    links = docs.sparkSession.createDataFrame([], "a binary, b binary")
    while not active.isEmpty():
        leaders = active.groupBy("bucket").agg(F.min(F.struct(-F.col("meets"), "node", "known")).alias("lead"))
        led = stored(active.join(leaders, "bucket").where("node != lead.node").withColumn("a", F.col("lead.node")), "led-buckets")
        judged = _judged(led, texts, idf, threshold)
        met = led.join(judged.withColumnRenamed("b", "node"), ["a", "node"]).select(
            "bucket", "node", "n", "similar", "size", "shared", "added", "excess",
            F.when(F.col("similar"), F.col("lead.known")).otherwise(F.col("known")).alias("known"))
        split = met.groupBy("bucket").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low != high")
        met = stored(met.join(split.select("bucket"), "bucket"), "split-buckets")
        large, adding = _added_shingles(met.where(F.col("n") > SMALL_BUCKET))
        small = met.where(F.col("n") <= SMALL_BUCKET).select("bucket", "node", "known").union(
            adding.where(F.col("n") <= SMALL_BUCKET).select("bucket", "node", "known"))
        # The text nearest to what the bucket has in common links most of those that the leader missed.
        central = large.groupBy("bucket").agg(F.min_by(F.struct("node", "known"), F.struct(
            F.col("size") - 2 * F.col("shared"), "node")).alias("centre"))
        large = stored(large.join(central, "bucket"), "centred-buckets")
        second = _judged(large.where("known != centre.known").withColumn("a", F.col("centre.node")), texts, idf, threshold)
        linked = second.where("similar").select(F.struct("a", "b").alias("link"))
        large = large.join(linked, (F.col("link.a") == F.col("centre.node")) & (F.col("link.b") == F.col("node")), "left").withColumn(
            "known", F.when(F.col("link").isNotNull(), F.col("centre.known")).otherwise(F.col("known")))
        pairs = _pairs_of_small_buckets(small).union(_lighter_pairs(large, threshold))
        found = _judged(pairs.withColumn("n", F.lit(1)), texts, idf, threshold)
        for some in (judged, second, found):
            links = links.union(some.where("similar").select("a", "b"))
        active = adding.where(F.col("n") > SMALL_BUCKET).join(meets, "node")
    return links


def _added_shingles(met: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts of large buckets with what they share with the leader, and buckets of texts that add the same shingle.

    A shingle that more than a tenth of a bucket adds is one that the leader
    lacks, and counts as shared with it.  So the new buckets are much smaller.
    """
    each = stored(met.select("bucket", "node", "n", "known", F.explode(F.arrays_zip("added", "excess")).alias("one"))
                  .select("bucket", "node", "n", "known", "one.added", "one.excess"), "added-shingles")
    counted = each.groupBy("bucket", "added").agg(F.count(F.lit(1)).alias("texts"), F.any_value("n").alias("n"))
    common = counted.where(F.col("texts") > F.greatest(F.lit(SMALL_BUCKET), F.col("n") / 10)).select("bucket", "added")
    more = each.join(common, ["bucket", "added"]).groupBy("bucket", "node").agg(F.sum("excess").alias("more"))
    placed = met.drop("added", "excess").join(more, ["bucket", "node"], "left").withColumn(
        "shared", F.col("shared") + F.coalesce("more", F.lit(0)))
    rest = each.join(common, ["bucket", "added"], "left_anti").select(
        F.xxhash64("bucket", "added").alias("bucket"), "node", "known")
    return placed, stored(_open_buckets(rest), "adding-buckets")


def _pairs_of_small_buckets(rows: DataFrame) -> DataFrame:
    """Pairs ``(a, node)`` of different classes in buckets of at most ``SMALL_BUCKET`` texts."""
    other = rows.select("bucket", F.col("node").alias("a"), F.col("known").alias("other"))
    return rows.join(other, "bucket").where("known < other").select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("node"))


def _lighter_pairs(met: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, node)`` that can be similar without adding the same shingle to their leader.

    They share at most what either shares with the leader, which suffices only
    if their own weights are small: each must be within the other's ``reach``.
    Texts meet by classes of weight, so that only weights in reach are looked at.
    """
    def weight_class(size):
        return F.floor(F.log(size) / np.log(1.02))

    met = met.withColumn("reach", F.col("shared") * (1 + threshold) / threshold - F.col("size") + SLACK)
    mine = (met.where((F.col("known") != F.col("centre.known")) & (F.col("reach") >= threshold * F.col("size")))
            .select("bucket", F.col("node").alias("a"), F.col("known").alias("other"), F.col("size").alias("size_a"),
                    F.col("reach").alias("reach_a"), F.explode(F.sequence(
                        weight_class(threshold * F.col("size")), weight_class(F.col("reach")))).alias("weight")))
    return (met.withColumn("weight", weight_class(F.col("size"))).join(mine, ["bucket", "weight"])
            .where("known != other and size <= reach_a and size_a <= reach")
            .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("node")))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, links, and the
    text's ``node`` and ``component``.

    ``class_id`` is the smallest document id of the class and ``links`` the
    number of verified links of the document's text to different texts.
    Null texts count as empty; texts without words only match equal texts.
    A null id names a class only if no member has an id.
    """
    ship_package_with_tasks()
    idf = word_weights(docs)
    signed = stored(_signatures(docs, idf), "text-signatures")
    nodes = signed.groupBy("node").agg(F.any_value("buckets").alias("buckets"))
    links = _links(nodes, docs, idf, threshold).distinct()
    groups = connected_components(links)
    degree = (links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node")
              .agg(F.count(F.lit(1)).alias("links")))
    groups = groups.join(degree, "node")
    placed = (signed.select("doc_id", "node").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    placed = stored(placed, "near-classes")
    classes = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "component").select(
        "doc_id", "class_id", "class_size", F.coalesce("links", F.lit(0)).cast("long").alias("links"), "node", "component")


def drop_near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, in its own columns."""
    classes = near_duplicate_classes(docs, threshold)
    keep = (classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
            .select(F.col("first.doc_id").alias("_id"), F.col("first.node").alias("_keep")))
    keyed = docs.withColumn("_node", _node())
    turn = F.row_number().over(Window.partitionBy("_node", "_id").orderBy("_id"))
    return (keyed.join(keep, (F.col("_node") == F.col("_keep")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_turn", turn).where("_turn = 1").select(*docs.columns))
