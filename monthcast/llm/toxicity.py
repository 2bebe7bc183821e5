"""Tag toxic spans with a linear-chain conditional random field and score documents.

Training sees a bounded sample of labelled documents.  Their tokens get
labels from what they are made of: a word, or the beginning of one, that
toxic documents use again and again and clean ones hardly ever is toxic
where it stands in a toxic document.  The field learns a weight for each of
these features and for going from token to token, by the difference between
labelled and expected counts.

A document's marginals come from the forward and backward recursions over
its whole token sequence.  Two states make every step a 2 x 2 matrix, so
segments are multiplied side by side and then joined, which is exact and
keeps a very long text as cheap per word as a short one.  The expected
number of toxic tokens and the surest one give the document's score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.common import WordArrays, mix64, release_kept, stored, text_blocks
from monthcast.operators.forecast import ship_package_with_tasks

TRAINING_DOCUMENTS = 4000  # bounds of the labelled sample the model is fitted on: documents, and their characters in all
TRAINING_CHARACTERS = 8_000_000
BLOCK = 50_000  # tokens whose chances are worked out at once while fitting
BEGINNINGS = (4, 5, 6)
SEGMENT = 64
THRESHOLD = 0.3


def token_features(words: WordArrays) -> np.ndarray:
    """Hashes of each word and of its first 4, 5 and 6 bytes, one column each."""
    length = words.end - words.start
    columns = [words.hashes()]
    for n in BEGINNINGS:  # a word no longer than its beginning has only the word itself
        columns.append(np.where(length > n, mix64(words.hashes(n) + np.uint64(n)), np.uint64(0)))
    return np.stack(columns, axis=1)


class ChainField:
    """A two-state chain: 0 is a clean token, 1 a toxic one."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features)
        self.weights = np.zeros(len(features) + 1)  # the last is for features never seen
        self.bias = -4.0
        self.step = np.array([[0.0, 0.0], [0.0, 1.0]])
        self.scale = np.zeros(3)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each feature among the known ones."""
        at = np.searchsorted(self.features, hashes)
        known = np.append(self.features, np.uint64(0))[at] == hashes
        return np.where(known & (hashes != 0), at, len(self.features))

    def marginals(self, places: np.ndarray, count: np.ndarray):
        """Probability of each token to be toxic, and expected counts of each state pair.

        ``count`` holds the tokens of each document, whose tokens lie side by side.
        """
        if not len(places):
            return np.zeros(0), np.zeros((2, 2))
        energy = np.clip(self.weights[places].sum(axis=1) + self.bias, -30, 30)
        parts = -(-count // SEGMENT)
        first = np.concatenate([[0], np.cumsum(parts)])
        begin = np.concatenate([[0], np.cumsum(count)])[:-1]
        doc = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(energy)) - begin[doc]
        row, column = inside % SEGMENT, first[doc] + inside // SEGMENT
        toxic, real = np.ones((SEGMENT, first[-1])), np.zeros((SEGMENT, first[-1]), bool)
        toxic[row, column], real[row, column] = np.exp(energy), True
        t = np.exp(self.step)
        # step[i][j][r]: matrix of row r of all segments; padding changes nothing
        step = [[np.where(real, t[i, j] * (toxic if j else 1.0), float(i == j)) for j in (0, 1)] for i in (0, 1)]

        whole = [[np.full(first[-1], float(i == j)) for j in (0, 1)] for i in (0, 1)]
        for r in range(SEGMENT):
            whole = [[whole[i][0] * step[0][j][r] + whole[i][1] * step[1][j][r] for j in (0, 1)] for i in (0, 1)]
            size = whole[0][0] + whole[0][1] + whole[1][0] + whole[1][1]
            whole = [[x / size for x in line] for line in whole]

        # Vectors at the borders of segments, one segment of every document at a time.
        entry, leave = np.tile([[1.0], [0.0]], first[-1]), np.ones((2, first[-1]))
        by_length = np.argsort(-parts, kind="stable")
        for k in range(1, int(parts.max())):
            docs = by_length[:np.searchsorted(-parts[by_length], -k)]
            at = first[docs] + k
            new = np.stack([entry[0, at - 1] * whole[0][j][at - 1] + entry[1, at - 1] * whole[1][j][at - 1] for j in (0, 1)])
            entry[:, at] = new / new.sum(axis=0)
            at = first[docs + 1] - 1 - k
            new = np.stack([whole[i][0][at + 1] * leave[0, at + 1] + whole[i][1][at + 1] * leave[1, at + 1] for i in (0, 1)])
            leave[:, at] = new / new.sum(axis=0)

        forward = np.empty((SEGMENT + 1, 2, first[-1]))
        forward[0] = entry
        for r in range(SEGMENT):
            for j in (0, 1):
                forward[r + 1, j] = forward[r, 0] * step[0][j][r] + forward[r, 1] * step[1][j][r]
            forward[r + 1] /= forward[r + 1].sum(axis=0)
        probability, pairs, back = np.empty((SEGMENT, first[-1])), np.zeros((2, 2)), leave
        for r in range(SEGMENT - 1, -1, -1):
            both = forward[r + 1] * back
            probability[r] = both[1] / both.sum(axis=0)
            joint = np.stack([[forward[r, i] * step[i][j][r] * back[j] for j in (0, 1)] for i in (0, 1)])
            pairs += (joint / joint.sum(axis=(0, 1)) * real[r]).sum(axis=2)
            back = np.stack([step[i][0][r] * back[0] + step[i][1][r] * back[1] for i in (0, 1)])
            back = back / back.sum(axis=0)
        return probability[row, column], pairs

    def fit(self, places: np.ndarray, count: np.ndarray, toxic: np.ndarray, rounds: int = 25, ridge: float = 0.02):
        """Raise the likelihood of the token labels, each weight at its own pace."""
        start = np.concatenate([[0], np.cumsum(count)])[:-1][count > 0]
        before = np.concatenate([[0], toxic[:-1]])
        before[start] = 0
        seen = np.array([[np.sum((before == i) & (toxic == j)) for j in (0, 1)] for i in (0, 1)], float)
        ends = np.cumsum(count)
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(BLOCK, ends[-1], BLOCK)) + 1, [len(count)]])) if len(count) else [0]
        pace, pace_step, pace_bias = np.full(len(self.weights), 1e-6), np.full((2, 2), 1e-6), 1e-6
        for _ in range(rounds):
            expected, pairs = np.zeros(len(toxic)), np.zeros((2, 2))
            for a, b in zip(cuts, cuts[1:]):
                tokens = slice(ends[a] - count[a], ends[b - 1])
                expected[tokens], some = self.marginals(places[tokens], count[a:b])
                pairs += some
            miss = toxic - expected
            slope = sum(np.bincount(column, miss, len(self.weights)) for column in places.T) - ridge * self.weights
            slope[-1] = 0
            pace += slope ** 2
            self.weights += slope / np.sqrt(pace)
            slope = seen - pairs
            slope[0, 0] = slope[0, 1] = 0  # set by the bias
            pace_step += slope ** 2
            self.step += 0.3 * slope / np.sqrt(pace_step)
            pace_bias += miss.sum() ** 2
            self.bias += 0.3 * miss.sum() / np.sqrt(pace_bias)
        useful = np.abs(self.weights[:-1]) > 1e-3
        self.features, self.weights = self.features[useful], np.append(self.weights[:-1][useful], 0.0)

    def evidence(self, probability: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What a document's score is made of: a constant, expected toxic tokens, the surest one."""
        start = np.concatenate([[0], np.cumsum(count)])
        total = np.diff(np.concatenate([[0.0], np.cumsum(probability)])[start])
        surest = np.zeros(len(count))
        np.maximum.at(surest, np.repeat(np.arange(len(count)), count), probability)
        return np.stack([np.ones(len(count)), np.log1p(np.maximum(total, 0)), surest], axis=1)

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.scale, -30, 30)))

    def calibrate(self, evidence: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> None:
        """Logistic regression of the document labels, by Newton steps."""
        self.scale = np.zeros(3)
        for _ in range(25):
            p = self.scores(evidence)
            slope = evidence.T @ (label - p) - ridge * self.scale
            curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + ridge * np.eye(3)
            self.scale += np.clip(np.linalg.solve(curve, slope), -2, 2)


def telling_features(features: np.ndarray, doc: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that several documents share, and those that mark toxic ones."""
    n, shared, marks = len(label), [], []
    for column in features.T:
        order = np.lexsort((doc, column))
        column, owner = column[order], doc[order]
        new = np.concatenate([[True], (np.diff(column) != 0) | (np.diff(owner) != 0)])[:len(column)] & (column != 0)
        names, place = np.unique(column[new], return_inverse=True)
        toxic = np.bincount(place, label[owner[new]], len(names))
        clean = np.bincount(place, minlength=len(names)) - toxic
        share = (toxic + 0.5) / (label.sum() + 1) / ((clean + 0.5) / (n - label.sum() + 1))
        shared.append(names[toxic + clean >= max(3, 0.002 * n)])
        marks.append(names[(toxic >= max(3, 0.025 * label.sum())) & (share > 20) & (clean <= 0.05 * toxic)])
    return np.concatenate(shared), np.concatenate(marks)


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Features of all tokens and the number of tokens of each text."""
    parts = [(token_features(words), words.count) for a, b in text_blocks(texts) for words in [WordArrays(texts[a:b])]]
    return (np.concatenate([f for f, _ in parts] or [np.zeros((0, 1 + len(BEGINNINGS)), np.uint64)]),
            np.concatenate([c for _, c in parts] or [np.zeros(0, np.int64)]))


def train(texts=(), labels=()) -> ChainField:
    """Fit the field on labelled texts.

    With one kind of label only, every score is near it; without labelled
    texts nothing is known to be toxic and every score is about 0.
    """
    texts, label = list(texts), np.asarray(labels, float)
    later = np.arange(len(texts)) % 5 == 4  # scored on texts the weights have not seen
    features, count = _tokens([t for t, wait in zip(texts, later) if not wait])
    doc = np.repeat(np.arange(len(count)), count)
    known, marks = telling_features(features, doc, label[~later])
    model = ChainField(known)
    if not texts:
        model.scale[0] = -30
        return model
    toxic = (np.isin(features, marks).any(axis=1) & (label[~later][doc] > 0)).astype(float)
    model.fit(model.places(features), count, toxic)
    evidence = [np.zeros((0, 3))]
    held = [t for t, wait in zip(texts, later) if wait]
    for a, b in text_blocks(held):
        features, count = _tokens(held[a:b])
        evidence.append(model.evidence(model.marginals(model.places(features), count)[0], count))
    model.calibrate(np.concatenate(evidence), label[later])
    return model


def training_sample(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS,
                    characters: int = TRAINING_CHARACTERS) -> list[tuple[str, int]]:
    """Text and label of at most ``size`` distinct labelled texts of ``characters`` in all, chosen by hash.

    Texts are taken whole or not at all.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(size))
    found = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(F.coalesce("text", F.lit("")).alias("text"), "toxic").distinct()
                   .withColumn("place", F.xxhash64("text", "toxic")), "labelled-texts")
    fitting, room = [], characters
    for place, length in sorted(found.select("place", F.char_length("text")).collect()):
        if length <= room:
            fitting.append(place)
            room -= length
    return sorted((r["text"], r["toxic"]) for r in found.where(F.col("place").isin(fitting)).toLocalIterator())


def score_documents(docs: DataFrame, model: ChainField, spans: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to each document.

    Spans are (start, end) byte offsets in the UTF-8 text, end exclusive, of
    runs of tokens that are likelier toxic than not.  Null and empty texts
    get the score of a text without toxic tokens.  Columns of the same names
    are replaced.
    """
    ship_package_with_tasks()

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        release_kept()
        scores, found = [], []
        for a, b in text_blocks(texts):
            words = WordArrays(texts.iloc[a:b])
            probability, _ = model.marginals(model.places(token_features(words)), words.count)
            scores.append(model.scores(model.evidence(probability, words.count)))
            runs: list[list] = [[] for _ in range(b - a)]
            last = -2
            for i in np.flatnonzero(probability > 0.5) if spans else ():
                doc, base = words.doc[i], words.offset[words.doc[i]]
                if i == last + 1 and runs[doc]:
                    runs[doc][-1]["end"] = int(words.end[i] - base)
                else:
                    runs[doc].append({"start": int(words.start[i] - base), "end": int(words.end[i] - base)})
                last = i
            found += runs
        return pd.DataFrame({"score": np.concatenate(scores or [np.zeros(0)]), "spans": found})

    return (docs.drop("toxicity", "toxic_spans").withColumn("_tagged", tag("text"))
            .withColumn("toxicity", F.col("_tagged.score")).withColumn("toxic_spans", F.col("_tagged.spans"))
            .drop("_tagged"))
