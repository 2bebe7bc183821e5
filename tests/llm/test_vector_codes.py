"""Codebooks and codes against plain Lloyd rounds over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from monthcast.llm.vector_codes import codebooks_digest, compress_vectors, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_lloyd(vectors, entries, rounds, parts=4):
    rows = np.floor(np.asarray(vectors, float) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(rows, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            far = ((part[:, None] - book) ** 2).sum(axis=2)
            code = far.argmin(axis=1)
            if turn < rounds:
                for e in np.unique(code):
                    book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        error = error + far.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.stack(codes, axis=1)], error.tolist(), books


@pytest.mark.parametrize("n, entries", [(3, 256), (700, 256), (900, 6)])
def test_codes_match_plain_rounds(spark, n, entries):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(0, 1, (n, 8)) + rng.integers(0, 4, (n, 1)) * 3).astype(np.float32)
    vectors[n // 2:n // 2 + n // 5] = vectors[0]  # many copies, hence ties
    rows = [(i * 3, v.tolist(), i % 4 or None, "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([rows[i] for i in rng.permutation(n)], SCHEMA).repartition(3)
    coded, books = compress_vectors(frame, entries=entries)
    codes, error, plain_books = plain_lloyd(vectors, entries, rounds=4)
    got = {r["vec_id"]: r for r in with_label_errors(coded).collect()}
    assert [got[i * 3]["code"] for i in range(n)] == codes and [got[i * 3]["error"] for i in range(n)] == error
    assert codebooks_digest(books) == codebooks_digest(plain_books)
    for label in (None, 1, 2, 3):
        same = [r for r in got.values() if r["label"] == label]
        assert {r["label_error"] for r in same} <= {sum(r["error"] for r in same)}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], 1, ""), (1, [1.0, 2.0, 3.0, 4.0], 1, ""), (2, None, 1, ""), (3, [1.0, None, 3.0, 4.0], 1, ""),
            (4, [float("nan")] * 4, 1, ""), (5, [float("-inf")] * 4, 1, ""), (None, [1.0, 2.0], None, ""),
            (6, [3e38, -3e38, 0.0, 0.0, 1.0], None, ""), (7, [], 2, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = with_label_errors(compress_vectors(frame)[0]).collect()
    assert sorted(str(r["vec_id"]) for r in got) == ["1", "1", "6", "7", "None"] and all(r["error"] == 0 for r in got)
    coded, books = compress_vectors(frame.where("false"))
    assert with_label_errors(coded).count() == 0 and books == []
