"""Vector compression against brute force, on vectors made up for the test."""

import numpy as np

from moodline.llm.part_codes import compress


def brute_force(vectors, parts, entries, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if step < rounds:
            for j in range(parts):
                for e in range(books.shape[1]):
                    if (codes[:, j] == e).any():
                        books[j, e] = cut[codes[:, j] == e, j].sum(axis=0) // (codes[:, j] == e).sum()
    return codes, apart.min(axis=2).sum(axis=1), books


def test_equals_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-40, 40, (3000, 24))
    vectors[5] = vectors[4]  # equal entries: the lower index wins
    vectors[100:300] = vectors[7]
    rows = [(i, v.tolist(), "x" if i % 3 else None) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (-1, None, "x")], "vec_id bigint, vector array<bigint>, v string").repartition(6)
    found, books = compress(table, keep=("v",), parts=8, entries=20)
    codes, errors, expected = brute_force(vectors, 8, 20, 2)
    assert (books == expected).all()
    got = sorted(found.collect())
    assert [r.vec_id for r in got] == list(range(3000)) and [r.v for r in got] == [r[2] for r in rows]
    assert [r.codes for r in got] == codes.tolist() and [r.error for r in got] == errors.tolist()


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, vector array<bigint>"
    found, books = compress(spark.createDataFrame([(2, [1, 2, 3]), (1, [1, 2])], schema), parts=2)
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == [(1, [0, 0], 0), (2, [0, 1], 0)]
    assert books.tolist() == [[[1, 2], [1, 2]], [[0, 0], [3, 0]]]
    found, books = compress(spark.createDataFrame([(1, None)], schema))
    assert found.count() == 0 and books.size == 0
