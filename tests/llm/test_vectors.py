"""Vector codes and hard negatives against plain versions that compare everything."""

import numpy as np
import pytest

from pulsewatch.llm import hard_negatives
from pulsewatch.llm.hard_negatives import PackedRows, labelled_vectors, mine_negatives
from pulsewatch.llm.vector_codes import books_digest, embedding_codes, learn_codes, reassign, usable


def _plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds with a full scan each time; `vectors` in id order."""
    pieces = vectors.reshape(len(vectors), parts, -1)
    books = pieces[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((pieces[:, :, None] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = pieces[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    return *nearest(), books


@pytest.mark.parametrize("spread", [3, 40])  # with few values many distances are equal
def test_codes_equal_full_scans(spark, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (700, 8))
    rows = [(i, [int(x) for x in v], "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, note string").repartition(5)
    encoded, books = learn_codes(table, parts=2, entries=16, rounds=4)
    codes, distances, plain = _plain_codes(vectors, 2, 16, 4)
    assert (books == plain).all() and len(books_digest(books)) == 64
    found = sorted((r.vec_id, r.codes, r.distances, r.note) for r in encoded.collect())
    assert found == [(i, c, d, "x") for i, (c, d) in enumerate(zip(codes.tolist(), distances.tolist()))]


def test_a_fixed_entry_meets_only_moved_ones():
    entries = np.array([[0.0], [10.0], [4.0]])
    moved = np.array([False, False, True])
    # The stored distances are wrong on purpose: only a part whose entry moved is measured anew.
    codes, distances = reassign(np.array([[1.0], [3.0], [9.0]]), entries, moved, np.array([0, 0, 2]), np.array([1.0, 9.0, 7.0]))
    assert codes.tolist() == [0, 2, 1] and distances.tolist() == [1, 1, 1]


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, vector array<long>"
    encoded, books = learn_codes(spark.createDataFrame([], schema))
    assert encoded.count() == 0 and books.size == 0
    rows = [(None, [1, 1, 1, 1]), (3, [5, 5, 5, 5]), (3, [5, 5, 5, 5]), (4, [1, 2])]
    encoded, books = learn_codes(spark.createDataFrame(rows, schema))
    assert sorted((str(r.vec_id), r.codes) for r in encoded.collect()) == [("3", [0] * 4)] * 2 + [("None", [2] * 4)]
    with pytest.raises(ValueError, match="equal parts"):
        learn_codes(spark.createDataFrame([(1, [1, 2, 3])], schema))


def test_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    assert [r.id for r in table.where(usable(table.v)).collect()] == [0]


@pytest.mark.parametrize("limit", [2, 150, 10**6, 10**9])
def test_packed_products_are_exact(limit):
    random = np.random.default_rng(7)
    rows, anchors = random.integers(-limit, limit, (37, 12)), random.integers(-limit, limit, (5, 12))
    packed = PackedRows(rows, anchors)
    assert (packed.scores(anchors) == anchors.astype(object) @ rows.T.astype(object)).all()
    assert packed.fields > 1 or limit > 10**5


def _plain_negatives(rows, positives, negatives):
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            chosen = [x for x in scored if x[2] != label and -30 * s <= -100 * x[0] <= -90 * s][:negatives]
            found += [(anchor, positive, r + 1, i, -s, -n) for r, (n, i, _) in enumerate(chosen)]
    return sorted(found)


def test_negatives_equal_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 70)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 9)
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(0, 3)), random.integers(-3, 4, 6).tolist()) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = mine_negatives(table, table.where("vec_id % 10 = 0"), positives=3, negatives=4)
    assert sorted(tuple(r) for r in found.collect()) == _plain_negatives(rows, 3, 4)


def test_labelled_vectors_of_odd_rows(spark):
    rows = [(1, [0.5, -0.25], 2), (1, [0.5, -0.25], 2), (1, [0.5, -0.25], 1), (2, None, 1), (3, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    kept = labelled_vectors(table, 10)
    assert [tuple(r) for r in kept.collect()] == [(1, 1, [5, -3])]
    assert mine_negatives(kept, kept).count() == 0
    assert mine_negatives(kept.limit(0), kept.limit(0)).count() == 0


def test_error_of_equal_labels(spark, data_root):
    import os

    rows = embedding_codes(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) > 300 and len({r.codebooks_sha256 for r in rows}) == 1
    assert all(len(r.code) == 8 and r.label_error >= r.error >= 0 for r in rows)
