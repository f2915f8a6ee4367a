"""Vector codes against a plain product quantiser. All vectors are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from tillwise.llm import vector_codes
from tillwise.llm.common import stored


def expected(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of integer vectors in the order of their ids."""
    x = vectors.reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in reversed(range(rounds + 1)):
        gaps = ((x[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = gaps.argmin(axis=2)
        for k, entry in np.ndindex(*books.shape[:2]) if left else ():
            own = x[codes[:, k] == entry, k]
            if len(own):
                books[k, entry] = own.sum(axis=0) // len(own)
    return ["".join(f"{c:02x}" for c in row) for row in codes], gaps.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("rounds", [0, 2, 4])
def test_codes_are_those_of_a_plain_quantiser(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "CHUNK_BITS", 6)
    rng = np.random.default_rng(4)
    vectors = np.float32(rng.normal(size=(500, 12)))
    vectors[100:260] = vectors[7]  # one entry holds a third of all rows
    vectors[300, 0] = 300.0
    rows = [(i, v.tolist(), None, "kept") for i, v in enumerate(vectors)] + [(499, vectors[499].tolist(), 1, "kept")]
    odd = [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [None] * 12, 1, ""), (-4, [float("nan")] * 12, 1, ""), (-5, [float("inf")] * 12, 1, "")]
    df = stored(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int, _salt string").repartition(5), "vectors")
    found, books = vector_codes.compress(df, parts=4, entries=8, rounds=rounds)
    codes, errors, want = expected(np.floor(256.0 * np.append(vectors, vectors[499:], axis=0)).astype(np.int64), 4, 8, rounds)
    assert np.array_equal(books, want)
    assert Counter((r.vec_id, r.code, r.error, r._salt) for r in found.collect()) == Counter(
        (row[0], code, error, "kept") for row, code, error in zip(rows, codes, errors))


def test_tables_without_vectors_and_uneven_parts(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and books.size == 0 and found.columns == ["vec_id", "code", "error"]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<float>"), parts=2)
