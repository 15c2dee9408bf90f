import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.fingerprints import digests, fingerprint, likeness, likenesses, triplet_counts
from crashlens.llm.vector_codes import Codebooks, encode_vectors, fit_codebooks, with_group_total
from crashlens.llm.vector_search import nearest_neighbours
from crashlens.llm.vectors import vector_rows, whole_steps
from crashlens.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "id bigint, v array<double>, kept string, code int"


@pytest.fixture(scope="module")
def spread(spark):
    """300 made-up vectors of 8 numbers, some of them equal, with rows that must be left out."""
    v = np.random.default_rng(3).normal(size=(300, 8)) * np.arange(1, 9)
    v[200:] = v[100:200]
    odd = [(900, None, "a", 1), (901, [1.0, None] * 4, "a", 1), (902, [float("nan")] * 8, "a", 1), (903, [], "a", 1),
           (904, [float("inf")] * 8, "a", 1), (905, [1.0, 2.0], "a", 1)]
    rows = [(i, x.tolist(), "b" if i % 3 else None, i) for i, x in enumerate(v)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(5), v


def test_vector_codes_equal_a_direct_computation(spread):
    table, v = spread
    rows, width = vector_rows(table, "v", ["id", "kept", "code"])
    books = fit_codebooks(whole_steps(rows, 16), width, ["id"], parts=3, size=20)
    found = encode_vectors(whole_steps(rows, 16), width, books).toPandas().sort_values("id")

    x = np.floor(16 * v).astype(int)
    entries, code, error = x[:20].copy(), [], 0
    for lo, hi in ((0, 3), (3, 6), (6, 8)):  # 8 numbers in three parts
        own = entries[:, lo:hi]
        for _ in range(3):
            squares = ((x[:, None, lo:hi] - own) ** 2).sum(axis=2)
            nearest, before = squares.argmin(axis=1), own.copy()
            own = np.array([x[nearest == k, lo:hi].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else own[k] for k in range(20)])
        code.append(nearest)
        error = error + squares.min(axis=1)
        entries[:, lo:hi] = before
    assert list(found.columns) == ["id", "kept", "code", "error"]  # the table's own "code" gives way
    assert found["code"].tolist() == [bytes(c).hex() for c in np.array(code, np.uint8).T]
    assert found["error"].tolist() == error.tolist()
    assert (books.entries == entries).all()


def test_equally_near_entries_and_repeated_rows():
    books = Codebooks(np.array([[5], [1], [3], [1]]), np.array([0, 1]))
    codes, error = books.assign(np.array([[1], [2], [4], [4], [-7]]))
    assert codes.ravel().tolist() == [1, 1, 0, 0, 1]
    assert error.tolist() == [0, 1, 1, 1, 64]
    assert books.digest() == hashlib.sha256(b"5,1,3,1").hexdigest()


def test_group_totals_are_the_same_for_few_and_many_groups(spark, monkeypatch):
    rows = spark.createDataFrame([(i, None if i % 2 else "hot" if i < 90 else str(i), i) for i in range(100)], "id int, label string, error bigint")
    few = {tuple(r) for r in with_group_total(rows, "label", "error", "total").collect()}
    monkeypatch.setattr("crashlens.llm.vector_codes.FEW_GROUPS", 0)
    assert few == {tuple(r) for r in with_group_total(rows, "label", "error", "total").collect()}
    assert {r[3] for r in few if r[1] is None} == {sum(range(1, 100, 2))} and len(few) == 100


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([(1, None, "a", 1)], SCHEMA)
    rows, width = vector_rows(none, "v", ["id"])
    assert width == 0
    assert encode_vectors(whole_steps(rows, 256), width, fit_codebooks(whole_steps(rows, 256), width, ["id"])).count() == 0
    model = fit_whitening(rows, width)
    assert whiten(rows, width, model).count() == 0 and identity_error(rows, width, model) == 0


def test_whitening_equals_eigenvectors_of_the_covariance(spread):
    table, v = spread
    rows, width = vector_rows(table, "v", ["id"])
    model = fit_whitening(rows, width, components=5)
    centred = v - v.mean(axis=0)
    variances, directions = np.linalg.eigh(np.cov(v.T, bias=True))
    wanted = centred @ directions[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    found = whiten(rows, width, model).select("kept.id", "whitened").toPandas().sort_values("id")
    white = np.stack(found["whitened"])
    assert np.allclose(white * np.sign((white * wanted).sum(axis=0)), wanted, atol=1e-10)
    assert np.allclose(model.variances / model.total_variance, variances[:-6:-1] / variances.sum(), rtol=1e-12)
    assert identity_error(rows, width, model) < 1e-12


@pytest.mark.parametrize("rank", [0, 1, 3])
def test_whitening_of_vectors_that_vary_in_few_directions(spark, rank):
    """Columns that are constant, or sums of others, leave only as many components as there are directions."""
    draw = np.random.default_rng(rank)
    v = 1e6 + draw.normal(size=(50, rank)) @ draw.normal(size=(rank, 6))
    rows, width = vector_rows(spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "id int, v array<double>"), "v", ["id"])
    model = fit_whitening(rows, width)
    assert len(model.variances) == rank
    assert identity_error(rows, width, model) < 1e-4


def test_triplets_are_counted_alike_in_any_company_and_any_block(monkeypatch):
    texts = [b"", b"a", b"some words", "größer".encode() * 50, b"some words"]
    together = triplet_counts(texts)
    assert (together == np.concatenate([triplet_counts([t]) for t in texts])).all()
    assert together.sum(axis=1).tolist() == [6 * len(t) for t in texts]
    monkeypatch.setattr("crashlens.llm.fingerprints._BLOCK", 7)
    assert (together == triplet_counts(texts)).all()


def test_likeness_falls_with_the_share_of_other_text():
    draw = np.random.default_rng(1)
    words = ["".join(map(chr, draw.integers(97, 123, 6))) for _ in range(600)]
    one, other = words[:300], words[300:]
    mixed = [" ".join(one[: 300 - n] + other[:n]).encode() for n in (0, 10, 100, 200, 300)]
    found = digests(mixed)
    near = likenesses(np.repeat(found[:1], len(found), axis=0), found)
    assert near[0] == 1 and (np.diff(near) < 0).all() and near[1] > 0.85 and near[-1] < 0.55


def test_fingerprints_of_null_empty_and_equal_texts(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "x"), (3, "same text " * 5000), (4, "same text " * 5000)], "id int, text string")
    found = [r["f"] for r in rows.withColumn("f", fingerprint(F.col("text"))).orderBy("id").collect()]
    assert found[0] == found[1] != found[2] and found[3] == found[4] and {len(f) for f in found} == {130}
    pairs = spark.createDataFrame([(found[3], found[4]), (found[0], found[3]), (None, found[0])], "a string, b string")
    near = [r[0] for r in pairs.coalesce(1).select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and near[1] < 0.3 and near[2] is None
    assert rows.limit(0).select(fingerprint(F.col("text"))).count() == 0


@pytest.mark.parametrize("n", [2, 15, 30])
def test_few_vectors_find_all_their_neighbours(spark, n):
    v = np.random.default_rng(n).normal(size=(n, 6))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 5 == 0).toPandas().sort_values(["query_id", "rank"])
    for q in range(0, n, 5):
        wanted = [i for i in np.argsort(-(v @ v[q]), kind="stable") if i != q][:20]
        assert found[found["query_id"] == q]["vec_id"].tolist() == wanted
