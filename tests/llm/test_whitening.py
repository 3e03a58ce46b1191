import numpy as np

from tidemark.llm.whitening import components, whiten

SCHEMA = "vec_id long, embedding array<double>, x int, component string"


def test_components_match_an_eigensolver():
    rng = np.random.default_rng(1)
    spreads = [rng.normal(size=24), [1, 2, 3], [5, 5, 5, 1, 1, 0], [1e9, 1, 1e-6, 0], [0, 0], [7], [3, 3 + 1e-9, 3 - 1e-9]]
    for spread in spreads:
        turn, _ = np.linalg.qr(rng.normal(size=(len(spread), len(spread))))
        a = turn * np.array(spread, float) @ turn.T
        a = (a + a.T) / 2
        values, axes = components(a)
        size = max(np.abs(spread).max(), 1e-300)
        assert np.allclose(np.sort(values), np.linalg.eigvalsh(a), rtol=0, atol=1e-13 * size * len(a))
        assert (np.diff(values) <= 1e-13 * size * len(a)).all()
        assert np.allclose(axes.T @ axes, np.eye(len(a)), atol=1e-13 * len(a))
        assert np.allclose(a @ axes, axes * values, rtol=0, atol=1e-12 * size * len(a))


def test_whitened_vectors_match_plain_numpy(spark):
    rng = np.random.default_rng(3)
    mixing = rng.normal(size=(9, 9))
    vectors = [(rng.normal(size=9) @ mixing).tolist() for _ in range(200)]
    rows = list(enumerate(vectors)) + [(500, vectors[0]), (500, vectors[0]), (None, vectors[1])]
    odd = [None, [], [1.0, 2.0], [None] + [1.0] * 8, [float("nan")] * 9, [float("-inf")] * 9]
    table = spark.createDataFrame([(i, v, 0, "") for i, v in rows + [(600 + k, v) for k, v in enumerate(odd)]], SCHEMA)
    got = whiten(table.repartition(7)).collect()
    assert len(got) == 4 * len(rows)
    x = np.floor(256 * np.array(vectors)).astype(int)
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}
    for r in got:
        i = {500: 0, None: 1}.get(r.vec_id, r.vec_id)
        value, axis = values[-r.component], axes[:, -r.component]
        assert (r.n, r.deviation) == (n, exact[i])
        assert np.isclose(abs(r.whitened), abs((x[i] - sums / n) @ axis / np.sqrt(value)), atol=1e-8)
        assert np.isclose(r.explained, value / values.sum()) and r.identity_error < 1e-9
    signs = {c: np.sign([r.whitened * ((x[r.vec_id] - sums / n) @ axes[:, -c]) for r in got if r.component == c and r.vec_id is not None and r.vec_id < 200]) for c in (1, 2, 3, 4)}
    assert all(len(set(s)) == 1 for s in signs.values())


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [3.0, 2.0], 0, "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [v, 0.5], 0, "") for i, v in enumerate([0.0, 2.0**40, 1.0, -1.0])]
    got = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] is None
