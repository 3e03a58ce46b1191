import numpy as np

from tidemark.llm.vectors import near_vectors


def test_links_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(25, 16))
    rows = [(i, int(i % 2), (base[i % 25] + rng.normal(size=16) * rng.choice([0, 0.2, 0.4])).tolist()) for i in range(300)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(300 + i, 1, v) for i, v in enumerate(odd)] + [(310, None, rows[0][2]), (311, None, rows[0][2])]
    good = {i: (label, np.array(v) / np.linalg.norm(v)) for i, label, v in rows[:300]}
    links = {i: [j for j, (m, w) in good.items() if j != i and m == label and v @ w >= 0.93] for i, (label, v) in good.items()}
    root = {i: i for i, *_ in rows}
    for _ in range(20):
        for i, others in links.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    for tile in (4096, 40):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table, tile=tile).collect()}
        assert got == {i: (len(links.get(i, [])), root[i], root[i] == i) for i, *_ in rows}
    assert near_vectors(table.limit(0)).count() == 0
