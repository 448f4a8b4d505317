import numpy as np
import pytest

from landfall.llm import vectors


def expected(rows, least=0.93):
    """Links and components by comparing every pair."""
    def sound(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v, dtype=np.float32).astype(float) / np.linalg.norm(np.array(v, dtype=np.float32).astype(float))
            for i, v, _ in rows if sound(v)}
    label = {i: lab for i, _, lab in rows}
    links = {i: [j for j in unit if j != i and i in unit and label[i] is not None and label[i] == label[j]
                 and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in label}
    component = {i: i for i in label}
    for _ in label:
        component = {i: min([component[i], *(component[j] for j in links[i])]) for i in label}
    return {i: (len(links[i]), component[i]) for i in label}


def test_links_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(16)
        for _ in range(int(rng.integers(1, 14))):
            rows.append((centre + rng.standard_normal(16) * rng.choice([0.0, 0.1, 0.25])).tolist())
    rows = [(i, v, i % 2) for i, v in zip(rng.permutation(5000).tolist(), rows)]
    rows += [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 16, 1), (9004, [1.0, None] * 8, 1), (9005, [float("nan")] * 16, 1),
             (9006, [float("inf")] * 16, 1), (9007, rows[0][1], None), (9008, [1.0, 2.0], 1), (9009, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(vectors, "LEAF_VECTORS", 60)
    for bucket in (8_000, 5):  # the second deals larger buckets to several tasks
        monkeypatch.setattr(vectors, "BUCKET_VECTORS", bucket)
        found = {r.id: (r.n_links, r.component) for r in vectors.near_vectors(table).collect()}
        assert found == expected(rows)
    assert vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0, 0.5, 0.8])
@pytest.mark.parametrize("levels", [6, 10])
def test_forest_finds_pairs_at_the_limit(shared, levels):
    """Pairs at the least cosine are the hardest to keep in one leaf, more so where all vectors share a direction."""
    rng = np.random.default_rng(4)
    a, b = rng.standard_normal((2, 20_000, 64))
    a = np.sqrt(1 - shared) * a / np.linalg.norm(a, axis=1, keepdims=True) + np.sqrt(shared) * np.eye(64)[0]
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    pair = 0.935 * a + np.sqrt(1 - 0.935**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(len(a), dtype=bool)
    for seed in range(vectors.TREES):
        tree = vectors.grow(a[:10_000], 2.0**-levels, np.random.default_rng(seed))
        other = {leaf: set(rows.tolist()) for leaf, rows in vectors.leaves(tree, pair)}
        for leaf, rows in vectors.leaves(tree, a):
            met[[r for r in rows.tolist() if r in other.get(leaf, ())]] = True
    assert met.mean() > 0.95


def test_leaves_stay_small_beyond_the_sample():
    rng = np.random.default_rng(5)
    sample, table = rng.standard_normal((1_000, 64)), rng.standard_normal((40_000, 64))
    for vectors_of in (sample, table):
        vectors_of /= np.linalg.norm(vectors_of, axis=1, keepdims=True)
    sizes = [max(len(rows) for _, rows in vectors.leaves(vectors.grow(sample, 2.0**-levels, np.random.default_rng(1)), table))
             for levels in (4, 7, 10)]
    assert sizes[0] > 3 * sizes[1] > 9 * sizes[2]
