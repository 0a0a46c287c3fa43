"""The cosine join against all pairs, on made-up vectors with odd rows."""

import numpy as np

from forecastry.llm import vector_join


def test_vector_join_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + rng.standard_normal(16) * 0.27).astype("float32").tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * v for v in vectors[0]], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, i % 2 if i % 50 else None) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = [i for i, v, label in rows if label is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([vectors[i] for i in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][2] for i in sound])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label[None])
    links = {i: 0 for i in range(len(rows))} | {i: int(linked[k].sum()) - 1 for k, i in enumerate(sound)}
    least = np.array(sound)
    for _ in sound:
        least = np.array([least[row].min() for row in linked])
    component = {i: i for i in range(len(rows))} | dict(zip(sound, least.tolist(), strict=True))
    assert sum(links.values()) > 100
    for side in (4000, 20):
        got = vector_join.link_vectors(df, 0.93, rows_per_side=side).collect()
        assert {r.vec_id: r.n_links for r in got} == links
        assert {r.vec_id: r.component_id for r in got} == component
    assert vector_join.link_vectors(df.limit(0)).count() == 0
