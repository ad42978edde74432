"""Clusters with heaps of bounds against plain k-means in whole numbers."""

import hashlib
import math

import numpy as np
import pyarrow as pa

from tripmart.llm import clusters


def plain_clusters(rows):
    kept = [(vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
            if vector is not None and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector)]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))[:40]
    vectors, centroids = np.array([row[1] for row in kept]), np.array([row[1] for row in first])
    for number in range(6):
        squares = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = squares.argmin(1)
        if number < 5:
            for cluster in set(nearest.tolist()):
                centroids[cluster] = vectors[nearest == cluster].sum(0) // (nearest == cluster).sum()
    distance = squares.min(1)
    return [(vec_id, cluster, gap, int(distance[nearest == cluster].sum()), int(distance.sum()),
             hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
            for (vec_id, _), cluster, gap in zip(kept, nearest.tolist(), distance.tolist())]


def rows_with_odd_ones():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 64))
    rows = [(i, (centres[i % 12 if i % 3 else 0] + draw.normal(size=64) * .4).astype(np.float32).tolist()) for i in range(900)]
    rows += [(900 + i, rows[5][1]) for i in range(300)]  # a third are copies
    return rows + [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] + [0.0] * 63),
                   (2005, [None] + [0.0] * 63), rows[7]]


def write(spark, rows, path):
    (spark.createDataFrame([(*row, "clashing") for row in rows], "vec_id long, embedding array<float>, cluster string")
     .repartition(3).write.parquet(f"{path}/embeddings.parquet"))


def test_clusters_match_plain_k_means(spark, tmp_path):
    rows = rows_with_odd_ones()
    write(spark, rows, tmp_path)
    found = clusters.vector_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_clusters(rows))


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    rows = rows_with_odd_ones()[:5]
    write(spark, rows, tmp_path / "few")
    assert sorted(map(tuple, clusters.vector_clusters(spark, str(tmp_path / "few")).collect())) == sorted(plain_clusters(rows))
    write(spark, [(1, None)], tmp_path / "none")
    assert clusters.vector_clusters(spark, str(tmp_path / "none")).count() == 0


def test_settled_vectors_are_not_measured_again():
    """Centroids that move less than a vector's gap leave it in its heap."""
    vectors = np.array([[0.0], [1.0], [10.0], [11.0]])
    start = clusters.state_row(pa.array([1, 2, 3, 4]), vectors, [[], [], [(0.0, n) for n in range(4)]])
    first = list(clusters.reassign(np.array([[0.0], [10.0]]), np.array([0, 0, np.inf]))([start]))
    assert first[-1]["moved"][0].as_py()[:4] == [1, 2, 21, 2]
    later = list(clusters.reassign(np.array([[0.5], [10.5]]), np.array([1.0, 1.0, np.inf]))(first[:1]))
    assert later[-1]["moved"][0].as_py() == [0] * 6 and later[0]["keys"] == first[0]["keys"]
