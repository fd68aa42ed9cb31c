from itertools import product

import numpy as np
import pytest

from celltrail.llm.kernels.hilbert import hilbert_keys
from celltrail.llm.neighbours import HilbertSearchConfig, nearest_neighbours
from celltrail.llm.queries import hilbert_neighbours
from tests.llm.corpus import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
FEW_CURVES = HilbertSearchConfig(curves=4, block_rows=16)


def exact_neighbours(
    matrix: np.ndarray, query_ids: range
) -> tuple[np.ndarray, set[tuple[int, int]]]:
    unit_vectors = matrix.astype(np.float64) / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    top_k = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[:6]
            if vec_id != query_id
        ][:5]
        for query_id in query_ids
    }
    return unit_vectors, {
        (query_id, vec_id) for query_id, vec_ids in top_k.items() for vec_id in vec_ids
    }


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(keys)))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_query_meets_recall_target_on_random_vectors(spark, folder_with):
    matrix = np.random.default_rng(1).standard_normal((20_000, 32)).astype(np.float32)
    rows = hilbert_neighbours(
        spark, folder_with(embeddings=table(spark, enumerate(matrix), VECTOR_SCHEMA))
    ).collect()
    unit_vectors, ground_truth = exact_neighbours(matrix, range(0, len(matrix), 50))
    assert len(rows) == len(ground_truth) and len(
        {(row.query_id, row.vec_id) for row in rows} & ground_truth
    ) >= 0.93 * len(ground_truth)
    assert [row.score for row in rows] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows], 1e-12
    )
    ranks = [
        row.rank for row in sorted(rows, key=lambda row: (row.query_id, -row.score))
    ]
    assert ranks == [1, 2, 3, 4, 5] * (len(rows) // 5)


def test_uses_small_search_window_for_clustered_vectors(spark, caplog):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(3, 1, (500, 32)), 10, axis=0)
    matrix = rng.normal(centres, 0.05).astype(np.float32)
    vectors_df = table(spark, enumerate(matrix), VECTOR_SCHEMA)
    with caplog.at_level("INFO", "celltrail.llm.neighbours"):
        neighbours_df = nearest_neighbours(
            vectors_df, vectors_df, search=HilbertSearchConfig(curves=4)
        ).select("query_id", "vec_id")
    ground_truth = exact_neighbours(matrix, range(len(matrix)))[1]
    assert "a window of 32 places" in caplog.text and len(
        set(neighbours_df.collect()) & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    random_vectors = np.random.default_rng(3).standard_normal((300, 3)).tolist()
    vectors_df = table(
        spark,
        enumerate(random_vectors + [[1.0, 2.0, 3.0]] * 700 + [[2.0, 4.0, 6.0]]),
        VECTOR_SCHEMA,
    )
    rows = nearest_neighbours(
        vectors_df.filter("vec_id in (301, 900, 1000)"), vectors_df, search=FEW_CURVES
    ).collect()
    smallest_ids = [300, 301, 302, 303, 304]
    assert [row.vec_id for row in sorted(rows)] == [
        300,
        302,
        303,
        304,
        305,
        *smallest_ids,
        *smallest_ids,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1e300]),
        *[(11, [-3e-300, 4e-300])] * 2,
        (12, [0.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>"), "score"
    )
    actual = sorted(
        nearest_neighbours(vectors_df, vectors_df, search=FEW_CURVES).collect()
    )
    assert [row[:3] for row in actual] == [
        (10, 1, 12),
        (10, 2, 11),
        (11, 1, 12),
        (11, 2, 10),
        (12, 1, 11),
        (12, 2, 10),
    ]
    assert [row.score for row in actual] == pytest.approx([0, -0.6, 0.8, -0.6, 0.8, 0])


def test_empty_tables(spark):
    single_row_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert (
            nearest_neighbours(queries_df, vectors_df, search=FEW_CURVES).collect()
            == []
        )
