"""Tests for PCA whitening, using a dense eigendecomposition of the covariance matrix as the reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support import dying_at, collect_sorted_rows
from visitbook.llm import whitening
from visitbook.llm.queries import apply_whitening, save_whitening, whitened_embeddings
from visitbook.llm.spectrum import Spectrum, rank_one_update
from visitbook.llm.whitening import fit_whitening, load_whitening
from visitbook.workspace import materialize

VECTOR_SCHEMA = "vec_id long, vector array<double>"
INVALID_VECTORS = [None, [None, 1.0], [float("nan"), 1.0], [-float("inf"), 1.0]]
# Equal, nearly equal, tiny and huge values, chosen to trigger both kinds of deflation.
EDGE_CASE_FLOATS = st.sampled_from(
    [0.0, 1e-30, 1e-15, 1e-8, 1.0, 1.0 + 2e-16, 1.0 + 1e-14, 1.0 + 1e-9, 3.0, 1e6]
)


def fit_dense_pca(matrix):
    shifted = matrix - matrix[0]
    eigvals, eigvecs = np.linalg.eigh(np.cov(shifted.T, bias=True))
    return eigvals[::-1], eigvecs[:, ::-1]


def write_embeddings(spark, data_dir, rows):
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return str(data_dir)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_FLOATS, EDGE_CASE_FLOATS, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=8,
    )
)
def test_rank_one_update_returns_valid_eigendecomposition(entries):
    eigvals, magnitudes, signs = np.array(sorted(entries)).T
    matrix = np.diag(eigvals) + np.outer(magnitudes * signs, magnitudes * signs)
    new_eigvals, eigvecs = rank_one_update(
        eigvals, np.eye(len(eigvals)), magnitudes * signs
    )
    assert (np.diff(new_eigvals) >= 0).all() and np.abs(
        eigvecs.T @ eigvecs - np.eye(len(eigvals))
    ).max() < 1e-14
    assert (
        np.abs(eigvecs * new_eigvals @ eigvecs.T - matrix).max() <= 1e-13 * matrix.max()
    )


@pytest.mark.parametrize("block", [1, 7, 500])
def test_merged_partition_spectra_match_full_dataset(block):
    rows = np.random.default_rng(block).normal(5, np.logspace(-2, 2, 12), (300, 12))
    merged = Spectrum(12)
    for partition in np.split(rows, [1, 4, 150]):
        spectrum = Spectrum(12)
        for start in range(0, len(partition), block):
            spectrum.add_rows(partition[start : start + block])
        merged.add_spectrum(Spectrum.unpacked(spectrum.packed(), 12))
    scatter = np.cov(rows.T, bias=True) * len(rows)
    assert merged.count == len(rows) and merged.mean == pytest.approx(rows.mean(axis=0))
    assert (
        np.abs(merged.axes * merged.values @ merged.axes.T - scatter).max()
        < 1e-12 * scatter.max()
    )


def test_tree_aggregated_fit_is_numerically_stable_with_large_mean(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 2)
    matrix = np.random.default_rng(0).normal(1e9, np.linspace(1, 2, 30), (900, 30))
    df = materialize(
        table(
            spark, [*enumerate([*matrix.tolist(), *INVALID_VECTORS])], VECTOR_SCHEMA
        ).repartition(7)
    )
    model, (eigvals, eigvecs) = fit_whitening(df, 4), fit_dense_pca(matrix)
    assert model.count == 900 and model.explained == pytest.approx(
        eigvals[:4] / eigvals.sum(), rel=1e-12
    )
    assert (
        model.identity_error(df)
        < 1e-12
        < 0.01
        < model.identity_error(df.filter("vec_id < 50"))
    )

    whitened = np.array([row.whitened for row in sorted(model.transform(df).collect())])
    shifted = matrix - matrix[0]
    expected = (shifted - shifted.mean(axis=0)) @ eigvecs[:, :4] / np.sqrt(eigvals[:4])
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-10
    )


def test_drops_zero_variance_components_and_pads_short_vectors(spark):
    df = table(
        spark,
        [(1, [3.0, 0.0, 0.0]), (1, [-3.0]), (None, []), (None, [])],
        VECTOR_SCHEMA,
    )
    model = fit_whitening(df, 16)
    assert model.variances == pytest.approx([4.5])
    whitened = sorted(row.whitened[0] for row in model.transform(df).collect())
    assert whitened == pytest.approx([-(2**0.5), 0, 0, 2**0.5])


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(INVALID_VECTORS), (7, [1.0, 2.0]), (8, [1.0, 2.0])]],
    ids=["empty", "equal"],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    assert (
        whitened_embeddings(spark, write_embeddings(spark, tmp_path, rows)).collect()
        == []
    )


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    rows = whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, [(1, [3e38]), (2, [-3e38])])
    ).collect()
    assert [(row.deviation, round(row.whitened, 9)) for row in sorted(rows)] == [
        (None, 1.0),
        (None, -1.0),
    ]


def test_large_deviation_holds_exact_decimal_on_long_overflow(spark, tmp_path):
    vectors = [[2.0**48, 0.5], [-(2.0**48), 0.25], [1.0, 0.125]]
    result = whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, [*enumerate(vectors)])
    ).filter("component = 1")
    quantized = np.array(
        [[int(64 * value) for value in vector] for vector in vectors], object
    )
    first, second, near_mean = ((3 * quantized - quantized.sum(axis=0)) ** 2).sum(
        axis=1
    )
    expected = [(None, first), (None, second), (near_mean, None)]
    assert [
        (row.deviation, row.large_deviation) for row in sorted(result.collect())
    ] == expected


def test_query_fits_on_distinct_vectors_and_whitens_every_row(spark, data, tmp_path):
    source_vectors = pq.read_table(data / "sf0.001" / "embeddings.parquet")[
        "embedding"
    ].to_pylist()
    vectors = source_vectors + [source_vectors[0]] * 250
    result = whitened_embeddings(
        spark,
        write_embeddings(spark, tmp_path, [*enumerate(vectors + INVALID_VECTORS)]),
    )
    assert result.filter("large_deviation IS NOT NULL").isEmpty()
    result = result.drop("large_deviation")
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    result = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    columns = {
        name: result[name].to_numpy().reshape(len(vectors), 16)
        for name in result.column_names
    }

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    n, (eigvals, eigvecs) = len(distinct), fit_dense_pca(distinct)
    scaled_deviations = n * quantized - distinct.sum(axis=0)
    expected = scaled_deviations / n @ eigvecs[:, :16] / np.sqrt(eigvals[:16])
    assert (columns["component"] == np.arange(1, 17)).all() and (
        columns["n"] == n
    ).all()
    assert (columns["deviation"].T == np.square(scaled_deviations).sum(axis=1)).all()
    assert (
        np.abs(
            columns["whitened"] * np.sign(columns["whitened"][0] * expected[0])
            - expected
        ).max()
        < 1e-9
    )
    assert np.allclose(
        columns["explained"], eigvals[:16] / eigvals.sum(), rtol=1e-12, atol=0
    )
    assert (
        len(np.unique(columns["identity_error"])) == 1
        and columns["identity_error"].max() < 1e-12
    )


def test_saved_model_whitens_new_embeddings(spark, tmp_path):
    matrix = (
        np.random.default_rng(1)
        .normal(3, [1, 2, 3, 4], (260, 4))
        .astype(np.float32)
        .astype(float)
    )
    train = matrix[:200]
    holdout = matrix[200:]
    model_dir = str(tmp_path / "model")
    eigvals, eigvecs = fit_dense_pca(train)
    explained_df = save_whitening(
        spark,
        write_embeddings(spark, tmp_path / "a", [*enumerate(train.tolist())]),
        model_dir,
        2,
    )
    assert [ratio for _, ratio in sorted(explained_df.collect())] == pytest.approx(
        eigvals[:2] / eigvals.sum()
    )

    data_dir = write_embeddings(
        spark, tmp_path / "b", [*enumerate(holdout.tolist() + INVALID_VECTORS)]
    )
    whitened = np.array(
        [
            row.embedding
            for row in sorted(apply_whitening(spark, data_dir, model_dir).collect())
        ]
    )
    expected = (holdout - train.mean(axis=0)) @ eigvecs[:, :2] / np.sqrt(eigvals[:2])
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-12
    )


@pytest.mark.parametrize("count", [0, 3])
def test_saved_model_round_trips_and_survives_interrupted_save(spark, tmp_path, count):
    df = table(
        spark, [(0, [0.1, 1e9]), (1, [1 / 3, 1e9 + 1]), (2, [-7.0, 1e9])], VECTOR_SCHEMA
    )
    model_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, model_dir)
    model = fit_whitening(df.filter(df.vec_id < count), 2)
    model.save(spark, model_dir)
    with dying_at(0, within=model_dir):
        fit_whitening(df.filter("vec_id < 2"), 2).save(spark, model_dir)
    loaded = load_whitening(spark, model_dir)
    assert (loaded.count, loaded.explained.tolist()) == (
        count,
        model.explained.tolist(),
    )
    assert collect_sorted_rows(loaded.transform(df)) == collect_sorted_rows(
        model.transform(df)
    )
