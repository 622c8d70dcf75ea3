"""Tests for eigenvector refinement and embedding whitening against a double-precision NumPy reference."""

import math

import numpy as np
import pytest

from pitwall.llm import queries
from pitwall.llm.eigenvectors import decompose, refine, approximate_eigenvectors
from pitwall.llm.whitening import Moments, WhiteningModel, fit_whitening, moments
from tests.llm import corpora

SPECTRA = {
    "apart": np.arange(1.0, 41),
    "steep": 10.0 ** -np.linspace(0, 14, 40),
    "pairs that single precision confuses": np.repeat(np.arange(1.0, 21), 2)
    + np.tile([0, 1e-9], 20),
    "gaps of every size": 1 + np.cumsum(10.0 ** -np.linspace(15, 1, 40)),
    "one tight cluster": 1 + 1e-10 * np.arange(40),
    "equal values": np.repeat([0.0, 1, 5, 5], 10),
    "beyond single precision": 1e60 * np.arange(1.0, 41),
    "many": np.linspace(1, 2, 400),
}


def make_matrix_with_spectrum(eigenvalues):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    norm = spectrum.max()
    eigenvalues, eigenvectors, n_iterations = decompose(matrix)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() < 1e-13 * norm
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13 * norm
    )
    assert 1 <= n_iterations <= 4


def test_float32_estimate_is_refined_without_eigh_for_well_separated_eigenvalues(
    monkeypatch,
):
    matrix = make_matrix_with_spectrum(SPECTRA["apart"])
    expected = np.linalg.eigh(matrix).eigenvectors
    estimate = approximate_eigenvectors(matrix)
    assert (
        estimate.dtype == np.float32
        and np.abs(np.abs(estimate) - np.abs(expected)).max() > 1e-9
    )
    monkeypatch.delattr(np.linalg, "eigh")
    assert (
        np.abs(
            np.abs(refine(matrix, estimate).vectors[:, ::-1]) - np.abs(expected)
        ).max()
        < 1e-12
    )


def assert_whitened(result, vectors_by_id):
    """Assert that the query result matches whitening the vectors in NumPy, up to each component's sign."""
    x = np.floor(
        64
        * np.array(
            [vectors_by_id[vec_id] for vec_id in sorted(vectors_by_id)], np.float32
        ).astype(float)
    )
    centred = x - x.mean(axis=0)
    eigenvalues, components = (
        part[..., ::-1][..., :32]
        for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ components / np.sqrt(eigenvalues)
    actual = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    whitened, explained = (
        actual[name].to_numpy().reshape(expected.shape)
        for name in ("whitened", "explained")
    )
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-7
    )
    assert np.allclose(explained, eigenvalues / centred.var(axis=0).sum(), rtol=1e-9)
    assert 0 < actual["identity_error"][0].as_py() < 1e-9


def test_whitening_matches_reference_on_sample_embeddings(spark, sample_dir):
    result = queries.whitened_embeddings(spark, sample_dir)
    assert result.dtypes[1:4] == [
        ("component", "int"),
        ("n", "bigint"),
        ("deviation", "bigint"),
    ]
    corpora.assert_rows_match_sql(result, sample_dir, queries.DEVIATIONS_SQL)
    assert_whitened(
        result,
        {
            row["vec_id"]: row["embedding"]
            for row in corpora.read(sample_dir, "embeddings")
        },
    )


def test_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid = np.random.default_rng(2).normal(size=(40, 5)).tolist()
    valid += [valid[0]] * 20
    invalid = [
        None,
        *(
            [1.0, 2.0, entry, 3.0, 4.0]
            for entry in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    data_dir = corpora.write(tmp_path, embeddings=enumerate(valid + invalid))
    corpora.assert_rows_match_sql(
        queries.whitened_embeddings(spark, data_dir), data_dir, queries.DEVIATIONS_SQL
    )
    data_dir = corpora.write(
        tmp_path, embeddings=enumerate(valid + invalid + [[], [1.0] * 6, [3e38] * 5])
    )
    assert_whitened(
        queries.whitened_embeddings(spark, data_dir), dict(enumerate(valid))
    )


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([None, []], []),
        ([[1.0, 2.0]] * 3, [0] * 6),
        ([[1.0, 2.0], [3.0, 6.0]], [-1, 0, 1, 0]),
    ],
    ids=["no rows", "no vectors", "no variance", "one direction"],
)
def test_zero_variance_components_whiten_to_zero(spark, tmp_path, vectors, whitened):
    result = queries.whitened_embeddings(
        spark, corpora.write(tmp_path, embeddings=enumerate(vectors))
    )
    rows = sorted(result.collect())
    assert [row.whitened for row in rows] == pytest.approx(whitened)
    assert all(
        row.identity_error < 1e-12 and row.explained == pytest.approx(abs(row.whitened))
        for row in rows
    )


def test_preserves_precision_and_columns_with_large_mean_across_partitions(spark):
    scales = 10.0 ** -np.arange(5)
    vectors = (
        np.random.default_rng(3).normal(size=(600, 5))
        * scales
        @ make_matrix_with_spectrum(np.ones(5))
        + 1e5
    )
    df = spark.createDataFrame(
        [(None, v) for v in vectors.tolist()], "vec_id bigint, embedding array<double>"
    )
    df = corpora.with_conflicting_columns(
        df.repartition(9), "n mean lane dimension whitened"
    )
    model = fit_whitening(df)
    expected = np.linalg.svd(
        vectors - vectors.mean(axis=0), compute_uv=False
    ) ** 2 / len(vectors)
    assert np.allclose(model.variances, expected, rtol=1e-6, atol=0)
    assert model.identity_error(df) < 1e-6
    assert model.apply(df).columns == df.columns


def test_incremental_fit_from_saved_moments_matches_batch_fit(spark, tmp_path):
    def compute_moments(vectors):
        return moments(
            spark.createDataFrame(zip(vectors.tolist()), "embedding array<double>"),
            "embedding",
        )

    vectors = (
        np.random.default_rng(4).normal(size=(300, 4)) * [1, 2, 3, 4]
        + np.arange(300)[:, None]
        + 1e6
    )
    compute_moments(vectors[:0]).save(spark, tmp_path)
    for batch in np.split(vectors, [100, 100]):
        (Moments.load(spark, tmp_path) + compute_moments(batch)).save(spark, tmp_path)
    saved = Moments.load(spark, tmp_path)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert saved.n == 300 and np.allclose(
        WhiteningModel.of(saved, 3).variances, expected[:3], rtol=1e-9, atol=0
    )
    with pytest.raises(ValueError, match="4 and 1 entries"):
        saved + Moments.of(vectors[:, :1])


@pytest.mark.parametrize("far", [2.0**24, 3 * 2.0**23, 2.0**25, 2.0**56])
def test_deviation_is_exact_within_bigint_range_and_null_on_overflow(
    spark, tmp_path, far
):
    entries = [far, 1 / 64, 0.0]
    data_dir = corpora.write(
        tmp_path, embeddings=enumerate([entry] for entry in entries)
    )
    quantized = [int(64 * entry) for entry in entries]
    exact_deviations = [(len(quantized) * x - sum(quantized)) ** 2 for x in quantized]
    actual = [
        row.deviation
        for row in sorted(queries.whitened_embeddings(spark, data_dir).collect())
    ]
    assert actual == [value if value < 2**63 else None for value in exact_deviations]
