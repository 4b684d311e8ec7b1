"""Test the PCA jobs against a reference singular value decomposition (SVD) of the same rows."""

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eigenmill.errors import SchemaError
from eigenmill.operators.array_pca import reconstruct_arrays
from eigenmill.operators.pca import PcaModel
from eigenmill.plans import any_table
from eigenmill.plans.wine import biplot, features, quality, spectra
from eigenmill.sources import lab_csv
from eigenmill.sources.storage import Folder
from tests.support import (
    FEATURES,
    PREDICTORS,
    assert_close,
    read_complete_wines,
    pairwise_distances,
    to_sorted_pandas,
    ols,
    read,
    reference_standardize,
    svd_pca,
)


def minka_evidence(variances, k, n):
    d = len(variances)
    noise_variance = np.mean(variances[k:])
    model_variances = [*variances[:k], *[noise_variance] * (d - k)]
    log_prior = -k * math.log(2) + sum(
        math.lgamma((d - i) / 2) - (d - i) / 2 * math.log(math.pi) for i in range(k)
    )
    log_det_hessian = sum(
        math.log(
            n
            * (variances[i] - variances[j])
            * (1 / model_variances[j] - 1 / model_variances[i])
        )
        for i in range(k)
        for j in range(i + 1, d)
    )
    n_params = d * k - k * (k + 1) / 2
    log_likelihood = -n / 2 * np.log(variances[:k]).sum() - n * (d - k) / 2 * math.log(
        noise_variance
    )
    return (
        log_prior
        + log_likelihood
        + (n_params + k) / 2 * math.log(2 * math.pi)
        - log_det_hessian / 2
        - k / 2 * math.log(n)
    )


def read_complete_scans(folder):
    scans = read(folder, "wine_spectra")
    scans = scans[
        [
            bands is not None and len(bands) == 128 and np.isfinite(bands).all()
            for bands in scans.absorbance
        ]
    ]
    return scans, np.stack(scans.absorbance).astype(float)


@pytest.mark.parametrize(
    ("job", "change", "error"),
    [
        (
            features.standardize_features,
            lambda table: table.drop_columns("quality"),
            SchemaError,
        ),
    ],
)
def test_invalid_tables_raise_expected_error(
    spark, tables, tmp_path, job, change, error
):
    pq.write_table(
        change(pq.read_table(f"{tables}/wine_samples.parquet")),
        tmp_path / "wine_samples.parquet",
    )
    with pytest.raises(error):
        job(spark, str(tmp_path))


def test_biplot_selects_components_by_name(spark, tables):
    scores = svd_pca(read_complete_wines(tables)[FEATURES]).scores[:, [2, 0]]
    assert_close(
        to_sorted_pandas(biplot.biplot_points(spark, tables, "PC3", "PC1"))[["x", "y"]],
        scores / np.ptp(scores, axis=0),
    )


def assert_history_matches_fresh_fits(history, wines):
    month = wines.tested_at.dt.to_period("M").dt.start_time.dt.date
    result = to_sorted_pandas(history, "month_start", "component")
    assert list(result.month_start.unique()) == [
        m for m in sorted(set(month)) if (month <= m).sum() >= 30
    ]
    for start, rows in result.groupby("month_start"):
        assert set(rows.n_rows) == {(month <= start).sum()}
        assert_close(rows.ratio, svd_pca(wines[month <= start][FEATURES]).ratios)


def corrupt_data_pages(path):
    """Deliberately corrupt a Parquet file's data pages, preserving its size, timestamps and footer."""
    content = path.read_bytes()
    original_stat = path.stat()
    path.write_bytes(
        content[:4] + b"\xff" * (len(content) // 2) + content[4 + len(content) // 2 :]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_spectra_compression_and_reconstruction(spark, tables, tmp_path):
    scans, bands = read_complete_scans(tables)
    expected = svd_pca(bands, 0.95)
    compressed_df = spectra.pca_wide_compression(spark, tables, str(tmp_path))
    result = to_sorted_pandas(compressed_df)
    assert list(result.scan_id) == list(scans.scan_id)
    assert_close(result.scores, expected.scores[:, : expected.kept])
    model = PcaModel.load(Folder(spark, str(tmp_path)).latest_run())
    reconstructed = np.stack(
        to_sorted_pandas(
            reconstruct_arrays(model, compressed_df, "scores", ["scan_id"])
        ).rebuilt
    )
    assert_close(
        result.squared_error,
        np.square(reference_standardize(reconstructed, bands) - expected.z).sum(axis=1),
    )


def test_approximate_components_are_orthonormal_and_close_to_exact(spark, tables):
    expected = svd_pca(read_complete_scans(tables)[1])
    result = to_sorted_pandas(spectra.pca_wide_approx(spark, tables))
    components = np.stack(result.loadings)
    assert set(result.n_rows) == {len(expected.z)}
    assert (components.max(axis=1) >= -components.min(axis=1)).all()
    assert_close(components @ components.T, np.eye(8))
    assert_close(result.ratio, (expected.z @ components.T).var(axis=0) / 128)
    assert_close(result.ratio / expected.ratios[:8], np.ones(8), tolerance=1e-3)


def test_attach_target_preserves_all_score_rows(spark, tables):
    scans, bands = read_complete_scans(tables)
    result = to_sorted_pandas(spectra.attach_target(spark, tables))
    assert_close(
        result[["scan_id", "sample_id"]], scans[["scan_id", "sample_id"]], tolerance=0
    )
    assert_close(result[["pc1", "pc2"]], svd_pca(bands).scores[:, :2])
    assert_close(
        result.target,
        scans.sample_id.map(
            read(tables, "wine_samples").set_index("sample_id").quality
        ),
    )


def test_pca_regression_matches_ols(spark, tables):
    wines = read_complete_wines(tables)
    pca = svd_pca(wines[FEATURES])
    is_labeled = wines.quality.notna()
    expected = ols(pca.scores[is_labeled, : pca.kept], wines.quality[is_labeled])
    result = quality.pca_regression(spark, tables).toArrow().to_pandas()
    assert list(result.term) == ["const", *(f"PC{i + 1}" for i in range(pca.kept))]
    assert_close(result[["coefficient", "t_value"]].T, [expected.weights, expected.t])
    assert_close(
        result[["n_rows", "r2"]].drop_duplicates(), [[is_labeled.sum(), expected.r2]]
    )


def test_quality_classifier_beats_majority_class_baseline(spark, sample_data):
    wines = read_complete_wines(sample_data)
    result = to_sorted_pandas(quality.pca_quality_classifier(spark, sample_data))
    train_labels = wines.quality[wines.train]
    is_test = ~wines.train & wines.quality.notna()
    assert list(result.sample_id) == list(wines.sample_id)
    assert set(result.predicted) <= set(train_labels)
    assert (result.predicted == wines.quality)[is_test].mean() >= (
        wines.quality[is_test] == train_labels.mode()[0]
    ).mean() + 0.08


def test_approximate_knn_has_high_recall(spark, folder):
    wines = read_complete_wines(folder)
    result = to_sorted_pandas(quality.knn_regression_approx(spark, folder))
    candidates = wines[wines.train & wines.quality.notna()]
    queries = wines[~wines.train]
    assert list(result.sample_id) == list(queries.sample_id)
    neighbour_indices = np.searchsorted(
        candidates.sample_id, np.stack(result.neighbour_ids)
    )
    assert neighbour_indices.shape[1] == 5 and (np.diff(neighbour_indices) > 0).all()
    assert_close(
        result.predicted, candidates.quality.to_numpy()[neighbour_indices].mean(axis=1)
    )
    candidate_points = np.asfortranarray(reference_standardize(candidates[FEATURES]))
    hits = []
    for point, indices in zip(
        reference_standardize(queries[FEATURES], candidates[FEATURES]),
        neighbour_indices,
    ):
        distances = pairwise_distances([point], candidate_points)[0]
        hits.extend(distances[indices] <= np.partition(distances, 4)[4] + 1e-9)
    assert np.mean(hits) >= 0.85


def test_winery_quartiles_are_within_one_percent_rank_error(spark, tables):
    values = read(tables, "wine_samples").melt("winery_id", FEATURES, "feature")
    groups = values[np.isfinite(values.value)].groupby(["winery_id", "feature"]).value
    result = to_sorted_pandas(
        features.boxplot_stats_approx(spark, tables), "winery_id", "feature"
    )
    for row, (key, group) in zip(result.itertuples(index=False), groups, strict=True):
        group = group.to_numpy()
        assert (*row[:4], row.max_value) == (*key, len(group), group.min(), group.max())
        for p, q in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (
                q in group
                and (group < q).mean() <= p + 0.01
                and (group <= q).mean() >= p - 0.01
            )


def test_every_lab_line_is_loaded_quarantined_or_skipped(spark, tables, tmp_path):
    loaded_df = features.load_lab_dataset(spark, tables, str(tmp_path))
    quarantine_df = Folder(spark, str(tmp_path)).latest_run().read_table("quarantine")
    lines = pq.read_table(f"{tables}/lab_feed.parquet")[lab_csv.LINE].to_pylist()
    skipped_lines = [
        line
        for line in lines
        if not (line or "").strip(" ") or line.split(",")[0].strip(" ") == "sample id"
    ]
    assert (
        quarantine_df.count() == len(lines) - len(skipped_lines) - loaded_df.count() > 0
    )


def test_quarantine_preserves_raw_lines(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    valid_line = "7," + "1.5," * 11 + "5"
    malformed_lines = [
        valid_line + "\r",
        valid_line + r"\r",
        "\ufeff" + valid_line,
        "a\r\nb\n",
        "\n",
        "\\",
        "\\\n",
        r"\u000a \u005c \ufeff \\n",
    ]
    pq.write_table(
        pa.table(
            {lab_csv.LINE: [*malformed_lines[2:], valid_line, *malformed_lines[:2]]}
        ),
        tmp_path / "lab_feed.parquet",
    )
    loaded_df = features.load_lab_dataset(spark, str(tmp_path), str(tmp_path / "out"))
    quarantine_df = (
        Folder(spark, str(tmp_path / "out")).latest_run().read_table("quarantine")
    )
    assert (
        sorted(row[0] for row in quarantine_df.collect()) == sorted(malformed_lines)
        and loaded_df.count() == 1
    )


def test_pca_any_table_uses_inferred_feature_columns(spark, tables, tmp_path):
    result = to_sorted_pandas(
        any_table.pca_any_table(spark, tables, str(tmp_path)), "table_name", "row_id"
    )
    exam_features = [
        "age_years",
        "bmi",
        "systolic_bp",
        "glucose",
        "cholesterol",
        "resting_pulse",
    ]
    for name, feature_cols in {
        "car_listings": PREDICTORS,
        "patient_exams": exam_features,
    }.items():
        (key, target), rows, actual = (
            any_table.TABLES[name],
            read(tables, name),
            result[result.table_name == name],
        )
        rows = rows[np.isfinite(rows[feature_cols]).all(axis=1)]
        expected = svd_pca(rows[feature_cols])
        assert (
            list(actual.row_id) == list(rows[key])
            and list(actual.features.iloc[0]) == feature_cols
        )
        assert_close(actual.scores, expected.scores[:, : expected.kept])
        assert_close(actual.target, rows[target].astype(float))
    run = Folder(spark, str(tmp_path / "patient_exams")).latest_run()
    assert run.read_document("columns")["left_out"] == ["sex", "smoker"]
    assert run.read_table("scores").dtypes[-1] == ("target", "boolean")
    assert run.read_table("loadings").count() == expected.kept * 6


@pytest.mark.parametrize(
    "wrong",
    [{"patient_exams": ("exam_id", "ill")}, {"blog_posts": ("post_id", "body")}],
)
def test_missing_target_or_features_raises_schema_error(spark, tables, wrong):
    with pytest.raises(SchemaError):
        any_table.pca_any_table(spark, tables, tables=wrong)
