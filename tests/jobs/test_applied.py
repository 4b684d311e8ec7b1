"""Tests for the patient exam, message, blog post, purchase and access log jobs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eigenmill.plans import access, blogs, health, messages, shoppers
from eigenmill.plans.sql import UNUSUAL_VISITOR_DAYS
from eigenmill.plans.wine import quality
from eigenmill.sources.storage import Folder
from tests.support import (
    assert_close,
    reference_dbscan,
    cluster_quality,
    to_sorted_pandas,
    read,
    run_sql,
    reference_standardize,
)


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def read_posts_with_tokens(data_dir):
    return {
        post.post_id: post.body
        for post in read(data_dir, "blog_posts").itertuples()
        if words(post.body)
    }


def roc_auc(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


def test_disease_classifiers_meet_minimum_auc(spark, folder):
    exams = read(folder, "patient_exams")
    result = to_sorted_pandas(health.diagnose_disease(spark, folder))
    assert result.probability.between(0, 1).all() and result.predicted.equals(
        result.probability > 0.5
    )
    for method, min_auc in {"tree": 0.75, "forest": 0.85, "boosting": 0.85}.items():
        rows = result[result.method == method]
        assert list(rows.exam_id) == list(exams.exam_id)
        test_rows = rows[(rows.split == "test") & rows.diseased.notna()]
        assert (
            roc_auc(test_rows.diseased.astype(bool), test_rows.probability) >= min_auc
        )


def test_threshold_metrics_are_computed_per_split(spark, folder):
    result = to_sorted_pandas(health.evaluate_disease_classifier(spark, folder))
    assert list(result.exam_id) == list(
        read(folder, "patient_exams").dropna(subset="diseased").exam_id
    )
    for _, rows in result.groupby("split"):
        labels, predictions = rows.diseased.to_numpy(), np.less_equal.outer(
            *[rows.probability.to_numpy()] * 2
        )
        assert_close(
            rows.precision, predictions[:, labels].sum(axis=1) / predictions.sum(axis=1)
        )
        assert_close(
            [rows.recall, rows.false_alarm_rate],
            [predictions[:, mask].mean(axis=1) for mask in (labels, ~labels)],
        )
        assert_close(rows.auc.unique(), [roc_auc(labels, rows.probability)])
    assert result.auc.min() >= 0.85


@pytest.mark.parametrize(
    ("job", "name", "label", "output"),
    [
        (health.diagnose_disease, "patient_exams", "diseased", "probability"),
        (
            health.evaluate_disease_classifier,
            "patient_exams",
            "diseased",
            "probability",
        ),
        (messages.spam_filter, "inbox_messages", "is_spam", "probability"),
        (quality.pca_quality_classifier, "wine_samples", "quality", "predicted"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tables, tmp_path, job, name, label, output
):
    table = pq.read_table(f"{tables}/{name}.parquet")
    rows = read(tables, name)
    is_held_out = pc.is_in(
        table[0], pa.array(rows.iloc[:, 0][~rows.train & rows[label].notna()])
    )
    modified_labels = pc.if_else(is_held_out, pc.max(table[label]), table[label])
    pq.write_table(
        table.drop_columns(label).append_column(label, modified_labels),
        tmp_path / f"{name}.parquet",
    )
    before, after = (job(spark, data_dir) for data_dir in (tables, str(tmp_path)))
    assert_close(
        *(
            to_sorted_pandas(result, *result.columns[:2])[output]
            for result in (after, before)
        )
    )


def test_spam_filter_is_accurate_and_depends_only_on_tokens(spark, folder):
    inbox = read(folder, "inbox_messages")
    result = to_sorted_pandas(messages.spam_filter(spark, folder))
    assert (
        list(result.message_id) == list(inbox.message_id)
        and result.probability.between(0, 1).all()
    )
    assert (
        result.probability.groupby([" ".join(words(body)) for body in inbox.body])
        .nunique()
        .max()
        == 1
    )
    assert (result.predicted == inbox.is_spam)[
        ~inbox.train & inbox.is_spam.notna()
    ].mean() >= 0.9


def test_spam_filter_ignores_case_and_whitespace(spark, tables, tmp_path):
    inbox = read(tables, "inbox_messages")
    inbox["body"] = [
        body and body.upper().replace(" ", " " * (i % 5 + 1))
        for i, body in enumerate(inbox.body)
    ]
    inbox[["message_id", "body", "is_spam"]].to_parquet(
        tmp_path / "inbox_messages.parquet"
    )
    before, after = (
        to_sorted_pandas(messages.spam_filter(spark, data_dir))
        for data_dir in (tables, str(tmp_path))
    )
    assert after.equals(before)


def test_posts_in_same_topic_have_higher_jaccard_similarity(spark, folder):
    post_tokens = {
        post_id: set(words(body))
        for post_id, body in read_posts_with_tokens(folder).items()
    }
    result = to_sorted_pandas(blogs.discover_blog_topics(spark, folder))
    weights = np.stack(result.topic_weights)
    vocabulary = sorted(set().union(*post_tokens.values()))
    assert list(result.post_id) == list(post_tokens) and result.topic_id.nunique() >= 4
    assert (
        weights.shape[1] == 6
        and (weights >= 0).all()
        and list(weights.argmax(axis=1)) == list(result.topic_id)
    )
    assert_close(weights.sum(axis=1), np.ones(len(post_tokens)))
    assert all(
        len(set(terms) & set(vocabulary)) == 10
        for terms in result.drop_duplicates("topic_id").topic_terms
    )
    doc_term_matrix = np.array(
        [[term in tokens for term in vocabulary] for tokens in post_tokens.values()],
        dtype=np.float32,
    )
    overlap = doc_term_matrix @ doc_term_matrix.T
    pairs = np.triu_indices(len(post_tokens), 1)
    jaccard = (overlap / (np.add.outer(np.diag(overlap), np.diag(overlap)) - overlap))[
        pairs
    ]
    same_topic = np.equal.outer(result.topic_id.to_numpy(), result.topic_id.to_numpy())[
        pairs
    ]
    assert jaccard[same_topic].mean() >= 1.4 * jaccard[~same_topic].mean()


def test_summaries_are_short_extracts_containing_key_terms(spark, folder):
    posts = read_posts_with_tokens(folder)
    result = to_sorted_pandas(blogs.summarize_blog_posts(spark, folder))
    assert list(result.post_id) == list(posts)
    assert result.coverage.between(1e-12, 1).all() and result.coverage.mean() > 0.5
    for row in result.itertuples():
        remaining_words = iter(posts[row.post_id].split())
        assert (
            all(word in remaining_words for word in row.summary.split())
            and len(row.summary.split()) <= 50
        )
        assert set(row.key_terms) & set(words(row.summary))


def test_shoppers_are_segmented_by_category_share(spark, folder, tmp_path):
    products = read(folder, "shop_products").dropna(subset="category")
    purchases = (
        read(folder, "shop_purchases")
        .query("quantity > 0")
        .merge(products, on="product_id")
    )
    units = purchases.pivot_table("quantity", "shopper_id", "category", "sum")
    units = units.reindex(columns=sorted(set(products.category))).fillna(0)
    result = to_sorted_pandas(
        shoppers.segment_shoppers_by_taste(spark, folder, str(tmp_path))
    )
    category_shares = np.stack(result.taste)
    assert list(result.shopper_id) == list(units.index) and list(result.units) == list(
        units.sum(axis=1)
    )
    assert_close(category_shares, units.div(units.sum(axis=1), axis=0))
    assert (
        set(result.segment_id) == set(range(5))
        and cluster_quality(category_shares, result.segment_id).left <= 0.45
    )
    segments = to_sorted_pandas(
        Folder(spark, str(tmp_path)).latest_run().read_table("segments")
    )
    assert list(segments.n_customers) == list(np.bincount(result.segment_id))
    assert_close(
        segments.mean_taste,
        [category_shares[result.segment_id == i].mean(axis=0) for i in range(5)],
    )


def test_density_outliers_match_reference_dbscan(spark, tables):
    visitor_days = (
        run_sql(tables, UNUSUAL_VISITOR_DAYS)
        .to_pandas()
        .sort_values(list(access.VISITOR_DAY_KEYS), ignore_index=True)
    )
    points = reference_standardize(
        np.log1p(visitor_days[["requests", "errors", "total_bytes"]])
    )
    point_kinds, _ = reference_dbscan(visitor_days.index, points, 0.5, 5)
    result = to_sorted_pandas(
        access.detect_access_density_outliers(spark, tables), *access.VISITOR_DAY_KEYS
    )
    assert set(point_kinds) == {"core", "border", "noise"}
    assert result.equals(visitor_days.iloc[:, :5].assign(point_kind=point_kinds))


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    access_log = pq.read_table(f"{folder}/access_log.parquet").to_pandas()
    result = access.profile_columns_approx(spark, folder).collect()
    assert [row[:3] for row in result] == [
        (name, len(access_log), access_log[name].isna().sum()) for name in access_log
    ]
    for row in result:
        assert row.distinct_estimate == pytest.approx(
            access_log[row.column_name].nunique(), rel=0.03, abs=1
        )
