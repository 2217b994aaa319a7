"""Tests for the language and quality classifiers: held-out accuracy, data leakage and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.weeks import create_dataframe
from weekledger.llm import queries
from weekledger.llm.language import drop_rejected, identify_language, train_dictionaries
from weekledger.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    extract_text_features,
    train_quality_model,
)

SYLLABLES = {
    "aa": "ka lo mi su ne ta",
    "bb": "ör ße ul ich en berg",
    "cc": "при вет ми ро да ну",
}


def test_language_accuracy_on_held_out_documents(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    rows = (
        queries.document_languages(spark, larger_sample_dir)
        .join(docs, "doc_id")
        .where("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows if row.n_chars > 100]) < 0.005
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_recall_per_class_on_held_out_documents(spark, larger_sample_dir):
    labels = queries.read_table(spark, larger_sample_dir, "labels")
    rows = (
        queries.document_quality(spark, larger_sample_dir)
        .join(labels, "doc_id")
        .where("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    id_hash = crc32(col("doc_id").cast("string"))
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs = docs.withColumns(
        {
            "lang": when(id_hash % 4 == 2, "xx").otherwise(col("lang")),
            "source": lit("new"),
        }
    )
    labels = labels.withColumn(
        "quality", when(id_hash % 5 == 0, 1 - col("quality")).otherwise(col("quality"))
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for query in (queries.document_languages, queries.document_quality):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark):
    rng = Random(10)
    train_rows = [
        (doc_id, generate_text(rng, 80, syllables), lang)
        for doc_id in range(20)
        for lang, syllables in SYLLABLES.items()
    ]
    train_rows += [(None, "ignored", None), (1, None, "dd"), (2, "123", "ee")]
    train_df = create_dataframe(
        spark, train_rows, "doc_id long, text string, lang string"
    )
    dictionaries = train_dictionaries(with_conflicting_columns(train_df))
    assert list(dictionaries) == list(SYLLABLES)

    mixed_language_text = f"{generate_text(rng, 60, SYLLABLES['aa'])} {generate_text(rng, 50_000, SYLLABLES['bb'])}"
    texts = [
        generate_text(rng, 30, SYLLABLES["cc"]).upper(),
        mixed_language_text,
        "ζωή ψυχή θάλασσα",
        None,
        "",
        "12 + 34 😀",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    rows = identify_language(docs, dictionaries).orderBy("doc_id").collect()
    assert [row.lang_rejected for row in rows] == [False, False, True, True, True, True]
    assert [row.lang_pred for row in rows] == ["cc", "bb", "aa", "und", "und", "und"]
    assert_same_rows(
        drop_rejected(docs.union(docs), dictionaries),
        docs.union(docs).where("doc_id < 2"),
    )


def test_untrained_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    docs = make_documents_with_ids(spark, [(None, "word"), (1, "1")]).withColumn(
        "lang", lit(None).cast("string")
    )
    rows = identify_language(docs, train_dictionaries(docs)).orderBy("doc_id").collect()
    assert [row[-3:] for row in rows] == [("und", 0.0, False), ("und", 0.0, True)]


def test_text_features_are_independent_of_batching():
    texts = ["go go Go! 12\ngo go go", *EDGE_CASE_TEXTS]
    batch_features = extract_text_features(pa.array(texts))
    per_text_features = [
        extract_text_features(pa.array([text], pa.string())) for text in texts
    ]
    np.testing.assert_array_equal(batch_features, np.vstack(per_text_features))
    first_features = dict(zip(FEATURE_NAMES, batch_features[0]))
    ratios = {
        "capitals": 1 / 21,
        "digits": 2 / 21,
        "symbols": 1 / 21,
        "repeated_words": 4 / 7,
        "doubled_words": 3 / 7,
    }
    assert {name: first_features[name] ** 2 for name in ratios} == pytest.approx(ratios)


def test_quality_scores_match_dense_quadratic_discriminant(spark):
    rng = Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        *(generate_text(rng, rng.randint(3, 200)) for _ in range(150)),
    ]
    y = np.array(
        [int(rng.random() < 0.3 + 0.5 * (len(text or "") > 500)) for text in texts]
    )
    labels = [
        *enumerate(y.tolist()),
        (0, int(y[0])),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    labels_df = create_dataframe(spark, labels, "doc_id long, quality int")
    model = train_quality_model(docs.union(docs), labels_df, pooling=0.2, shrinkage=0.1)

    x = extract_text_features(pa.array(texts))
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(y))
    log_densities = []
    for label in (0, 1):
        cov = 0.9 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + 0.1 * np.diag(
            np.where(x.var(0) > 1e-9, x.var(0), 1)
        )
        centered = x - x[y == label].mean(axis=0)
        mahalanobis_sq = (centered * np.linalg.solve(cov, centered.T).T).sum(axis=1)
        log_densities.append(
            np.log((y == label).sum() + 1)
            - (np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    np.testing.assert_allclose(
        collect_column_by_id(score_quality(docs, model), "quality_score"),
        expected,
        atol=1e-8,
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, expected
):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    model = train_quality_model(
        docs, create_dataframe(spark, labels, "doc_id long, quality int")
    )
    assert collect_column_by_id(
        score_quality(docs, model), "quality_score"
    ) == pytest.approx([expected] * len(EDGE_CASE_TEXTS))
