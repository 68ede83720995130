"""Test the toxicity classifier on held-out documents. Toxic examples outside the sample tables are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from phaselens.llm import queries
from phaselens.llm.tables import is_held_out, read_table
from phaselens.llm.text_cnn import TextCnn, TrainingConfig
from phaselens.llm.toxicity import ToxicityFilter
from phaselens.llm.words import tokenize_words
from tests.compare import assert_same_rows
from tests.llm.made_up import make_documents, random_text, with_clashing_columns
from tests.made_up import create_dataframe

FAST_FILTER = ToxicityFilter(training=TrainingConfig(steps=50))


def make_labels(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "doc_id bigint, toxic int")
    )


@pytest.fixture(scope="module")
def lessons():
    """Return training documents and labels in which every fourth document is toxic."""
    rng = random.Random(8)
    texts = {
        doc_id: f"{random_text(rng, 30)} {'nitwit' * (doc_id % 4 == 0)} {random_text(rng, 9)}"
        for doc_id in range(1000, 1200)
    }
    return [(*row, "en") for row in texts.items()], [
        (doc_id, int("nitwit" in texts[doc_id])) for doc_id in texts
    ]


def test_scores_are_accurate_and_independent_of_held_out_labels_metadata_and_partitioning(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    corpus_df = read_table(spark, medium_dir, "documents")
    scored_df = queries.toxicity_scores(spark, medium_dir)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        2
        * (held_out_pdf.predicted & held_out_pdf.toxic).sum()
        / (held_out_pdf.predicted + held_out_pdf.toxic).sum()
        >= 0.65
    )
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() >= 0.9

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    modified_corpus_df = corpus_df.withColumns({"lang": lit("xx"), "source": lit("yy")})
    modified_corpus_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    before_pdf, after_pdf = (
        df.toPandas().sort_values("doc_id") for df in (scored_df, rescored_df)
    )
    assert len(before_pdf) == corpus_df.count() and np.allclose(
        before_pdf.score, after_pdf.score, atol=1e-5
    )


def test_handles_edge_case_documents_and_labels(spark, awkward_rows, lessons):
    rows, labels = lessons
    toxic_rows = [
        (5000, f"{random_text(random.Random(9), 100_000)} NITWIT!", "xx"),
        *[(None, "You nitwits.", None)] * 2,
    ]
    labels = [
        *labels,
        *labels[:9],
        (1000, 0),
        (1001, None),
        (1002, 7),
        (None, 1),
        (777_777, 1),
        (0, 0),
        (1, 0),
    ]
    filtered_df = FAST_FILTER.drop_toxic(
        make_documents(spark, [*rows, *awkward_rows, *toxic_rows]),
        make_labels(spark, labels),
    )
    clean_rows = [row for row in rows if "nitwit" not in row[1]]
    assert_same_rows(
        filtered_df.collect(),
        make_documents(spark, [*clean_rows, *awkward_rows]).collect(),
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_nothing_is_rejected_without_toxic_examples(spark, labels):
    no_lang_df = make_documents(spark, [(1, "nitwit nitwit"), (2, None)]).drop("lang")
    predictions = FAST_FILTER.judge(no_lang_df, make_labels(spark, labels)).collect()
    assert [
        (0 < row.score < 0.1, row.threshold, row.rejected) for row in predictions
    ] == [(True, 0.3, False)] * 2


@pytest.mark.parametrize("bound", [{"sample_documents": 3}, {"sample_bytes": 25}])
def test_training_sample_is_bounded(spark, bound):
    corpus_df = make_documents(
        spark, [(doc_id, f"w{doc_id} w{doc_id}") for doc_id in range(10, 40)]
    )
    labels_df = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    assert (
        len(
            ToxicityFilter(**bound, training=TrainingConfig(steps=1))
            .train(corpus_df, labels_df)
            .hashes
        )
        == 3
    )


def test_oversized_labelled_documents_do_not_affect_training_sample(spark, lessons):
    rows, labels = lessons
    oversized_rows = [(doc_id, f"x{doc_id} " * 25_000) for doc_id in range(10, 50)]
    labels = make_labels(
        spark, [*labels, *((doc_id, 0) for doc_id, _ in oversized_rows)]
    )
    toxicity_filter = ToxicityFilter(
        sample_bytes=100_000, training=TrainingConfig(steps=1)
    )
    model_with_oversized, baseline_model = (
        toxicity_filter.train(make_documents(spark, corpus), labels)
        for corpus in (rows + oversized_rows, rows)
    )
    assert np.array_equal(model_with_oversized.embeddings, baseline_model.embeddings)


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "easy": (0.0, 1.0),
        "high": (0.555, 0.9),
        "low": (0.01, 0.125),
        None: (0.7, 0.8),
    }
    examples = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    examples += [("rare", 0.7, 0), ("rare", 0.8, 1), ("high", 0.1, 1), ("low", 0.9, 0)]
    schema_ddl = "doc_id bigint, lang string, score double, toxic int"
    examples_df = create_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(examples)], schema_ddl
    )
    thresholds_df = (
        ToxicityFilter()
        .calibrate(examples_df.drop("toxic"), examples_df)
        .where("lang IS NOT NULL")
    )
    assert_same_rows(
        thresholds_df.collect(), [("easy", 0.3), ("high", 0.56), ("low", 0.12)]
    )


def test_wider_convolution_filters_learn_word_order():
    rng = random.Random(10)
    labels = np.arange(1200) % 2
    phrases = ["lost get", "get lost"]
    texts = [
        f"{random_text(rng, 8, 20)} {phrases[toxic]} {random_text(rng, 8, 20)}".encode()
        for toxic in labels
    ]

    def evaluate_accuracy(widths: tuple[int, ...]) -> float:
        model = TextCnn.fit(
            tokenize_words(texts[:1000]), labels[:1000], TrainingConfig(widths=widths)
        )
        return (
            (model.scores(tokenize_words(texts[1000:])) > 0.5) == labels[1000:]
        ).mean()

    assert evaluate_accuracy((1,)) < 0.65 and evaluate_accuracy((1, 2, 3)) > 0.95


def test_batch_scores_match_individual_scores(lessons):
    rows, labels = lessons
    texts = [text.encode() for _, text, _ in rows]
    model = TextCnn.fit(
        tokenize_words(texts),
        np.array([toxic for _, toxic in labels]),
        FAST_FILTER.training,
    )
    batch = [b"", *texts, b" ".join(texts * 3), b"", b"nitwit"]
    individual_scores = [model.scores(tokenize_words([text]))[0] for text in batch]
    assert np.allclose(
        model.scores(tokenize_words(batch)), individual_scores, atol=1e-6
    )
