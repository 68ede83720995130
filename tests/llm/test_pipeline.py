"""Test the pipeline on a synthetic corpus with one injected defect per stage."""

import random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.made_up import make_documents, replace_random_words, random_text
from tests.made_up import write_parquet

CLEAN_IDS = range(1000, 1100)
TOXIC_IDS = range(1100, 1140)
EXACT_COPY, NEAR_COPY, LEAK = 999, 2000, 2001


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(17)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    texts = {
        doc_id: random_text(rng, 5000 if doc_id == 1001 else 60) for doc_id in CLEAN_IDS
    }
    texts |= {
        doc_id: f"{random_text(rng, 50)} nitwit {random_text(rng, 10)}"
        for doc_id in TOXIC_IDS
    }
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in texts]
    texts |= {
        EXACT_COPY: texts[1000].upper(),
        NEAR_COPY: replace_random_words(rng, texts[1001], 1),
        LEAK: f"{random_text(rng, 90)} {benchmark_text}",
    }
    tables = {
        "documents": (
            [(*row, "en") for row in texts.items()],
            "doc_id bigint, text string, lang string",
        ),
        "labels": (labels, "doc_id bigint, toxic int"),
        "benchmark": ([(0, benchmark_text)], "item_id bigint, text string"),
    }
    for name, (rows, schema_ddl) in tables.items():
        write_parquet(
            corpus_dir / f"{name}.parquet", rows, StructType.fromDDL(schema_ddl)
        )
    return str(corpus_dir)


def test_encodes_only_clean_documents(spark, data_dir):
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == list(CLEAN_IDS)
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 0 for row in encoded_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, awkward, name, stage
):
    result_df = stage(spark, awkward, data_dir)
    if stage is corpus_pipeline.encode_pieces:
        assert result_df.filter("lossless").count() == awkward.count()
    else:
        output_rows = result_df.collect()
        input_rows = awkward.collect()
        assert result_df.columns == awkward.columns and set(output_rows) <= set(
            input_rows
        )
        assert (
            0
            < len(output_rows)
            == (len(set(output_rows)) if "dedup" in name else len(input_rows))
        )
    empty_result_df = stage(spark, make_documents(spark, []), data_dir)
    assert empty_result_df.columns == result_df.columns and empty_result_df.isEmpty()
