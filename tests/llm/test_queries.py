"""Test the named corpus queries against their reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from phaselens.llm import queries
from phaselens.llm.__main__ import main
from tests.compare import (
    assert_matches_sql,
    assert_scalable,
    executed_plan,
    inspected_plans,
)

SQL_BY_QUERY = {
    queries.repeated_bytes: queries.REPEATED_BYTES_SQL,
    queries.repeated_words: queries.REPEATED_WORDS_SQL,
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.common_lines: queries.COMMON_LINES_SQL,
}
MAP_ONLY_QUERIES = [queries.license_matches, queries.piece_ids]
OTHER_QUERIES = [queries.toxicity_scores, queries.near_copies, queries.benchmark_leaks]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, query):
    with inspected_plans(assert_scalable):
        assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *MAP_ONLY_QUERIES, *OTHER_QUERIES])
def test_empty_tables_return_empty_result(spark, small_dir, tmp_path, query):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    result_df = query(spark, str(tmp_path))
    assert result_df.columns[0] == "doc_id" and not result_df.collect()


@pytest.mark.parametrize("query", MAP_ONLY_QUERIES)
def test_map_only_queries_do_not_shuffle(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_cli_saves_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("phaselens.llm.__main__.build_session", lambda: spark)
    main(["license_matches", "--data", small_dir, "--save", str(tmp_path / "result")])
    assert (
        pq.read_table(tmp_path / "result").num_rows
        == pq.read_metadata(f"{small_dir}/documents.parquet").num_rows
    )
