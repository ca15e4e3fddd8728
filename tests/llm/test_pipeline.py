import pytest

import corpus_pipeline
from barcast.llm import queries, queries_sql
from barcast.llm.__main__ import main
from barcast.llm.tables import checkpoint_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    labels,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, corpus_folder):
    tables = [queries.read_table(spark, corpus_folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(checkpoint_table(stage(spark, tables[-1], corpus_folder), name))
    raw_df, quality_df, non_toxic_df, deduplicated_df, mixed_df, packed_df = tables
    assert all(table.dtypes == raw_df.dtypes for table in tables[:-1])

    def count_where(docs, condition):
        return (
            docs.join(queries.read_table(spark, corpus_folder, "labels"), "doc_id")
            .filter(condition)
            .count()
        )

    assert count_where(quality_df, "quality = 0") < 0.05 * count_where(
        raw_df, "quality = 0"
    )
    assert count_where(non_toxic_df, "toxic = 1") < 0.2 * count_where(
        quality_df, "toxic = 1"
    )
    assert count_where(non_toxic_df, "quality = 1 AND toxic = 0") > 0.98 * count_where(
        raw_df, "quality = 1 AND toxic = 0"
    )
    deduplication_sql = f"SELECT doc_id FROM ({queries_sql.NEAR_DUPLICATES}) WHERE doc_id = component_id"
    assert_matches_sql(deduplicated_df, deduplication_sql, documents=non_toxic_df)
    assert (
        mixed_df.subtract(deduplicated_df).isEmpty()
        and not deduplicated_df.subtract(mixed_df).isEmpty()
    )
    assert mixed_df.count() > mixed_df.distinct().count()
    assert sorted(packed_df.filter("piece = 0").select("doc_id").collect()) == sorted(
        mixed_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    "texts, packed_ids",
    [([], []), (EDGE_CASE_TEXTS * 2, list(range(10)))],
    ids=["empty", "odd"],
)
def test_pipeline_runs_end_to_end_without_labels(spark, tmp_path, texts, packed_ids):
    with_conflicting_columns(documents(spark, texts, None, None)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels(spark, "quality", [None]).selectExpr("*", "quality AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        sorted(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == packed_ids
    )


def test_cli_writes_job_output(spark, corpus_folder, tmp_path):
    main(["chat-records", "--source", corpus_folder, "--output", f"{tmp_path}/chats"])
    conversations_df = (
        queries.read_table(spark, corpus_folder, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert spark.read.parquet(f"{tmp_path}/chats").count() == conversations_df.count()
