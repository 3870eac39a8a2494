"""Tests shared by all operators and jobs: SQL parity, empty tables, column name collisions and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, lit, spark_partition_id

from lagline.llm import jobs, sql
from lagline.llm.byte_bpe import decode_ids, encode_texts, load_ranks
from lagline.llm.corpus import get_tokenizer_path
from lagline.llm.exact_dedup import exact_duplicates
from lagline.llm.frames import with_group_aggregates
from lagline.llm.html_extraction import extract_main_text
from lagline.llm.language_model import score_texts, train_ngram_model
from lagline.llm.near_dedup import near_duplicates
from lagline.llm.packing import pack_documents
from lagline.llm.quality import judge_quality
from lagline.llm.token_counts import count_tokens
from lagline.llm.url_filter import RULES_SCHEMA, apply_url_rules
from lagline.llm.warc import read_archives, resolve_revisits, write_archives
from lagline.session import resolve_output_dir, create_small_df
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, check_cases_concurrently

REFERENCE_SQL_BY_JOB = {
    jobs.url_verdicts: sql.URL_VERDICTS,
    jobs.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    jobs.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    jobs.warc_round_trip: sql.ARCHIVE_INDEX,
}
JOBS_WITHOUT_SQL = [
    jobs.page_texts,
    jobs.language_model_scores,
    jobs.byte_bpe_round_trip,
    jobs.document_token_counts,
    jobs.packed_pieces,
    jobs.quality_verdicts,
]
INTERNAL_COLUMN_NAMES = "key id item value count salt _salt _mine _FOUND _record _row _work _lang _host _wrapper a.b".split()


def archived(rows):
    output_dir = resolve_output_dir(rows.sparkSession, None, "archives")
    write_archives(rows, output_dir, segment_bytes=500)
    return resolve_revisits(read_archives(rows.sparkSession, output_dir)).drop(
        "record_id"
    )


def encoded_and_decoded(rows):
    ranks = load_ranks(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    return decode_ids(encode_texts(rows, ranks), ranks)


OPERATORS = {
    "urls": lambda rows: apply_url_rules(
        rows, create_small_df(rows.sparkSession, jobs.URL_RULES, RULES_SCHEMA)
    ),
    "near duplicates": near_duplicates,
    "extraction": extract_main_text,
    "language model": lambda rows: score_texts(rows, train_ngram_model(rows, order=2)),
    "byte BPE": encoded_and_decoded,
    "token counts": lambda rows: count_tokens(
        rows, get_tokenizer_path(jobs.WORD_TOKENIZER), 500
    ),
    "packing": lambda rows: pack_documents(
        rows, get_tokenizer_path(jobs.WORD_TOKENIZER), 256
    ),
    "exact duplicates": exact_duplicates,
    "archives": archived,
    "quality": judge_quality,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, given_dir, odd_corpus, empty_corpus):
    def check(data_dir):
        actual = job(spark, data_dir).toArrow()
        expected = run_sql(data_dir, REFERENCE_SQL_BY_JOB[job])
        assert [(field.name, field.type) for field in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        assert_same_rows(actual, expected)

    # The near-duplicate SQL requires unique IDs, so that job's edge cases are checked against a Python reference instead.
    edge_case_dirs = [] if job is jobs.near_duplicate_groups else [odd_corpus]
    check_cases_concurrently(spark, check, [given_dir, empty_corpus, *edge_case_dirs])


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_handles_edge_case_rows_and_empty_input(
    spark, job, odd_corpus, empty_corpus
):
    def check(data_dir):
        result_df = job(spark, data_dir)
        result_df = (
            result_df.where("piece = 0") if job is jobs.packed_pieces else result_df
        )
        assert_same_rows(
            result_df.toArrow().select([0]),
            [row[:1] for row in make_edge_case_rows() if data_dir == odd_corpus],
        )

    check_cases_concurrently(spark, check, [odd_corpus, empty_corpus])


@pytest.mark.parametrize("name", OPERATORS)
def test_column_collisions_and_task_retries_do_not_affect_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    texts = [
        generate_text(0, 300),
        generate_text(0, 300),
        replace_random_words(generate_text(0, 300), 0, 1),
        generate_text(1, 50),
        None,
    ]
    rows = [
        (n, n, text, text and f"<p>{text}", f"http://a.net/{n}", "en")
        for n, text in enumerate(texts)
    ]
    rows = create_small_df(
        spark,
        rows,
        "doc_id bigint, page_id bigint, text string, html string, url string, lang string",
    )
    baseline = OPERATORS[name](rows).toArrow()

    extra_columns = [
        *INTERNAL_COLUMN_NAMES,
        *(
            column.upper()
            for column in baseline.column_names
            if column not in rows.columns
        ),
    ]
    colliding_df = rows.mapInArrow(fail_first_attempt, rows.schema).withColumns(
        dict.fromkeys(extra_columns, lit("extra"))
    )
    result = OPERATORS[name](colliding_df).toArrow()
    assert_same_rows(result.select(baseline.column_names), baseline)
    if name not in ("packing", "archives"):
        assert sorted(result.column_names) == sorted(
            baseline.column_names + INTERNAL_COLUMN_NAMES
        )
        assert {
            value
            for column in INTERNAL_COLUMN_NAMES
            for value in result[column].to_pylist()
        } == {"extra"}


@pytest.mark.parametrize("job", [jobs.exact_duplicate_groups, jobs.quality_verdicts])
def test_native_job_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, job, capsys, monkeypatch
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )
    job(spark, f"{data_root}/sf0.001").explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        skewed_df = spark.range(24_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
        counts_df = with_group_aggregates(
            skewed_df, "key", "id", n=count("*")
        ).withColumn("task", spark_partition_id())
        counts_df = counts_df.toPandas()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert counts_df.n.value_counts().to_dict() == {12_000: 12_000, 1: 12_000}
    assert counts_df[counts_df.key == 0].task.value_counts().max() < 5000
