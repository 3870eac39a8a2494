from pyspark.sql.functions import lit

import corpus_pipeline
from lagline.llm.corpus import read_corpus
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.test_packing import check_sequence_lengths, split_into_pieces
from tests.support import assert_same_rows, check_cases_concurrently, to_pandas


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100 + 60 * doc_id) for doc_id in range(20)}
    # Add synthetic low-quality documents, then exact duplicates, then near duplicates.
    texts |= {30: None, 31: "too short", 32: "again " * 99, 33: texts[5].upper()}
    texts |= {
        40: texts[1],
        41: texts[1],
        50: replace_random_words(texts[9], 0, 3),
        -1: replace_random_words(texts[8], 0, 3),
    }
    write_corpus(
        tmp_path,
        documents=[(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    remaining_ids = set(texts)
    for stage, removed_ids in (
        ("quality_rules", {30, 31, 32, 33}),
        ("exact_dedup", {1, 40}),
        ("near_dedup", {8, 50}),
    ):
        remaining_ids -= removed_ids
        assert_same_rows(
            to_pandas(tmp_path / "stages" / stage).values,
            [(n, texts[n], "en", "web", 0) for n in remaining_ids],
        )
    expected = list(
        split_into_pieces([(doc_id, texts[doc_id]) for doc_id in remaining_ids], 2048)
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    check_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    )


def test_stages_handle_edge_case_rows_and_preserve_colliding_columns(spark, odd_corpus):
    extra_columns = dict.fromkeys(
        "kept row n_words keep_id component_id _digest length a.b".split(), lit("x")
    )
    docs_df = read_corpus(spark, odd_corpus, "documents").withColumns(extra_columns)
    expected_ids_by_stage = {
        "quality_rules": [11, 12, 13, 14, 15, 100, 100, 101, 101, None],
        "exact_dedup": [*range(1, 11), 14, 15, 100, 101, 101, None],
        "near_dedup": [*range(12), 13, 101, 101, None],
        "packing": [
            piece[0] for piece in split_into_pieces(make_edge_case_rows(), 2048)
        ],
    }

    def check(stage):
        result = dict(corpus_pipeline.STAGES)[stage](
            spark, docs_df, odd_corpus
        ).toArrow()
        assert_same_rows(
            result.select(["doc_id"]),
            [(doc_id,) for doc_id in expected_ids_by_stage[stage]],
        )
        if stage != "packing":
            assert result.column_names == docs_df.columns
            assert {
                value
                for column in extra_columns
                for value in result[column].to_pylist()
            } == {"x"}

    check_cases_concurrently(spark, check, list(expected_ids_by_stage))


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
