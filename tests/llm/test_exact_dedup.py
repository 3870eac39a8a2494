import random
from collections import defaultdict

import pytest

from lagline.llm.exact_dedup import _assign_value_ids, exact_duplicates
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows


def group_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for doc_id, text in rows:
        max_id = max(
            (other_id for other_id in groups[text or ""] if other_id is not None),
            default=None,
        )
        yield doc_id, text, max_id, len(groups[text or ""]), doc_id == max_id


def test_groups_edge_case_rows_by_full_text(spark):
    assert_same_rows(
        exact_duplicates(documents(spark, make_edge_case_rows())),
        list(group_by_text(make_edge_case_rows())),
    )


def test_shared_or_reordered_blocks_do_not_cause_false_duplicates(spark):
    rng = random.Random(0)
    parts = ["ab", "ba", "a", "é", "\0"]
    weights = [20, 2, 1, 1, 1]
    texts = [
        "".join(rng.choices(parts, weights, k=rng.randint(0, 13))) for _ in range(1500)
    ]
    rows = list(enumerate([*texts, "e\u0301", "AB", "ab ", *["ab" * 7] * 800]))
    assert_same_rows(
        exact_duplicates(documents(spark, rows), block_bytes=2),
        list(group_by_text(rows)),
    )
    with pytest.raises(ValueError):
        exact_duplicates(documents(spark, rows), block_bytes=0)


def test_assigns_id_to_frequent_block_without_partition_skew(spark):
    columns = (
        "id AS key",
        "1 AS copies",
        "1 AS width",
        "0 AS place",
        "id % 2 * id AS value",
    )
    blocks = spark.range(24_000).selectExpr(*columns)
    result = (
        _assign_value_ids(blocks)
        .selectExpr("key", "name", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        result.name.nunique() == 12_001
        and result[result.key % 2 == 0].name.nunique() == 1
    )
    assert result.task.value_counts().max() < 4000
