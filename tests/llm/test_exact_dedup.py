import hashlib
import re

import pytest
from pyspark.sql.functions import length

from pitchledger.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from pitchledger.llm.frames import BROADCAST_ROWS_CONF
from pitchledger.session import temporary_settings
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_rows, documents, id_order

ROWS = [*EDGE_CASE_ROWS, (20, "o n e"), (21, "o\nne "), (22, "One"), (23, "o ne")]
COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def brute_force_dedup(rows):
    contents = [re.sub(r"[\x20\x09-\x0D]", "", text or "") for _, text in rows]
    for index, content in enumerate(contents):
        group = [i for i, other in enumerate(contents) if other == content]
        keep_index = min(
            group, key=lambda i: (-len(rows[i][1] or ""), id_order(rows[i][0]))
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield rows[index][0], rows[keep_index][0], len(
            group
        ), index == keep_index, digest


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result_df = find_duplicates(
        documents(spark, ROWS), ignore_whitespace=True, prefer_longest=True
    )
    assert to_sorted_rows(result_df, *COLUMNS) == to_sorted_rows(
        brute_force_dedup(ROWS)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = find_duplicates(
        documents(spark, ROWS), True, True, lambda content: length(content) % 2
    )
    assert to_sorted_rows(result_df, *COLUMNS) == to_sorted_rows(
        brute_force_dedup(ROWS)
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, broadcast_rows):
    docs_df = documents(spark, ROWS)
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with temporary_settings(
        spark, {BROADCAST_ROWS_CONF: broadcast_rows, **no_auto_broadcast}
    ):
        deduped_df = drop_exact_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert to_sorted_rows(deduped_df, "doc_id", "text") == to_sorted_rows(
            set(ROWS) - {(2, ""), (None, None)}
        )


def test_empty_input(spark):
    assert find_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
