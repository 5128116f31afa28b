import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pitchledger.sources.workspace import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    LONG_TEXT,
    to_sorted_rows,
    apply_random_edits,
    random_text,
    words,
)


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(rows):
        columns = {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array(
                [None if i % 2 else "xx" for i in range(len(rows))], pa.string()
            ),
            **dict.fromkeys(COLLIDING_COLUMNS, pa.nulls(len(rows), pa.string())),
        }
        pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
        benchmark_items = pa.table({"item_id": [1], "text": [random_text(99, 20)]})
        pq.write_table(benchmark_items, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_its_target_rows(spark, corpus):
    clean_rows = [
        (1, random_text(1, 100)),
        (2, random_text(2, 100)),
        (None, random_text(3, 9)),
        (4, LONG_TEXT),
    ]
    removed_by_stage = [
        [(10, None), (11, ""), (12, "1 + 2 = 3")],
        [(13, random_text(1, 100)), (2, random_text(2, 100))],
        [
            (14, apply_random_edits(words(1, 100), 0, 1)),
            (15, random_text(2, 100).upper()),
        ],
        [(16, f"{random_text(5, 50)} {random_text(99, 20)}")],
    ]
    data_dir = corpus(clean_rows + sum(removed_by_stage, []))
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert to_sorted_rows(docs_df, "doc_id", "text") == to_sorted_rows(
            clean_rows + sum(removed_by_stage[stage_number:], [])
        )
    assert to_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded"
    ) == to_sorted_rows(clean_rows)


def test_handles_empty_corpus(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus([]))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded"]
        and result_df.count() == 0
    )
