import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pitchledger.llm.frames import store, materialize_by_block
from pitchledger.llm.stages import run_stages
from pitchledger.sources.folders import Folder
from pitchledger.sources.workspace import get_shared_dir
from tests.llm.corpora import to_sorted_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.range(10).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def make_filter_stage(condition):
    return lambda spark, docs_df, data_dir: store(docs_df).filter(condition)


EVEN = ("even", make_filter_stage("doc_id % 2 = 0"))
LOW = ("low", make_filter_stage("doc_id < 5"))
FAILING_STAGE = make_filter_stage("if(doc_id < 8, true, raise_error('stop'))")


def test_interrupted_run_resumes_after_last_completed_stage(spark, data_dir, out_dir):
    with pytest.raises(PySparkException):
        run_stages(spark, [EVEN, ("low", FAILING_STAGE)], data_dir, out_dir)
    assert to_sorted_rows(
        run_stages(spark, [("even", FAILING_STAGE), LOW], data_dir, out_dir)
    ) == [(0,), (2,), (4,)]
    metadata_paths = sorted(Path(out_dir).glob("*.json"))
    assert [json.loads(path.read_text())["rows"] for path in metadata_paths] == [5, 3]


def test_rejects_checkpoint_built_from_different_input(spark, data_dir, out_dir):
    run_stages(spark, [EVEN, LOW], data_dir, out_dir)
    with pytest.raises(ValueError, match="Stage low"):
        run_stages(spark, [("all", make_filter_stage("true")), LOW], data_dir, out_dir)
    spark.range(3).toDF("doc_id").write.parquet(f"{data_dir}/other/documents.parquet")
    with pytest.raises(ValueError, match="Stage even"):
        run_stages(spark, [EVEN, LOW], f"{data_dir}/other", out_dir)


def test_intermediate_tables_are_removed(spark, data_dir, out_dir):
    def materialize_stage(spark, docs_df, data_dir):
        return materialize_by_block(
            docs_df.selectExpr("doc_id", "doc_id as block")
        ).drop("block")

    shared_dir = Folder(spark, get_shared_dir(spark))
    initial_entries = set(shared_dir.children())
    result_df = run_stages(
        spark, [LOW, ("by_block", materialize_stage)], data_dir, out_dir
    )
    assert set(shared_dir.children()) <= initial_entries and result_df.count() == 5
