"""Tests for the corpus jobs against the realistic sample tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitchledger.llm import queries, statements
from tests.comparison import assert_same_rows
from tests.llm.corpora import to_sorted_rows


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def texts(data_dir):
    rows = table(data_dir, "documents").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


def to_pandas_by_doc_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_DEDUP_SQL),
        (queries.jaccard_components, statements.JACCARD_COMPONENTS_SQL),
        (queries.license_scan, statements.LICENSE_MENTIONS_SQL),
    ],
    ids=["exact_dedup", "jaccard_components", "license_scan"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.register("documents", table(sample_dir, "documents"))
        expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(job(spark, sample_dir).select(expected.column_names), expected)


def test_sentencepiece_digests(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    encoded = [(doc_id, tokenizer.encode(text)) for doc_id, text in texts(sample_dir)]
    assert to_sorted_rows(
        queries.sentencepiece_round_trip(spark, sample_dir)
    ) == to_sorted_rows(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    )


def test_token_file_offsets_and_checksums(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)
    )
    expected, offset = [], 0
    for doc_id, text in texts(sample_dir):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_rows(queries.token_files(spark, sample_dir)) == to_sorted_rows(
        expected
    )


def test_fuzzy_line_dedup_removes_duplicates_and_retains_most_lines(spark, sample_dir):
    result_pdf = to_pandas_by_doc_id(queries.fuzzy_line_dedup(spark, sample_dir))
    output_lines = [
        line
        for text in result_pdf.text
        for line in text.split("\n")
        if re.search(r"\w", line)
    ]
    input_lines = {line for _, text in texts(sample_dir) for line in text.split("\n")}
    assert (
        len(output_lines) == len(set(output_lines)) > 0.85 * len(input_lines)
        and set(output_lines) < input_lines
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(map(normalize, table(sample_dir, "benchmark")["text"].to_pylist()))
    normalized_docs = {doc_id: normalize(text) for doc_id, text in texts(sample_dir)}
    expected = [
        (doc_id,)
        for doc_id, text in normalized_docs.items()
        if any(item in text for item in items)
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert expected and to_sorted_rows(
        result_df.where("contaminated"), "doc_id"
    ) == to_sorted_rows(expected)


@pytest.mark.parametrize(
    ("job", "name", "truth", "guess", "fold", "least"),
    [
        (queries.language_id, "documents", "lang", "lang_pred", (1, 3), 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (0, 5), 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, job, name, truth, guess, fold, least
):
    result_pdf = to_pandas_by_doc_id(job(spark, sample_dir))
    assert list(result_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0] for doc_id in result_pdf.index
    ]
    labels_pdf = table(sample_dir, name).to_pandas().set_index("doc_id")
    held_out_ids = labels_pdf.index[result_pdf.held_out[labels_pdf.index]]
    assert (
        result_pdf[guess][held_out_ids] == labels_pdf[truth][held_out_ids]
    ).mean() >= least

    labels_pdf.loc[held_out_ids, truth] = labels_pdf[truth][held_out_ids].to_numpy()[
        ::-1
    ]
    pq.write_table(table(sample_dir, "documents"), tmp_path / "documents.parquet")
    labels_pdf.reset_index().to_parquet(tmp_path / f"{name}.parquet")
    assert np.allclose(
        to_pandas_by_doc_id(job(spark, str(tmp_path))).score, result_pdf.score
    )
