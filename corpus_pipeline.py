"""Training corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage reads the output of the previous one. All but the last are filters that preserve the
input schema and values. An empty input produces an empty result.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from pitchledger.cli import run_command
from pitchledger.llm import sentence_pieces
from pitchledger.llm.decontamination import drop_contaminated
from pitchledger.llm.exact_dedup import drop_exact_duplicates
from pitchledger.llm.jaccard import drop_near_duplicates
from pitchledger.llm.language_id import drop_unidentified, fit_language_model
from pitchledger.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    get_tokenizer_path,
)
from pitchledger.llm.stages import run_stages
from pitchledger.sources.workspace import resolve_output_dir


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is in an ambiguous language.

    The model is trained on rows with a ``lang`` label and applied to all rows, labeled or not.
    If no rows are labeled, every document containing a letter is kept.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Uses a Jaccard threshold of 0.8 on 5-word shingles. Documents without words are always kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` text.

    Null or empty text produces no token ids.
    """
    encoded_df = sentence_pieces.encode(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE), with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) as n_tokens", "decoded"
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_copy),
    ("jaccard_near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet."""
    return prepare(spark, sf_dir)


def prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert ``documents`` to token ids, writing each stage's output to ``out_dir``.

    Pass the ``out_dir`` of an interrupted run to resume after its last completed stage.
    """
    return run_stages(spark, STAGES, data_dir, resolve_output_dir(spark, out_dir))


if __name__ == "__main__":
    sys.exit(run_command("corpus_pipeline.py", [prepare]))
