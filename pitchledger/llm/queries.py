"""Corpus jobs, each applying one operator to the ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, transform

from pitchledger.llm import sentence_pieces
from pitchledger.llm.decontamination import find_contamination
from pitchledger.llm.exact_dedup import find_duplicates
from pitchledger.llm.jaccard import find_near_duplicates
from pitchledger.llm.language_id import fit_language_model, identify_languages
from pitchledger.llm.license_scan import find_licenses
from pitchledger.llm.line_dedup import drop_duplicate_lines
from pitchledger.llm.token_files import read_token_files, write_token_files
from pitchledger.llm.toxicity import fit_toxicity_model, score_toxicity
from pitchledger.sources.workspace import resolve_output_dir

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``: ``documents``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, n=4, threshold=0.85).drop("text_key")


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    return sentence_pieces.encode(docs, model_path, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that differ only in whitespace, and keep the longest of each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicates(docs, ignore_whitespace=True, prefer_longest=True).drop(
        "text_key"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files and return each document's offset and checksum."""
    output_path = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    tokens = read_token_files(spark, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a ``benchmark`` item, and where."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    tiles = transform(
        "tiles", lambda t: concat_ws(":", t.item_start, t.doc_start, t["length"])
    )
    report = find_contamination(docs, benchmark).drop("text_key")
    return report.withColumn("tiles", array_join(tiles, ","))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licenses. The ``base`` columns cover mentions by name."""
    licenses = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn(
        "base", F.filter("matches", lambda match: match.mention)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "array_min(base.start) as first_word",
        "array_max(base.start) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a fifth of the ``labels`` held out for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a third of the documents held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically by the CRC32 of ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
