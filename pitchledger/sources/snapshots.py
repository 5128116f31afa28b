"""Read and write immutable snapshot files, each holding one JSON document.

A ``file_path`` is relative to a root directory and is normally stored as is. Because it is built
from user input, anything that could escape the root, hide the file from Spark or exceed the file
system's name length limit is encoded on write and decoded on read.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from pitchledger.functions.quoting import quote_identifier
from pitchledger.functions.times import parse_stamp
from pitchledger.operators.joins import union_all
from pitchledger.sources.folders import Folder, create_file_stream_reader

_UNSAFE_PATH_PATTERN = "|".join(
    (
        r"[\x00-\x1f%:~\\*?\[\]{}]",  # special characters in URIs or globs
        r"(?<![^/])[/._]|/\z",  # empty, hidden or relative path segments
        r"\.(?!json\z)(?=[^./]*\z)",  # extensions that could be taken for a compression codec
    )
)
_CONTINUATION_MARKER = "~/~"
_MAX_NAME_BYTES = 240
# A chunk stays within _MAX_NAME_BYTES even at four bytes per character.
_CHUNK_LENGTH = 56


def encode_storage_path(file_path: Column) -> Column:
    """Encode ``file_path`` as a safe storage path relative to the root."""

    def escape_first_char(token: Column) -> Column:
        escaped_char = format_string("%%%02X", F.ascii(token))
        return concat(escaped_char, substr(token, lit(2)))

    # The dummy prefix ensures that every token except the first starts with an unsafe character.
    tokens = split(concat(lit("x/"), file_path), f"(?={_UNSAFE_PATH_PATTERN})")
    escaped = transform(
        tokens, lambda x, i: when(i > 0, escape_first_char(x)).otherwise(x)
    )
    safe_path = substr(array_join(escaped, ""), lit(3))
    chunked_path = regexp_replace(
        safe_path, f"([^/]{{{_CHUNK_LENGTH}}})(?=[^/])", f"$1{_CONTINUATION_MARKER}"
    )
    return when(octet_length(safe_path) > _MAX_NAME_BYTES, chunked_path).otherwise(
        safe_path
    )


def _percent_decode(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"


def decode_storage_path_sql(spark: SparkSession, root: str, uri_expr: str) -> str:
    """Return SQL that decodes the file URI ``uri_expr`` to a ``file_path`` relative to ``root``."""
    root_path = unquote(urlsplit(Folder(spark, root).uri()).path).rstrip("/")
    abs_path = _percent_decode(f"regexp_replace({uri_expr}, '^[^:/]+:(//[^/]*)?', '')")
    return _percent_decode(
        f"replace(substr({abs_path}, {len(root_path) + 2}), '{_CONTINUATION_MARKER}')"
    )


def _to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert ``root`` to an Arrow URI. Arrow accepts Hadoop's schemes, but only ``s3`` for S3."""
    return re.sub("^s3[an]:", "s3:", Folder(spark, root).uri())


def write_snapshots(files: DataFrame, root: str) -> int:
    """Write each ``raw_data`` as UTF-8 to its unique ``file_path`` and return the new file count.

    Spark's writers cannot set file names, so the executors write through Arrow's file systems.
    Each file is written to a hidden temporary path and then moved, so a failed task leaves no
    partial snapshot. Existing files are skipped, which makes retries idempotent.
    """
    root_uri = _to_arrow_uri(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        created_dirs, num_written = set(), 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                target_path = f"{base_path}/{path}"
                if filesystem.get_file_info(target_path).is_file:
                    continue
                parent_dir = posixpath.dirname(target_path)
                if parent_dir not in created_dirs:
                    filesystem.create_dir(parent_dir)
                    created_dirs.add(parent_dir)
                temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path, compression=None) as out:
                    out.write(content.as_py() or b"")
                filesystem.move(temp_path, target_path)
                num_written += 1
        yield pa.record_batch({"written": [num_written]})

    contents_df = files.select(
        encode_storage_path(col("file_path")).alias("path"),
        col("raw_data").cast("binary").alias("content"),
    )
    return (
        contents_df.mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def _raw_column_exprs(spark: SparkSession, root: str) -> list[str]:
    """Return the raw column expressions. Unloaded files have no id, so a path hash is used."""
    file_path = decode_storage_path_sql(spark, root, "_metadata.file_path")
    # Prefer the timestamp in the file name: unlike the modification time, it survives a copy.
    name_timestamp = parse_stamp("substring_index(_metadata.file_name, '_', 1)")
    return [
        f"shiftrightunsigned(xxhash64({file_path}), 2) as load_id",
        f"{file_path} as file_path",
        f"coalesce({name_timestamp}, _metadata.file_modification_time) as landed_at",
        "current_timestamp() as loaded_at",
        "value as raw_data",
    ]


def read_snapshots(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Read one raw row per non-empty file in the given ``folders`` under ``root``."""
    return spark.sql(build_snapshots_sql(spark, root, folders))


def build_snapshots_sql(spark: SparkSession, root: str, folders: Sequence[str]) -> str:
    """Build the SQL query used by ``read_snapshots``."""
    columns = ", ".join(_raw_column_exprs(spark, root))
    paths = (
        Folder(spark, posixpath.join(root, folder)).qualified() for folder in folders
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM text.{quote_identifier(path)}"
        " WITH ('wholetext' = 'true', 'recursiveFileLookup' = 'true')"
        for path in paths
    )


def stream_snapshots(
    spark: SparkSession, root: str, folders: Sequence[str], files_per_batch: int
) -> DataFrame:
    """Stream one raw row per non-empty file that arrives in the ``folders`` under ``root``."""
    reader = create_file_stream_reader(spark, files_per_batch)
    columns = _raw_column_exprs(spark, root)
    paths = (posixpath.join(root, folder) for folder in folders)
    streams = (
        reader.text(path, wholetext=True, recursiveFileLookup=True) for path in paths
    )
    return union_all(stream_df.selectExpr(*columns) for stream_df in streams)
