import random
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchledger.llm.queries import BYTE_TOKENIZER_FILE, get_tokenizer_path
from pitchledger.llm.token_files import read_token_files, write_token_files
from pitchledger.session import temporary_settings
from tests.llm.corpora import EDGE_CASE_ROWS, to_sorted_rows, documents, id_order


def write(spark, rows, out_dir, tokenizer_file=BYTE_TOKENIZER_FILE, end_id=2):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            str(out_dir),
            get_tokenizer_path(tokenizer_file),
            end_id,
        )


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, out_dir, name, end_id
):
    rng = random.Random(0)
    fragments = [
        *" \n \n\t\r  \x85\x1c",
        "'s",
        "the",
        "é",
        "北",
        "1",
        ".",
        "<",
        "<|endoftext|>",
    ]
    rows = [
        (i * 37 % 1009, "".join(rng.choices(fragments, k=i % 14))) for i in range(1000)
    ]
    rows += EDGE_CASE_ROWS
    write(spark, rows, out_dir, name, end_id)

    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert to_sorted_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_sorted_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_shards_can_be_memory_mapped_and_orphan_files_are_ignored(spark, tmp_path):
    write(spark, [(i, f"document {i}") for i in range(100)], tmp_path)
    (tmp_path / "shard-000000-lost-attempt.ids").write_bytes(b"half")
    shards = spark.read.parquet(f"{tmp_path}/manifest").orderBy("shard").collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    texts = []
    for shard in shards:
        ids = np.memmap(tmp_path / f"{shard.name}.ids", f"<u{shard.width}", "r")
        offsets = np.memmap(tmp_path / f"{shard.name}.offsets", "<u8", "r")
        texts += [
            tokenizer.decode(ids[start : end - 1].tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
    assert len(shards) > 1 and texts == [f"document {i}" for i in range(100)]
    assert read_token_files(spark, str(tmp_path)).count() == 100


def test_rejects_overwrite_and_detects_truncated_file(spark, tmp_path):
    write(spark, [(1, "a few words")], tmp_path)
    with pytest.raises(FileExistsError):
        write(spark, [(1, "other words")], tmp_path)
    next(tmp_path.glob("*.ids")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes in the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, out_dir):
    write(spark, [], out_dir)
    assert read_token_files(spark, out_dir).count() == 0
