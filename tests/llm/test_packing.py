"""Packed sequences give back every document's ids, without padding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_library(tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        encode = packing.text_encoder(file.read())
    spaces = "".join(f"a{chr(c)}{chr(c)}b {chr(c)}" for c in range(0x3002) if chr(c).isspace())
    every = "".join(chr(c) for c in range(0x20000) if not 0xd800 <= c < 0xe000)
    for text in ("", "It's 3 cats", spaces, every, "a<|endoftext|> b", "x" + " " * 300_000 + "y"):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece(spark, tokenizer_path):
    draw = random.Random(7)
    texts = {i: " ".join(draw.choices(["tree", "house", "été", "\n", "x1"], k=draw.choice([3, 40, 900]))) for i in range(120)}
    texts |= {120: None, 121: "", 122: "word " * 9000}
    rows = [(i, text, 5) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    plain = Tokenizer.from_file(tokenizer_path)
    want = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}
    pieces = packing.pack_documents(docs, tokenizer_path, end_id=1, length=256, most_open=4)
    found, sequences = {}, {}
    for row in sorted(pieces.collect(), key=lambda row: (row.doc_id, row.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(found.setdefault(row.doc_id, [])) and row.length == len(ids)
        assert row.doc_tokens == len(want[row.doc_id])
        found[row.doc_id] += ids
        sequences.setdefault(row.sequence_id, []).append((row.offset, ids))
    assert found == want
    whole = {number: [value for _, ids in sorted(parts) for value in ids] for number, parts in sequences.items()}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(len(ids) for _, ids in parts[:n]) for n in range(len(parts))]
    assert all(len(ids) == 256 or len(ids) < 256 and len(ids).bit_count() == 1 for ids in whole.values())
    built = packing.sequences(pieces, pad_id=0, length=256).collect()
    assert {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in built} == whole
    assert packing.pack_documents(docs.where("false"), tokenizer_path, end_id=1).count() == 0


def test_sequences_are_padded_but_for_powers_of_two(spark):
    rows = [(1, 3, b"\1\0\0\0" * 3, 0), (2, 4, b"\1\0\0\0" * 4, 0)]
    pieces = spark.createDataFrame(rows, "sequence_id long, length long, ids binary, offset long")
    built = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packing.sequences(pieces, pad_id=9, length=8).collect()}
    assert built == {1: [1, 1, 1, 9, 9, 9, 9, 9], 2: [1, 1, 1, 1]}


def test_the_job_reports_checksums(spark, tmp_path):
    spark.createDataFrame([(4, "one two"), (5, None)], "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in packing.packed_documents(spark, str(tmp_path)).collect()}
    assert rows[5].ids_crc32 == zlib.crc32(b"\1\0\0\0") and rows[4].doc_tokens == rows[4].length == 3
