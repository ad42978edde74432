"""Token ids in bit-packed binary files.

A vocabulary of v ids needs ceil(log2 v) bits an id. Ids of all documents run
on in ascending ``doc_id`` order through numbered shard files. A shard is a
sequence of blocks of ``BLOCK`` ids, each packed into little-endian 64-bit
words and closed by a newline byte, so block k starts at a known offset and
any id can be read alone. Behind the blocks stand the document table
(``doc_id`` and first id of each document, 64-bit) and a fixed trailer.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import tables
from tripmart.llm.batches import portions

BLOCK = 1 << 16
TRAILER = np.dtype([("shard", "<i8"), ("docs", "<i8"), ("ids", "<i8"), ("bits", "<i8"), ("magic", "S8")])
MAGIC = b"PACKIDS1"
#: Bytes of text that one task writes to shard files, about.
SHARD_TEXT_BYTES = 48_000_000
#: Bytes of ids in one file, at most twice as many unless a document is longer. Readers hold whole files, several times over.
FILE_BYTES = 8_000_000
#: Memory that a worker spends on remembered words before it starts afresh, about.
REMEMBERED_BYTES = 60_000_000
#: Longer words, in characters, aren't remembered.
LONG_WORD = 40
#: Memory that a remembered word takes with its ids, about.
WORD_OVERHEAD = 200
#: Bytes of text whose different words are listed together.
ENCODE_BYTES = 2_000_000
#: Documents that are unpacked together.
READ_DOCUMENTS = 1000
#: Words that tokenizers leave whole.
PLAIN = re.compile("[a-z]+")
#: Closing punctuation.
TAIL = ".,;:!?*$%&#|"
#: Closing punctuation of a word, after a letter that no normalizer takes apart.
CLOSING = rf"([A-Za-z0-9\x{{DF}}-\x{{F6}}\x{{F8}}-\x{{FF}}])([{TAIL}]+) "


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """64 ids at a time go into ``bits`` 64-bit words; the last group is filled up with zeros."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, count: int, bits: int) -> np.ndarray:
    words = words.reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[:count]


class Shard:
    """Random access to the ids of one shard file."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        end = len(content) - 1
        self.trailer = np.frombuffer(self.content[end - TRAILER.itemsize:end], TRAILER)[0]
        if self.trailer["magic"] != MAGIC:
            raise ValueError("not a file of packed ids")
        self.bits, self.n_ids = int(self.trailer["bits"]), int(self.trailer["ids"])
        docs = np.frombuffer(self.content[end - TRAILER.itemsize - 16 * int(self.trailer["docs"]):
                                          end - TRAILER.itemsize], "<i8").reshape(2, -1)
        self.doc_ids, self.starts = docs
        self.ends = np.append(self.starts[1:], self.n_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end``, unpacking only the blocks that hold them."""
        found = []
        for block in range(start // BLOCK, -(-end // BLOCK)):
            count = min(BLOCK, self.n_ids - block * BLOCK)
            offset = block * (BLOCK // 8 * self.bits + 1)
            size = -(-count // 64) * 8 * self.bits
            found.append(unpack(np.frombuffer(self.content[offset:offset + size], "<u8"), count, self.bits))
        first = start // BLOCK * BLOCK
        return np.concatenate(found or [np.empty(0, np.uint32)])[start - first:end - first]


class WordTokens:
    """Ids of texts by the tokenizers library, for tokenizers that cut at white space and drop it.

    Arrow cuts texts into words and lists the different ones. New words go
    through the tokenizer's own normalizer and splitter together, then through
    its model.
    """

    def __init__(self, definition: str, id_type: str):
        self.tokenizer, self.id_type = Tokenizer.from_str(definition), id_type
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self.tokenizer.normalizer.normalize_str("AZ") == "az"
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words that hold no white space and no added token."""
        tokenize, id_type = self.tokenizer.model.tokenize, self.id_type
        # Normalizer and splitter leave words of small ASCII letters as they are, so these go to the model at once.
        plain = set(filter(PLAIN.fullmatch, words))
        found = {word: array(id_type, [token.id for token in tokenize(word)]).tobytes() for word in plain}
        words = [word for word in words if word not in plain]
        normal = self.tokenizer.normalizer.normalize_str(" ".join(words))
        coded, ends, at = [b""] * len(words), list(accumulate(len(word) + 1 for word in normal.split(" "))), 0
        for text, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            while start >= ends[at]:
                at += 1
            coded[at] += array(id_type, [token.id for token in tokenize(text)]).tobytes()
        found.update(zip(words, coded))
        return found

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each of the words, all different; short ones are remembered, up to a number of bytes."""
        if self.remembered > REMEMBERED_BYTES:
            self.words, self.remembered = {}, 0
        known = self.words
        coded, marked = list(map(known.get, words)), []
        missing = [place for place, ids in enumerate(coded) if ids is None]
        new = [words[place] for place in missing]
        joined = " ".join(new)
        if joined.split() != new or any(token in joined for token in self.added):
            marked = [word for word in new if len(word.split()) != 1 or any(token in word for token in self.added)]
        found = self.learn(list(set(new).difference(marked)) if marked else new)
        for word in marked:
            found[word] = array(self.id_type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        for place, word in zip(missing, new):
            coded[place] = found[word]
        known.update((word, ids) for word, ids in found.items() if len(word) <= LONG_WORD)
        self.remembered += WORD_OVERHEAD * len(found)
        return coded

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; NULL has none."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        if self.ignores_case and not any(pc.any(pc.match_substring(lower, token.lower())).as_py() for token in self.added):
            texts = lower
        # Closing punctuation is a token of its own, so it is split off here to leave fewer different words.
        texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), CLOSING, r"\1 \2 ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        coded = self.ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(coded, pa.large_binary()).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        borders = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])].tolist()
        joined = b"" if ids.buffers()[2] is None else ids.buffers()[2].to_pybytes()
        return [joined[start:end] for start, end in zip(borders[:-1], borders[1:])]


@functools.lru_cache(maxsize=2)
def word_tokens(definition: str, id_type: str) -> WordTokens:
    return WordTokens(definition, id_type)


def check_drops_white_space(definition: str) -> None:
    """Encoding word by word is exact only where the tokenizer itself cuts at and drops white space."""
    tokenizer = Tokenizer.from_str(definition)
    for left, right in (("ab", "cd"), ("it", "'s"), ("1", "2"), ("!", "?"), ("", "x"), ("x", "")):
        parts = [tokenizer.encode(part, add_special_tokens=False).ids for part in (left, right)]
        if any(tokenizer.encode(left + gap + right, add_special_tokens=False).ids != sum(parts, []) for gap in " \n"):
            raise ValueError("this tokenizer keeps white space; its texts can't be encoded word by word")
    if [text for text, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a" + TAIL)] != ["a", TAIL]:
        raise ValueError("this tokenizer doesn't cut words off from closing punctuation")
    if [text for text, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(ascii_lowercase))] != [ascii_lowercase]:
        raise ValueError("this tokenizer changes or cuts words of small letters")


def write_packed(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Encode whole texts, append ``end_id`` to each and write shard files to ``path``.

    A NULL text counts as empty and a NULL ``doc_id`` sorts first, written as
    the smallest 64-bit number. Rows that repeat a ``doc_id`` are all written.
    An empty table writes no shard.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    check_drops_white_space(definition)
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    bits = max(1, (vocabulary - 1).bit_length())
    id_type = "H" if bits <= 16 else "I"
    end = array(id_type, [end_id]).tobytes()
    docs = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).cast("long").alias("doc_id"), "text")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        words = word_tokens(definition, id_type)
        return pa.array((ids + end for part in portions(texts, ENCODE_BYTES) for ids in words.encode(part)), pa.binary())

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // shard_text_bytes
    borders = docs.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [1.0], 100 * shards)).first()[0]
    borders = np.unique(np.array(borders or [], np.int64)) if shards > 1 else np.empty(0, np.int64)

    @F.arrow_udf("int")
    def shard_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, doc_ids.to_numpy(zero_copy_only=False)), pa.int32())

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, tokens, number = [], [], None

        def file() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), id_type)
            ends = np.cumsum(np.fromiter(map(len, tokens), np.int64)) // ids.itemsize
            table = np.concatenate([*doc_ids, [0], ends[:-1]]).astype("<i8").tobytes()
            trailer = np.array([(number, len(ends), ends[-1], bits, MAGIC)], TRAILER).tobytes()
            blocks = [pack(ids[start:start + BLOCK], bits).tobytes() for start in range(0, len(ids), BLOCK)]
            return pa.RecordBatch.from_arrays([pa.array([b"\n".join([*blocks, table + trailer])], pa.binary())], ["content"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if number is None:
                number = batch["shard"][0].as_py() << 32
            at = 0
            for part in portions(batch["tokens"], FILE_BYTES):
                doc_ids.append(batch["doc_id"].slice(at, len(part)).to_numpy())
                tokens += part.to_pylist()
                at += len(part)
                if sum(map(len, tokens)) >= FILE_BYTES:
                    yield file()
                    doc_ids, tokens, number = [], [], number + 1
        if tokens:
            yield file()

    (docs.select("doc_id", shard_of("doc_id").alias("shard"), encode("text").alias("tokens"))
     .repartitionById(len(borders) + 1, "shard").sortWithinPartitions("doc_id", "tokens")
     .mapInArrow(files, "content binary")
     .select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path))


def read_packed(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the shard files: ``doc_id``, ``shard``, ``shard_start``, ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers; without them only the
    document tables are read.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if not len(content.as_buffer()):
                    continue
                shard = Shard(content.as_buffer())
                for first in range(0, len(shard.doc_ids), READ_DOCUMENTS):
                    starts, ends = shard.starts[first:first + READ_DOCUMENTS], shard.ends[first:first + READ_DOCUMENTS]
                    ids = shard.ids(int(starts[0]), int(ends[-1])) if with_ids else None
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard.doc_ids[first:first + READ_DOCUMENTS]),
                        pa.array(np.full(len(starts), shard.trailer["shard"], np.int64)),
                        pa.array(starts), pa.array(ends - starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts - starts[0], ends - starts[0])]
                                 if with_ids else [None] * len(starts), pa.binary())],
                        ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(documents, "doc_id long, shard long, shard_start long, n_tokens long, ids binary"))


def packed_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as packed ids, then read every document's place and checksum back."""
    path = tables.new_folder(spark, "packed_tokens")
    write_packed(tables.read(spark, source_dir, "documents"), path,
                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    # Checksums are taken where files are read, so that no ids travel; what remains of a document is a short row.
    places = tables.new_folder(spark, "packed_places")
    (read_packed(spark, path).select("doc_id", "shard", "shard_start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
     .write.parquet(places))
    found = spark.read.parquet(places)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (found.join(shards, "shard")
            .select("doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))
