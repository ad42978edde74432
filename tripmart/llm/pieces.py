"""Encoding text into subword pieces of a SentencePiece vocabulary, and back.

An Aho-Corasick automaton over all pieces reads a text once. Wherever pieces
end, the automaton's output links list them, and each relaxes the best score
at that position, so the highest-scoring segmentation is known at the end of
the text (Viterbi).

Where no piece holds a space inside or a line break, a segmentation never
crosses a word start. A text is then encoded word by word: all new words of a
batch pass through the automaton side by side, and known words are looked up.
"""

from __future__ import annotations

import functools
import math
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import tables
from tripmart.llm.batches import portions

SPACE = "▁"
#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class Automaton:
    """Aho-Corasick automaton over byte strings, in arrays so that many texts move through it together."""

    def __init__(self, pieces: list[tuple[bytes, int, float]]):
        steps: dict[int, int] = {}
        ends = {}
        for piece, number, score in pieces:
            state = 0
            for byte in piece:
                state = steps.setdefault(state << 8 | byte, len(steps) + 1)
            ends[state] = (len(piece), number, score)
        n = len(steps) + 1
        self.next = np.zeros((n, 256), np.min_scalar_type(n))
        self.length, self.number = np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.score, self.link = np.zeros(n), np.zeros(n, np.int32)
        for state, (length, number, score) in ends.items():
            self.length[state], self.number[state], self.score[state] = length, number, score
        keys = np.fromiter(steps, np.int64, n - 1)
        parents, letters = keys >> 8, keys & 255
        depth = [0]
        for parent in parents.tolist():
            depth.append(depth[parent] + 1)
        depth, fail = np.array(depth), np.zeros(n, np.int64)
        for level in range(depth.max() + 1):
            states, below = np.flatnonzero(depth == level), np.flatnonzero(depth == level + 1)
            back = fail[states]
            self.link[states] = np.where(self.length[back] > 0, back, self.link[back])
            above, letter = parents[below - 1], letters[below - 1]
            if level:
                self.next[states] = self.next[back]
                fail[below] = self.next[fail[above], letter]
            self.next[above, letter] = below

    def segment(self, texts: list[bytes]) -> list[bytes]:
        """Numbers (32 bits each) of each text's best-scoring pieces; all texts take one step a byte, together."""
        if not texts:
            return []
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        starts = (np.cumsum(sizes + 1) - sizes - 1)[order]
        best = np.full(len(joined), -np.inf)
        piece = np.zeros(len(joined), np.int32)
        best[starts] = 0.0
        states = np.zeros(len(texts), np.int32)
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        for step, count in enumerate(active):
            at = starts[:count] + step
            states = self.next[states[:count], joined[at]]
            ended = np.where(self.length[states] > 0, states, self.link[states])
            at += 1
            while len(some := np.flatnonzero(ended)):
                ended, at = ended[some], at[some]
                score = best[at - self.length[ended]] + self.score[ended]
                better = score > best[at]
                best[at[better]], piece[at[better]] = score[better], ended[better]
                ended = self.link[ended]
        chosen = np.zeros(len(joined), bool)
        at, open_starts = starts + sizes[order], starts
        while len(some := np.flatnonzero(at > open_starts)):
            at, open_starts = at[some], open_starts[some]
            chosen[at] = True
            at = at - self.length[piece[at]]
        numbers = self.number[piece[chosen]].tobytes()
        ends = (4 * np.cumsum(chosen)[np.cumsum(sizes + 1) - 1]).tolist()
        return [numbers[start:end] for start, end in zip([0, *ends], ends)]


class PieceCoder:
    """Best segmentation under a SentencePiece model, with a memory of words.

    A unigram model's scores are log probabilities. A BPE model stores merge
    ranks instead; they become log probabilities by Zipf's law. A character
    that no piece holds is spelt in byte pieces, which score below all others.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.surface = [b""] * len(ids)
        scores, spelt = {}, {}
        for i in ids:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.surface[i] = bytes([int(piece[1:-1], 16)])
                spelt[self.surface[i]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.surface[i] = piece.replace(SPACE, " ").encode()
                scores[piece] = (i, processor.get_score(i))
        scores = log_probabilities(scores)
        lowest = min(score for _, score in scores.values()) - UNKNOWN_PENALTY
        pieces = {bytes([b]): (spelt.get(bytes([b]), processor.unk_id()), lowest) for b in range(256)}
        pieces |= {self.surface[i]: (i, score) for i, score in scores.values()}
        self.automaton = Automaton([(piece, *found) for piece, found in pieces.items()])
        self.words = re.compile(word_pattern(scores))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, which gets the customary leading space."""
        split = [self.words.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list(set().union(*split).difference(self.known))
        found = self.automaton.segment([word.encode() for word in new])
        self.known.update(zip(new, found))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def log_probabilities(scores: dict[str, tuple[int, float]]) -> dict[str, tuple[int, float]]:
    if any(score != int(score) for _, score in scores.values()):
        return scores
    total = math.log(sum(1 / (1 - score) for _, score in scores.values()))
    return {piece: (i, -math.log(1 - score) - total) for piece, (i, score) in scores.items()}


def word_pattern(pieces: dict) -> str:
    """A pattern whose matches tile any text and whose borders no piece crosses."""
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return r"(?s).+"
    return r"(?s) *[^ ]+| +" if any("\n" in piece for piece in pieces) else r"\n| *[^ \n]+| +"


@functools.lru_cache(maxsize=2)
def coder_of(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def read_model(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoder(model_path: str):
    """A column function from text to an array of piece ids; NULL stays NULL, empty text gives no ids."""
    model = read_model(model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder, coded = coder_of(model), []
        for part in portions(texts):
            coded.extend(coder.encode(part.to_pylist()))
        ends = np.cumsum([0] + [len(ids) // 4 for ids in coded])
        values = pa.array(np.frombuffer(b"".join(coded), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null())

    return encode


def decoder(model_path: str):
    """The column function that turns piece ids back into text; NULL stays NULL."""
    model = read_model(model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = coder_of(model)
        return pa.array((coder.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in ids),
                        pa.string())

    return decode


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``piece_ids`` and ``n_pieces`` of every document's whole text.

    One row per input row, repeated rows included; other columns are ignored.
    A NULL text has NULL ids and no pieces. Text decodes exactly, but for the
    space mark U+2581 itself, which reads as a space.
    """
    encode = encoder(model_path or default_model())
    return (docs.select("doc_id", encode("text").alias("piece_ids"))
            .withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long")))


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of rows that ``encode_documents`` made."""
    return encoded.select("doc_id", decoder(model_path or default_model())("piece_ids").alias("text"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model_path = default_model()
    encode, decode = encoder(model_path), decoder(model_path)
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    return (docs.withColumn("piece_ids", encode("text"))
            .withColumn("round_trip", decode("piece_ids").eqNullSafe(F.replace("text", F.lit(SPACE), F.lit(" "))))
            .select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
                    "piece_ids", "round_trip"))
