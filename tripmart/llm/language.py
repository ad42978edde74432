"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a
text; the largest response of each filter in a window feeds a softmax over the
languages. The network is trained here, in numpy, on windows of labelled texts
and applied to every window of every text. A text's language is the one with
the highest mean probability over its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import tables
from tripmart.llm.batches import portions

UNDETERMINED = "und"
#: Bytes in a window.
LENGTH = 256
#: The training sample: at most so many labelled texts a language, one window of each.
SAMPLE_PER_LANGUAGE = 1500
#: Texts of one language are ranked in so many parts first.
SALTS = 64
#: Longer texts than one window must reach this score to count as written in a known language.
LEAST_SCORE = 0.45
WIDTHS = (2, 3, 4)
FILTERS = 12
CHANNELS = 8

#: Letters in lower case are 1-26, bytes of other alphabets follow; everything else is 0.
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)


def windows_of(text: str) -> np.ndarray:
    """The text's symbols in rows of ``LENGTH``; runs without letters shrink to one gap."""
    symbols = SYMBOLS[np.frombuffer(text.encode(), np.uint8)]
    symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])] if len(symbols) else symbols
    rows = np.zeros((max(1, -(-len(symbols) // LENGTH)), LENGTH), np.uint8)
    rows.reshape(-1)[:len(symbols)] = symbols
    return rows


class ByteNetwork:
    """Embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        self.languages = languages
        random = np.random.default_rng(seed)
        widest, count = max(WIDTHS), FILTERS * len(WIDTHS)
        self.mask = np.repeat(np.array([[w > at for w in WIDTHS] for at in range(widest)], np.float32), FILTERS, axis=1)
        self.mask = np.repeat(self.mask, CHANNELS, axis=0)
        self.weights = [random.normal(0, 0.5, (155, CHANNELS)), random.normal(0, 0.3, (widest * CHANNELS, count)) * self.mask,
                        np.zeros(count), random.normal(0, 0.1, (count, len(languages))), np.zeros(len(languages))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's stacked embeddings and the responses of all filters."""
        embedding, filters, _, _, _ = self.weights
        steps = LENGTH - max(WIDTHS) + 1
        embedded = embedding[rows]
        stacked = np.concatenate([embedded[:, at:at + steps] for at in range(max(WIDTHS))], axis=2)
        return stacked, (stacked.reshape(-1, stacked.shape[2]) @ filters).reshape(len(rows), steps, -1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        _, _, bias, dense, offset = self.weights
        found = [np.empty((0, len(self.languages)), np.float32)]
        for start in range(0, len(rows), 128):
            features = np.maximum(self.pooled(rows[start:start + 128])[1].max(axis=1) + bias, 0)
            found.append(softmax(features @ dense + offset))
        return np.concatenate(found)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.004) -> None:
        """Adam on cross-entropy; only the position that won the pooling passes its gradient on."""
        random = np.random.default_rng(11)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for start in range(0, len(rows), batch):
                chosen = order[start:start + batch]
                step += 1
                for w, g, m, v in zip(self.weights, self.gradients(rows[chosen], labels[chosen]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        embedding, filters, bias, dense, offset = self.weights
        stacked, responses = self.pooled(rows)
        winner = responses.argmax(axis=1)
        features = np.maximum(np.take_along_axis(responses, winner[:, None], axis=1)[:, 0] + bias, 0)
        error = softmax(features @ dense + offset)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ dense.T) * (features > 0)
        seen = stacked[np.arange(len(rows))[:, None], winner]
        to_filters = np.einsum("nfk,nf->kf", seen, back) * self.mask
        to_seen = (back[:, :, None] * filters.T[None]).reshape(len(rows), -1, max(WIDTHS), CHANNELS)
        symbols = rows[np.arange(len(rows))[:, None, None], winner[:, :, None] + np.arange(max(WIDTHS))]
        to_embedding = np.zeros_like(embedding)
        np.add.at(to_embedding, symbols, to_seen)
        return [to_embedding, to_filters, back.sum(axis=0), features.T @ error, error.sum(axis=0)]


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_network(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork:
    """A network trained on one window each of up to ``per_language`` texts of every ``lang``.

    Texts and windows are drawn by a hash of the text, so the sample does not
    depend on how the table is split; copies of a text count once. Rows without text or ``lang`` teach nothing;
    where no row teaches anything, the network knows no language.
    """
    drawn = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - LENGTH))
    sample = (labelled.where("text IS NOT NULL AND lang IS NOT NULL")
              .select("lang", F.xxhash64(F.lit(1), "text").alias("draw"),
                      F.substr("text", (drawn + 1).cast("int"), F.lit(LENGTH)).alias("text"))
              .groupBy("lang", "draw").agg(F.min("text").alias("text")))
    # Texts of a language are ranked in parts first, so that no task gets all of them.
    for group in (["lang", F.pmod("draw", F.lit(SALTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        sample = sample.withColumn("place", place).where(F.col("place") <= per_language)
    sample = sorted((row.lang, row.text) for row in sample.select("lang", "text").collect())
    languages = sorted({lang for lang, _ in sample})
    network = ByteNetwork(languages)
    if not sample:
        return network
    network.train(np.concatenate([windows_of(text)[:1] for _, text in sample]),
                  np.array([languages.index(lang) for lang, _ in sample]))
    return network


def language_of(network: ByteNetwork):
    """A column function from text to ``struct<lang, score>``."""
    weights, languages = network.weights, network.languages

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = ByteNetwork(languages)
        model.weights = weights
        found, scores = [], []
        for part in portions(texts):
            rows = [windows_of(text or "") for text in part.to_pylist()]
            sizes = np.fromiter(map(len, rows), np.int64, len(rows))
            rows = np.concatenate(rows)
            letters = np.count_nonzero(rows, axis=1)[:, None] + 1e-6
            firsts = np.cumsum(sizes) - sizes
            means = (np.add.reduceat(model.probabilities(rows) * letters, firsts) / np.add.reduceat(letters, firsts))
            found.extend(languages[best] for best in means.argmax(axis=1))
            scores.extend(means.max(axis=1).clip(0, 1).tolist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict


def verdict(network: ByteNetwork) -> Column:
    """``struct<lang, score>`` of the column ``text``; ``und`` with score 0 without a letter or a known language."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return unknown
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, language_of(network)("text")).otherwise(unknown)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all
    texts where the network knows no language. Columns of these names that are
    already there are replaced.
    """
    return (docs.withColumn("__verdict", verdict(network))
            .withColumns({"lang_pred": F.col("__verdict.lang"), "score": F.col("__verdict.score")}).drop("__verdict"))


def recognised(docs: DataFrame, network: ByteNetwork, least: float = LEAST_SCORE) -> DataFrame:
    """Rows of ``docs``, unchanged, whose text is in a language that the network knows.

    Texts without a letter go, NULL among them, and so do texts of more than
    one window on which the network can't decide, such as one word repeated
    over pages. Shorter texts give too little to judge by and stay. A network
    that knows no language judges letters alone.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not network.languages:
        return docs.where(lettered)
    return docs.where(lettered & ((F.octet_length("text") <= LENGTH) | (language_of(network)("text")["score"] >= least)))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by checksum of their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = tables.read(spark, source_dir, "documents")
    network = train_network(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), network).drop("text")
