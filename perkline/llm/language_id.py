"""Language of a text by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum, over all ways to cut it into pieces, of the products of their
probabilities; a text's is the product over its words. The most probable language wins,
and its score is its share among all languages.

Piece probabilities are learned by expectation maximisation from a bounded sample:
about ``sample`` texts per language, picked by a hash of ``doc_id``. Words are runs of
letters in lower case. A null text, or one without a letter, is ``und`` with score 0, and
so is every text when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import Lattice, model_path, vocabulary
from perkline.llm.tables import read_table, stored
from perkline.llm.word_hashes import blocks

WORD = r"\p{L}+"
#: Learning takes longer words in parts.
LONGEST = 39
#: How much less likely, in nats a letter, a text may be than the middle one of its language.
#: Unseen words cost about 2; texts in related languages that were not learned lie 5 below.
MARGIN = 3.5
SAMPLE, ROUNDS, BLOCK_BYTES = 2_000, 2, 2_000_000
#: Characters of words whose lattices are in memory together; they take about 200 bytes for each.
LATTICE_CHARACTERS = 50_000


@dataclass
class Model:
    languages: list[str]
    #: A row for each piece and one for uncovered characters, a column for each language.
    probabilities: np.ndarray
    path: str


def lattice_of(words: list[str], path: str) -> Lattice:
    return Lattice(["▁" + w for w in words], vocabulary(path))


def word_logs(words: list[str], model: Model) -> np.ndarray:
    """The log-probability of each word in each language, worked out for some words at a time."""
    part = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // LATTICE_CHARACTERS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
    logs = np.empty((len(words), len(model.languages)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        lattice = lattice_of(words[low:high], model.path)
        logs[low:high] = np.log(np.maximum(lattice.forward(model.probabilities)[lattice.last], 1e-300))
        logs[low:high] += lattice.levels[lattice.last][:, None]
    return logs


def expected_pieces(words: DataFrame, model: Model) -> np.ndarray:
    """Expected uses of each piece in each language's words (``word``, ``counts`` by language)."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(model.probabilities)
        for batch in batches:
            counts = np.array(batch.column(1).to_pylist(), float)
            lattice = lattice_of(batch.column(0).to_pylist(), model.path)
            forward, backward = lattice.forward(model.probabilities), lattice.backward(model.probabilities)
            word = np.searchsorted(lattice.first, lattice.ends, "right") - 1
            uses = forward[lattice.starts] * model.probabilities[lattice.pieces] * backward[lattice.ends]
            uses *= (counts / forward[lattice.last])[word]
            for language in range(total.shape[1]):
                total[:, language] += np.bincount(lattice.pieces, uses[:, language], len(total))
        piece, language = np.nonzero(total)
        columns = [pa.array(piece), pa.array(language), pa.array(total[piece, language])]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "language", "n"])

    rows = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language")
    out = np.zeros_like(model.probabilities)
    for row in rows.agg(F.sum("n").alias("n")).collect():
        out[row["piece"], row["language"]] = row["n"]
    return out


def train(labelled: DataFrame, path: str | None = None, sample: int = SAMPLE, rounds: int = ROUNDS) -> Model:
    """Learn a model from ``doc_id``, ``text`` and ``lang``; rows with a null are left out."""
    path = model_path(path)
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    known = vocabulary(path).size
    shares = np.repeat((1.0 / np.arange(10, known + 11))[:, None], max(len(languages), 1), axis=1)
    model = Model(languages, shares / shares.sum(axis=0), path)
    if not languages:
        return model
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, sample / size)).otherwise(share)
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,%d})" % LONGEST), F.lit(1))
    words = labelled.where(chance < share).select("lang", F.explode(letters).alias("word"))
    counts = F.array(*[F.count_if(F.col("lang") == language) for language in languages])
    words = stored(words.groupBy("word").agg(counts.alias("counts")), "words")
    for _ in range(rounds):
        uses = expected_pieces(words, model) + 0.01
        model = Model(languages, uses / uses.sum(axis=0), path)
    return model


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``fit`` of every row, from its text alone.

    ``fit`` is the log-probability in the predicted language for each letter. Unlike the score,
    it tells a text of that language from one of a language that the model doesn't know.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = regex.compile(WORD)
        for batch in batches:
            for first, _, offsets in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                numbers: dict[str, int] = {}
                found, text_of = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    words = letters.findall(text.lower()) if text and model.languages else []
                    found += [numbers.setdefault(w, len(numbers)) for w in words]
                    text_of.append(len(words))
                names, scores, fits = ["und"] * len(text_of), np.zeros(len(text_of)), np.zeros(len(text_of))
                if found:
                    logs = word_logs(list(numbers), model)
                    sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs[found], axis=0)])
                    bounds = np.concatenate([[0], np.cumsum(text_of)])
                    total = sums[bounds[1:]] - sums[bounds[:-1]]
                    letters_of = np.fromiter(map(len, numbers), np.int64, len(numbers))
                    n_letters = np.diff(np.concatenate([[0], np.cumsum(letters_of[found])])[bounds])
                    fits = total.max(axis=1) / np.maximum(n_letters, 1)
                    shares = np.exp(total - total.max(axis=1, keepdims=True))
                    shares /= shares.sum(axis=1, keepdims=True)
                    best = shares.argmax(axis=1)
                    names = [model.languages[b] if n else "und" for b, n in zip(best, text_of)]
                    scores = np.where(np.array(text_of) > 0, shares.max(axis=1), 0.0)
                columns = [part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(fits)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "fit"])

    schema = "doc_id long, lang_pred string, score double, fit double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def explained(found: DataFrame, labelled: DataFrame, margin: float = MARGIN) -> DataFrame:
    """Rows of ``predict`` whose text the predicted language explains.

    Each language's bar lies ``margin`` below the median fit of the ``labelled`` documents
    (``doc_id``, ``lang``) in it.
    """
    known = found.join(labelled.select("doc_id", F.col("lang").alias("lang_pred")), ["doc_id", "lang_pred"])
    bars = known.groupBy("lang_pred").agg((F.percentile_approx("fit", 0.5) - margin).alias("bar"))
    # One row for each language.
    return found.join(F.broadcast(bars), "lang_pred").where(F.col("fit") >= F.col("bar")).select(*found.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learn_and_predict(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out; predict all."""
    model = train(documents.where(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all stored documents."""
    return learn_and_predict(read_table(spark, data_dir, "documents"))
