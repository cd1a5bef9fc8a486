"""Keep or reject documents by simple rules and by likeness to trusted text.

Likeness is a log-likelihood ratio. Single words and word pairs are hashed into
buckets; their shares among trusted texts and among all texts give each bucket a
weight, near zero for rare ones; a document scores the mean weight of its words and pairs.

A few insults hardly move the mean of a long text. So ``harm`` looks at the single word
that speaks most for a toxic text: the logarithm of its share of toxic documents over its
share of trusted ones, less one standard error.

Weights come from three quarters of the labelled documents, thresholds from the rest,
whose scores are like those of documents without a label. Likeness has to reach what all but
``spared`` of the trusted ones reach; harm has to stay below the value that parts toxic
from trusted ones best, where a share of trusted ones lost weighs ``LOSS`` times as much as
one of toxic ones missed. The same data always give the same verdict for every document.

A null or empty text has no words and fails the rules. Without trusted documents all
that pass the rules are kept; without toxic ones harm is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm import word_hashes as wh
from perkline.llm.tables import read_table, side, stored

BUCKETS = 1 << 20
#: Scores are compared in steps of this size.
STEP = 0.001
LOSS = 4
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Lower case, with a space for all ASCII characters but letters and digits.
PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in wh.LOWER.tolist()], np.uint8)
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def buckets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, and of all pairs with -1 where a pair would join two texts."""
    pairs = np.full(len(hashes), -1)
    pairs[: max(len(hashes) - 1, 0)] = wh.ngrams(hashes, 2) % BUCKETS
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    pairs[last] = -1
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), pairs


def highest(weights: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's highest weight; 0 for one without words."""
    out, some = np.zeros(len(bounds) - 1), bounds[1:] > bounds[:-1]
    if len(words):
        out[some] = np.maximum.reduceat(weights[words], bounds[:-1][some])
    return out


def repeated_words(grams: np.ndarray, n_words: int) -> int:
    """Words inside windows that occur twice or more; ``grams`` hashes every window of a text."""
    _, where, counts = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[where] > 1)
    if not len(starts):
        return 0
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def words_and_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Buckets of all words and pairs of a block of texts."""
    starts, _, hashes = wh.words(data, offsets)
    words, pairs = buckets(hashes, np.searchsorted(starts, offsets))
    return np.concatenate([words, pairs[pairs >= 0]])


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words without case and punctuation, and where each text's begin."""
    starts, _, hashes = wh.words(PLAIN[data], offsets)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def plain_words_once(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Buckets of each text's distinct plain words."""
    words, bounds = plain_words(data, offsets)
    return np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * BUCKETS + words) % BUCKETS


def bucket_counts(documents: DataFrame, found: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often ``found`` gives each bucket over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in wh.blocks(batch.column(0)):
                counts += np.bincount(found(data, offsets), minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    out = np.zeros(BUCKETS)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def bucket_weights(trusted: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's count in trusted texts over what its share of all texts would give."""
    expected = everything * (trusted.sum() / max(everything.sum(), 1))
    return np.log((trusted + 2) / (expected + 2))


def harm_weights(toxic: np.ndarray, n_toxic: int, trusted: np.ndarray, n_trusted: int) -> np.ndarray:
    """How surely each bucket's words stand in more of the toxic documents than of the trusted ones; 0 if not."""
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((trusted + 1) / (n_trusted + 2))
    return np.maximum(ratio - np.sqrt(1 / (toxic + 1) + 1 / (trusted + 1)), 0)


def measure(documents: DataFrame, weights: np.ndarray, harm: np.ndarray | None = None) -> DataFrame:
    """Counts for the rules, ``likeness`` and ``harm`` for every row, by ``doc_id``."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness", "harm"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in wh.blocks(batch.column(1)):
                starts, _, hashes = wh.words(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                n_words = np.diff(bounds)
                words, pairs = buckets(hashes, bounds)
                weight = weights[words] + np.where(pairs >= 0, weights[pairs], 0)
                grams = wh.ngrams(hashes, WINDOW)
                texts = batch.column(1).slice(first, len(n_words)).to_pylist()
                columns = [
                    batch.column(0).slice(first, len(n_words)),
                    n_words,
                    per_text(~wh.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                    per_text(SYMBOL[data], offsets),
                    [repeated_lines(t or "") for t in texts],
                    [repeated_words(grams[a : max(b - WINDOW + 1, a)], b - a) for a, b in zip(bounds[:-1], bounds[1:])],
                    per_text(weight, bounds) / np.maximum(2 * n_words - 1, 1),
                    np.zeros(len(n_words)) if harm is None else highest(harm, *plain_words(data, offsets)),
                ]
                types = [None, *[pa.int64()] * 5, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays(
                    [c if t is None else pa.array(c, t) for c, t in zip(columns, types)], names
                )

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names[1:-2]) + ", likeness double, harm double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def threshold(scores: DataFrame, spared: float) -> float | None:
    """The score, in whole steps, that all but a share of ``spared`` reach; None without scores."""
    steps = scores.groupBy(F.floor(F.col("likeness") / STEP).alias("step")).count().orderBy("step").collect()
    total, below = sum(r["count"] for r in steps), 0
    for row in steps:
        below += row["count"]
        if below > spared * total:
            return row["step"] * STEP
    return None


def parting(scores: DataFrame) -> float | None:
    """The ``harm``, in whole steps, from which on most ``toxic`` and fewest other documents lie; None if none parts them."""
    steps = scores.groupBy(F.floor(F.col("harm") / STEP).alias("step")).agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("trusted")
    )
    steps = steps.orderBy(F.desc("step")).collect()
    n_toxic, n_trusted = (max(sum(r[k] for r in steps), 1) for k in ("toxic", "trusted"))
    best, gain, caught = None, 0.0, 0.0
    for row in steps:
        caught += row["toxic"] / n_toxic - LOSS * row["trusted"] / n_trusted
        if caught > gain and row["step"] > 0:
            best, gain = row["step"] * STEP, caught
    return best


def learned_from(doc_id: str = "doc_id") -> Column:
    """The three quarters of all ids that weights are learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 > 0


def judge(documents: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None, spared: float = 0.002) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``; ``trusted`` and ``toxic`` have the ``doc_id`` of such ones."""
    labels = trusted.select("doc_id", F.lit(False).alias("toxic"))
    if toxic is not None:
        labels = labels.unionByName(toxic.select("doc_id", F.lit(True).alias("toxic")))
    labels = stored(labels.distinct(), "labels")
    texts = lambda kind: documents.join(side(labels.where(learned_from() & kind)), "doc_id", "left_semi")
    good, bad = texts(~F.col("toxic")), texts(F.col("toxic"))
    weights = bucket_weights(bucket_counts(good, words_and_pairs), bucket_counts(documents, words_and_pairs))
    harm, n_bad = None, bad.count()
    if n_bad:
        harm = harm_weights(bucket_counts(bad, plain_words_once), n_bad, bucket_counts(good, plain_words_once), good.count())
    rows = stored(measure(documents, weights, harm), "measures")

    tried = rows.where(F.col("n_words") >= LEAST_WORDS).join(side(labels.where(~learned_from())), "doc_id")
    least, most = threshold(tried.where("not toxic"), spared), parting(tried)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    alike = F.lit(True) if least is None else F.col("likeness") >= least
    harmless = F.lit(True) if most is None else F.col("harm") < most
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & alike & harmless)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents against those labelled as good and harmless."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    rows = judge(documents, labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, "likeness")
