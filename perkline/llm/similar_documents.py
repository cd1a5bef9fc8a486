"""Groups of near-identical documents by an exact n-gram Jaccard join.

Documents link when the sets of their four-word shingles overlap by 85 per cent or
more. What one set's answers say about similar sets saves most comparisons:

* every set is compared with the set that heads most of its index lists, and
  the links found join documents into components;
* what is left of a list is read in blocks of sets of one component and about one
  position; a pair of blocks of one component, or whose positions leave too little room
  for an overlap, is skipped as a whole;
* a pair in two remaining blocks is bounded by the overlaps of both with a common head:
  one that is far from it can't be close to a near-copy of it. Only pairs that pass,
  and that share enough of what is indexed, are compared.

A text without words is in a component of its own and links with nothing. Rows that
share a ``doc_id`` are one document, whose set is taken from the longest row. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm import similar_sets as ss
from perkline.llm import word_hashes as wh
from perkline.llm.tables import read_table, side, stored
from perkline.operators.graph import connected_components

WIDTH, PERCENT = 4, 85
BLOCK = 8
#: Frequent shingles stand in so many of the documents counted, one in ``SHARE`` of all.
SEEN, SHARE, MOST_FREQUENT = 3, 16, 200_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes (62 bits) of each text, sorted."""
    for _, data, offsets in wh.blocks(texts):
        starts, _, hashes = wh.words(wh.LOWER[data], offsets)
        grams = wh.ngrams(hashes, width)
        bounds = np.searchsorted(starts, offsets)
        for low, high in zip(bounds[:-1], bounds[1:]):
            # Fewer words than a shingle has are one shingle.
            own = grams[low : high - width + 1] if high - low >= width else wh.ngrams(hashes[low:high], high - low)[:1]
            yield np.unique(own >> np.uint64(2)).astype(np.int64)


def document_sets(documents: DataFrame, width: int, frequent: np.ndarray, percent: int | None = None) -> DataFrame:
    """Shingle sets of all texts, ``frequent`` ones last; with ``percent``, ``tokens`` holds only each set's index prefix."""
    known = np.append(frequent, ss.FREQUENT)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, same = [], [], []
            for tokens in shingle_sets(batch.column(1), width):
                late = known[np.searchsorted(known, tokens)] == tokens
                tokens = np.concatenate([tokens[~late], tokens[late] + ss.FREQUENT])
                n = len(tokens)
                sizes.append(n)
                same.append(int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True))
                kept.append(tokens if percent is None else tokens[: n - -(-n * percent // 100) + 1])
            lists = pa.LargeListArray.from_arrays(
                np.cumsum([0, *map(len, kept)]), pa.array(np.concatenate(kept) if kept else [], pa.int64())
            ).cast(pa.list_(pa.int64()))
            line = pa.array(np.zeros(len(kept), np.int32))
            columns = [batch.column(0), line, pa.array(sizes, pa.int32()), lists, pa.array(same, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "n", "tokens", "same"])

    schema = "doc_id long, line int, n int, tokens array<long>, same long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, schema)


def frequent_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """Shingles that a hundred documents or more are likely to share, found in every ``SHARE``-th document.

    They only decide the common order, so one that is missed costs time but no link.
    """

    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate([np.zeros(0, np.int64), *shingle_sets(batch.column(0), width)])
            yield pa.RecordBatch.from_arrays([pa.array(tokens)], ["token"])

    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARE)) == 0).select("text")
    counts = some.mapInArrow(all_of, "token long").groupBy("token").count().where(F.col("count") >= SEEN)
    top = counts.orderBy(F.desc("count"), "token").limit(MOST_FREQUENT).select("token").toArrow()
    return np.sort(top.column(0).to_numpy())


def remaining_pairs(entries: DataFrame, answers: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that may still be similar.

    ``answers`` holds the overlaps with lists' first sets, ``parts`` the component of
    each linked document.
    """
    known = answers.select("b.doc_id", F.col("a.doc_id").alias("head"), F.col("common").alias("with_head"))
    rows = entries.select("token", "doc_id", "line", "n", "at", "same")
    rows = rows.join(side(parts), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    mixed = rows.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rows = rows.join(side(stored(mixed.select("token"), "mixed")), "token").join(side(known), "doc_id", "left")
    rows = stored(rows.withColumn("block", F.floor(F.col("at") / BLOCK)), "members")

    blocks = rows.groupBy("token", "part", "block").agg(
        F.min("at").alias("low"), F.max("at").alias("high"), F.min("n").alias("least"), F.max("n").alias("most")
    )
    blocks = stored(blocks, "blocks")
    one, two = (blocks.select("token", F.struct("part", "block", "low", "high", "least", "most").alias(x)) for x in "xy")
    x, y = F.col("x"), F.col("y")
    room = F.least(x["high"], y["high"]) + F.least(x["most"] - x["low"], y["most"] - y["low"])
    met = one.join(two, "token").where(
        (x["part"] < y["part"])
        & (F.least(x["most"], y["most"]) * 100 >= F.greatest(x["least"], y["least"]) * percent)
        & (room >= ss.needed(x["least"], y["least"], percent))
    )
    met = met.select("token", *[F.col(f"{k}.{c}").alias(f"{c}_{k}") for k in "xy" for c in ("part", "block")])

    own = F.struct("doc_id", "line", "n", "at", "same", "head", "with_head")
    left = rows.select("token", F.col("part").alias("part_x"), F.col("block").alias("block_x"), own.alias("a"))
    right = rows.select("token", F.col("part").alias("part_y"), F.col("block").alias("block_y"), own.alias("b"))
    pairs = met.join(left, ["token", "part_x", "block_x"]).join(right, ["token", "part_y", "block_y"])
    a, b = F.col("a"), F.col("b")
    # What both share is at most what one shares with their head, and what the other has beyond it.
    most = F.least(a["with_head"] + b["n"] - b["with_head"], b["with_head"] + a["n"] - a["with_head"])
    room = F.when(a["head"] == b["head"], most).otherwise(a["n"])
    answered = F.coalesce(a["head"] == b["doc_id"], F.lit(False)) | F.coalesce(b["head"] == a["doc_id"], F.lit(False))
    pairs = pairs.where(ss.may_match(a, b, percent) & ~answered & (room >= ss.needed(a["n"], b["n"], percent)))
    short = lambda s: F.struct(*[s[k] for k in ("doc_id", "line", "n", "same")])
    return ss.meeting_enough(pairs.select(short(a).alias("a"), short(b).alias("b")), percent)


def similar_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest linked ``doc_id``) of every document."""
    frequent = frequent_shingles(documents, width)
    entries = ss.shared_entries(ss.listed(document_sets(documents, width, frequent, percent)))

    def sets_of(keys: DataFrame) -> DataFrame:
        wanted = documents.join(side(keys.select("doc_id")), "doc_id", "left_semi")
        return document_sets(wanted, width, frequent)

    edge = lambda found: found.where(ss.similar(percent)).select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst"))
    # One pass for what all documents need: their sizes, and which are copies.
    sizes = stored(document_sets(documents, width, frequent, 100).drop("tokens"), "sizes")
    copies = stored(ss.exact_copies(sizes).select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")), "copies")
    answers = ss.overlaps(ss.best_heads(entries, percent), sets_of)
    parts = stored(connected_components(edge(answers).unionByName(copies)), "parts").select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    rest = remaining_pairs(entries, answers, parts, percent)
    if not rest.isEmpty():
        links = edge(ss.overlaps(rest, sets_of)).unionByName(parts.select(F.col("doc_id").alias("src"), F.col("part").alias("dst")))
        parts = stored(connected_components(links), "parts").select(F.col("node").alias("doc_id"), F.col("component").alias("part"))

    return sizes.join(side(parts), "doc_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("part", "doc_id").alias("component_id")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups over all stored documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
