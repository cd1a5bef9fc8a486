"""Align the tokens of two tokenizers over the same bytes, and count which tokens meet.

Both tokenizers see a space and the text. The places where a token of each ends cut the
bytes into groups; within a group, tokens link where their bytes overlap. Most groups hold
one token of each, spelled alike. The counts of such links need no shuffle of pairs: each
task counts them in a vector as long as the vocabulary, by the first tokenizer's id. Only
links between tokens spelled differently are grouped as pairs.

A null or empty text has no tokens, and neither has one that a tokenizer changes (as one
with a literal U+2581, which SentencePiece writes as a space): zero counts and no groups.
Every row counts as a document, repeated ones too. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perkline.llm.byte_pieces import BytePieces
from perkline.llm.pieces import model_path, vocabulary
from perkline.llm.tables import read_table, stored
from perkline.llm.word_chunks import distinct_chunks, flat, gather
from perkline.llm.word_hashes import blocks

BYTE_MODEL = "byte_bpe_50k.json"
BLOCK_BYTES = 3_000_000


def byte_model_path(path: str | None) -> str:
    """``path``, or the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)


class TokenizerPair:
    """A byte-level tokenizer A, a SentencePiece model B, and for each A id the B id with the same bytes."""

    def __init__(self, a_path: str, b_path: str):
        self.a = BytePieces(Tokenizer.from_file(a_path))
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_bytes = vocabulary(b_path).bytes
        self.b_lengths = np.fromiter(map(len, self.b_bytes), np.int64, len(self.b_bytes))
        self.space = self.b.piece_to_id("▁")
        # Pieces come after the single bytes, so that "a" wins over <0x61>.
        spelled = {spelling: i for i, spelling in enumerate(self.b_bytes) if spelling}
        self.twins = np.array([spelled.get(token, -1) for token in self.a.bytes], np.int32)


@lru_cache(maxsize=1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


class ChunkAlignment:
    """Groups and links within each of many chunks that start with a space."""

    def __init__(self, chunks: pa.Array, pair: TokenizerPair):
        texts = chunks.to_pylist()
        a_ids, a_bounds = pair.a.encode(texts)
        b_ids, b_bounds = flat([ids or [pair.space] for ids in pair.b.encode([t[1:] for t in texts], num_threads=1)])
        taken = pa.array(pair.b_bytes, pa.large_binary()).take(pa.array(b_ids))
        byte_ends = np.concatenate([[0], np.cumsum(pair.b_lengths[b_ids])])[b_bounds]
        spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(byte_ends), taken.buffers()[2]])
        self.same = pc.equal(spelled, chunks.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        good = np.flatnonzero(self.same)
        # Chunks that came out changed have no tokens here; the texts that hold them are left out.
        self.a, _ = gather(a_ids, a_bounds, good)
        self.b, _ = gather(b_ids, b_bounds, good)
        self.n_a, self.n_b = (np.where(self.same, np.diff(bounds), 0) for bounds in (a_bounds, b_bounds))
        a_ends, b_ends = np.cumsum(pair.a.lengths[self.a]), np.cumsum(pair.b_lengths[self.b])
        chunk_ends = np.cumsum(np.where(self.same, np.diff(byte_ends), 0))
        # Between two neighbouring ends lie bytes of just one token of each side: a link.
        ends = np.union1d(a_ends, b_ends)
        link_a, link_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        self.link_a, self.link_b = self.a[link_a], self.b[link_b]
        self.links = np.concatenate([[0], np.searchsorted(ends, chunk_ends, "right")])
        both = np.flatnonzero((a_ends[link_a] == ends) & (b_ends[link_b] == ends))
        self.groups = np.concatenate([[0], np.searchsorted(ends[both], chunk_ends, "right")])
        self.a_groups, self.b_groups = (np.concatenate([[0], link[both] + 1]) for link in (link_a, link_b))

    def told(self) -> pa.Array:
        """The groups of each chunk as text."""
        sides = [
            pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids).cast(pa.string())), ",")
            for ids, bounds in ((self.a, self.a_groups), (self.b, self.b_groups))
        ]
        groups = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(self.groups, pa.int64()), groups), ";")


def align_block(data: np.ndarray, offsets: np.ndarray, pair: TokenizerPair) -> list[pa.Array]:
    """The columns that ``align`` adds, for texts in a row that start with a space each."""
    n = len(offsets) - 1
    chunks, numbers, texts = distinct_chunks(data, offsets)
    found = ChunkAlignment(chunks, pair)
    text_of = np.repeat(np.arange(n), np.diff(texts))
    changed = np.zeros(n, bool)
    changed[text_of[~found.same[numbers]]] = True
    numbers, text_of = numbers[~changed[text_of]], text_of[~changed[text_of]]
    texts = np.searchsorted(text_of, np.arange(n + 1))

    def total(sizes: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(sizes[numbers])])[texts]), pa.int64())

    told = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(texts, pa.int64()), found.told().take(pa.array(numbers))), ";")
    # Number the different links of the block, then find those of each text and how often it has them.
    kinds, kind = np.unique(found.link_a.astype(np.int64) << 32 | found.link_b, return_inverse=True)
    links, bounds = gather(kind, found.links, numbers)
    text_links, times = np.unique(np.repeat(text_of, np.diff(bounds)) * len(kinds) + links, return_counts=True)
    text_of_link, link = np.divmod(text_links, max(len(kinds), 1))
    a, b = (kinds[link] >> 32).astype(np.int32), (kinds[link] & 0xFFFFFFFF).astype(np.int32)
    alike = pair.twins[a] == b

    def links_where(which: np.ndarray, **columns: np.ndarray) -> pa.Array:
        rows = pa.StructArray.from_arrays([pa.array(c[which], pa.int32()) for c in columns.values()], list(columns))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of_link[which], np.arange(n + 1)), pa.int32()), rows)

    counts = [total(sizes) for sizes in (found.n_a, found.n_b, np.diff(found.groups), np.diff(found.links))]
    return [*counts, told.cast(pa.string()), links_where(alike, a=a, n=times), links_where(~alike, a=a, b=b, n=times)]


ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
    alike array<struct<a: int, n: int>>, unlike array<struct<a: int, b: int, n: int>>"""


def align(documents: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Groups and links of every row's tokens.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``alike`` has the links between tokens
    with the same bytes (A's id and how often they link), ``unlike`` all others.
    """
    a_path, b_path = byte_model_path(a_path), model_path(b_path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_path, b_path)
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "alike", "unlike"]
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *align_block(data, offsets, pair)], names)

    spaced = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    return documents.select(F.col("doc_id").cast("long"), spaced.alias("text")).mapInArrow(rows, ALIGNED)


def count_alike(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many rows each A id links with its twin; a vector as long as the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], ["a", "n_docs"])

    per_task = aligned.select(F.col("alike.a").alias("a")).mapInArrow(rows, "a long, n_docs long")
    total = per_task.groupBy("a").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[total.column("a").to_numpy()] = total.column("n_docs").to_numpy()
    return counts


def score_alike(aligned: DataFrame, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """``n_best`` and ``count_sum`` of each row's links between tokens spelled alike."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            links = lists.flatten()
            ids, times = links.field(0).to_numpy(), links.field(1).to_numpy().astype(np.int64)
            sums = [
                np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
                for values in (times * (counts[ids] == best[ids]), times * counts[ids])
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    return aligned.select("row", "alike").mapInArrow(rows, "row long, n_best long, count_sum long")


def link_scores(aligned: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """``n_best`` and ``count_sum`` for each ``row`` of a stored table with ``align``'s link columns.

    A link counts as many as rows have its pair of ids. ``n_best`` has the links whose count is
    the highest of all with their A id, ties included; ``count_sum`` adds up all counts.
    """
    pair = tokenizer_pair(byte_model_path(a_path), model_path(b_path))
    alike = count_alike(aligned, len(pair.twins))
    unlike = aligned.select("row", F.inline("unlike"))
    counts = stored(unlike.groupBy("a", "b").agg(F.count("*").alias("n_docs")), "link-counts")
    # At most one row for each id of the vocabulary.
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("n_docs")).toArrow()
    best, ids = alike.copy(), highest.column("a").to_numpy()
    best[ids] = np.maximum(best[ids], highest.column("n_docs").to_numpy())
    by_id = aligned.sparkSession.createDataFrame(pa.table({"a": np.arange(len(best), dtype=np.int32), "best": best}))
    counts = counts.join(F.broadcast(by_id), "a")
    scored = unlike.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("n_docs") == F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"),
    )
    both = scored.unionByName(score_alike(aligned, alike, best))
    return both.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and scores of the aligned tokens of all stored documents, with a digest of their groups."""
    aligned = align(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumns({"row": F.monotonically_increasing_id(), "groups_sha256": digest}).drop("groups")
    aligned = stored(aligned, "aligned")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return aligned.drop("alike", "unlike").join(link_scores(aligned), "row").select(*columns)
