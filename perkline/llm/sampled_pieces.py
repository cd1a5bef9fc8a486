"""Encode texts as sampled SentencePiece segmentations and decode them without loss.

A segmentation is drawn in proportion to the product of its pieces' weights: sums over
the piece lattice run forwards, then pieces are drawn from the end backwards. Draws
depend on the seed, the row's ``doc_id`` and the place in the text only, so a row gets
the same pieces on any cluster.

A piece weighs the inverse of its rank in the vocabulary, raised to ``alpha``: higher
values stay closer to frequent long pieces. What no piece covers is written as bytes,
and so is the character that the vocabulary uses for a space. A null text stays null; an
empty one has no pieces. Rows that share a ``doc_id`` and a text get equal pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.pieces import Lattice, Vocabulary, model_path, vocabulary
from perkline.llm.tables import read_table
from perkline.llm.word_chunks import distinct_chunks, gather
from perkline.llm.word_hashes import BASE, blocks, mix

BLOCK_BYTES = 2_000_000
#: Longer chunks are cut further, where no piece can cross.
LONG = 32


def piece_weights(size: int, alpha: float) -> np.ndarray:
    """Weights by rank, as one column; the last is for characters without a piece."""
    return (1.0 / np.arange(10, size + 11) ** 1.0)[:, None] ** alpha


def parted(chunk: str, known: Vocabulary) -> list[str]:
    """A chunk, cut wherever no piece holds the two characters on both sides."""
    if len(chunk) <= LONG:
        return [chunk]
    cuts = [0, *known.uncrossed(chunk), len(chunk)]
    return [chunk[a:b] for a, b in zip(cuts, cuts[1:])]


def sample(
    data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, path: str, alpha: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts (their bytes lie between ``offsets``), and the bounds between texts."""
    known = vocabulary(path)
    distinct, chunk_numbers, texts = distinct_chunks(data, offsets)
    if not len(chunk_numbers):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    # A literal space mark must not be taken for a space; no piece holds a zero character.
    parts = [parted(c.replace("▁", "\0").replace(" ", "▁"), known) for c in distinct.to_pylist()]
    part_bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))])
    chunks = [part for some in parts for part in some]
    word, ends_of_chunks = gather(np.arange(len(chunks)), part_bounds, chunk_numbers)
    counts = np.diff(ends_of_chunks[texts])
    lattice = Lattice(chunks, known)
    weights = piece_weights(known.size, alpha)
    sums = lattice.forward(weights)[:, 0]
    share = sums[lattice.starts] * weights[lattice.pieces, 0] / sums[lattice.ends]
    if lattice.levels.any():
        share *= np.exp(lattice.levels[lattice.starts] - lattice.levels[lattice.ends])
    # Edges are sorted by their end: running shares within a node, plus the node's number.
    running = np.cumsum(share)
    heads = np.flatnonzero(np.diff(lattice.ends, prepend=-1))
    before = np.repeat(running[heads] - share[heads], np.diff(np.append(heads, len(share))))
    ladder = lattice.ends + np.minimum(running - before, 1 - 1e-9)
    tail = np.append(heads[1:], len(share)) - 1
    ladder[tail] = lattice.ends[tail] + 1 - 1e-9

    place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    state = mix(np.repeat(mix(keys.astype(np.uint64) + np.uint64(seed)), counts) + place.astype(np.uint64) * np.uint64(BASE))
    node, open_words, steps = lattice.last[word].astype(np.int64), np.arange(len(word), dtype=np.int32), []
    drawn = np.zeros(len(word), np.int64)
    while len(open_words):
        state = mix(state + np.uint64(1))
        draw = (state >> np.uint64(12)).astype(np.float64) / 2.0**52 * (1 - 2e-9)
        edge = np.searchsorted(ladder, node + draw).astype(np.int32)
        steps.append((open_words, edge))
        drawn[open_words] += 1
        node = lattice.starts[edge].astype(np.int64)
        more = node != lattice.first[word[open_words]]
        open_words, node, state = open_words[more], node[more], state[more]

    # The last step drew a word's first piece.
    ends = np.cumsum(drawn)
    edges = np.empty(ends[-1], np.int32)
    for turn, (drawing, edge) in enumerate(steps):
        edges[ends[drawing] - 1 - turn] = edge
    ids = lattice.pieces[edges]
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    bare = np.flatnonzero(ids == known.size)
    if len(bare):
        drawing = word[np.searchsorted(ends, bare, "right")]
        at = lattice.starts[edges[bare]] - lattice.first[drawing]
        spelled = [chunks[w][i].replace("\0", "▁").encode() for w, i in zip(drawing, at)]
        lengths = np.ones(len(ids), np.int64)
        lengths[bare] = [len(s) for s in spelled]
        ids = np.repeat(ids, lengths)
        ids[ids == known.size] = known.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    return ids, bounds


def encode(documents: DataFrame, model: str | None = None, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """``doc_id`` and ``pieces`` (ids) of every row."""
    path = model_path(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                keys = np.array(part.column(0).to_pylist(), np.int64)
                ids, bounds = sample(data, offsets, keys, path, alpha, seed)
                absent = np.append(part.column(1).is_null().to_numpy(zero_copy_only=False), False)
                where = pa.array(bounds.astype(np.int32), mask=absent if absent.any() else None)
                pieces = pa.ListArray.from_arrays(where, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), pieces], ["doc_id", "pieces"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``text`` to ``doc_id`` and ``pieces``."""
    path = model_path(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(vocabulary(path).bytes, pa.large_binary())
        for batch in batches:
            lists = batch.column(1)
            # All pieces' bytes in a row are all texts in a row.
            taken = spelled.take(lists.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
            bounds = np.cumsum([0, *lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
            texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(ends[bounds].copy()), taken.buffers()[2])
            texts = pc.if_else(lists.is_valid(), texts, None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(rows, "doc_id long, pieces array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pieces of all stored documents, with the texts decoded from them."""
    return decode(encode(read_table(spark, data_dir, "documents")))
