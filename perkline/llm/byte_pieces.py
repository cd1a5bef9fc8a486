"""Byte-level BPE: texts to token ids with their places in the text, and back without loss.

A rank file lists byte strings; neighbours whose join has the lowest rank are merged first,
within each match of a split pattern. The ids equal those of the tiktoken library.

The tokenizers library works on characters, so every byte is written as one character of a
fixed table. Bytes outside printable Latin-1 take the characters from U+0100 on.

A null text counts as an empty one, which has no tokens. Rows are encoded one by one:
repeated ones get equal ids, and other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from perkline.llm.tables import read_table
from perkline.llm.word_chunks import distinct_chunks, gather
from perkline.llm.word_hashes import blocks

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4_000_000
#: Characters handed to the tokenizer at once; it needs over a hundred bytes for each token.
GROUP = 100_000
#: The pattern ends a match between a letter or digit and a mark, so long texts may be cut there.
INNER_CUT = re.compile(r"(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，！？；：])")


def byte_characters() -> list[str]:
    """The character that stands for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePieces:
    """A byte-level tokenizer of the tokenizers library, and the bytes of its tokens."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        known = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(known[c] for c in token) if known.keys() >= set(token) else token.encode()
        self.lengths = np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks in a row, and the bounds between chunks.

        Most chunks are a space and a word; they are encoded joined together.
        """
        # Each worker has one core, so the library must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        plain, alone = [], []
        for i, chunk in enumerate(chunks):
            word = chunk[1:]
            (plain if chunk[0] == " " and word and word == word.strip() and len(chunk) < GROUP else alone).append(i)
        parts, counts = [], np.zeros(len(chunks), np.int64)
        first = 0
        while first < len(plain):
            last, size = first, 0
            while last < len(plain) and size < GROUP:
                size += len(chunks[plain[last]])
                last += 1
            group = [chunks[i] for i in plain[first:last]]
            ids = self._ids("".join(group))
            ends = np.cumsum([len(c.encode()) for c in group])
            counts[plain[first:last]] = np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right"), prepend=0)
            parts.append(ids)
            first = last
        for i in alone:
            cut = [chunks[i]] if len(chunks[i]) < GROUP else INNER_CUT.split(chunks[i])
            found = [self._ids(part) for part in cut]
            counts[i] = sum(map(len, found))
            parts += found
        order = np.array(plain + alone, np.int64)
        bounds = np.zeros(len(chunks) + 1, np.int64)
        np.cumsum(counts[order], out=bounds[1:])
        back = np.empty(len(chunks), np.int64)
        back[order] = np.arange(len(chunks))
        return gather(np.concatenate([np.zeros(0, np.int32), *parts]), bounds, back)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


@lru_cache(maxsize=2)
def from_ranks(path: str, pattern: str = PATTERN) -> BytePieces:
    """A tokenizer from a rank file: every way to make a token of two others is a merge."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    names = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (rank, ranks[token[:i]], ranks[token[i:]], names[token[:i]], names[token[i:]])
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    merges.sort()
    model = models.BPE({names[t]: r for t, r in ranks.items()}, [merge[3:] for merge in merges])
    tokenizer = Tokenizer(model)
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "isolated"), to_bytes])
    return BytePieces(tokenizer)


def ranks_path(path: str | None) -> str:
    """``path``, or the 50,000-token rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def encode(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, and the places ``starts`` and ``ends`` of the characters that each token touches.

    A token may hold part of a character: then it and its neighbour touch the same one.
    """
    path = ranks_path(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = from_ranks(path)
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                chunks, numbers, texts = distinct_chunks(data, offsets)
                ids, ends = gather(*known.encode(chunks.to_pylist()), numbers)
                bounds = ends[texts]
                byte_ends = np.cumsum(known.lengths[ids])
                # Characters that begin before each byte; all but continuation bytes begin one.
                begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
                before = np.repeat(begun[offsets[:-1]], np.diff(bounds))
                starts = begun[byte_ends - known.lengths[ids] + 1] - 1 - before
                columns = [batch.column(0).slice(first, len(offsets) - 1), lists(ids, bounds)]
                columns += [lists(starts, bounds), lists(begun[byte_ends] - before, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends"])

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, their ``bytes`` and the ``text`` that these spell.

    Where ids begin or end inside a character, the text has U+FFFD and the bytes are exact.
    """
    path = ranks_path(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(from_ranks(path).bytes, pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            taken = spelled.take(ids.flatten())
            ends = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
            bounds = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
            parts = [None, pa.py_buffer(ends[bounds].copy()), taken.buffers()[2]]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), parts).cast(pa.binary())
            try:
                text = data.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([b.decode("utf-8", "replace") for b in data.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, data, text], ["doc_id", "ids", "bytes", "text"])

    schema = "doc_id long, ids array<int>, bytes binary, text string"
    return encoded.select("doc_id", "ids").mapInArrow(rows, schema)


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the tokens of all stored documents, and of the bytes decoded from them."""
    decoded = decode(encode(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
