"""The pieces of a public SentencePiece vocabulary and the lattices they span over words.

A lattice has a node before each character and one at the end. An edge is a piece that
fits between two nodes. A character that no piece covers gets an edge of its own.
Sums over all segmentations then run over whole arrays, all words at once, from one
text position to the next.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import sentencepiece

MODEL = "piece_bpe_32k.model"
#: Sums over long words would leave the range of floating point; they are scaled every so many characters.
SCALED = 32


def model_path(path: str | None) -> str:
    """``path``, or the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Vocabulary:
    """Pieces as a tree of characters, the ids of single bytes, and each piece's bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes = [b""] * self.size
        ids: dict[str, int] = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                ids[piece] = i
                self.bytes[i] = piece.replace("▁", " ").encode()
        self.neighbours = {piece[k : k + 2] for piece in ids for k in range(len(piece) - 1)}
        self._plant(ids)

    def uncrossed(self, text: str) -> list[int]:
        """Places in ``text`` between two characters that no piece has side by side."""
        return [k for k in range(1, len(text)) if text[k - 1 : k + 1] not in self.neighbours]

    def _plant(self, ids: dict[str, int]) -> None:
        """Number the beginnings of all pieces, shorter ones first, from 1 on; 0 is the empty one.

        ``steps[k]`` joins the number of a beginning and the character that makes it
        beginning ``k + 1``; it is sorted. ``piece_at`` has a beginning's piece, or -1.
        """
        codes, first = code_points(list(ids))
        pieces, lengths = np.array(list(ids.values())), np.diff(first)
        at, steps, piece_at = np.zeros(len(ids), np.int64), [], [np.array([-1])]
        count = 0
        for depth in range(lengths.max()):
            longer = np.flatnonzero(lengths > depth)
            found, which = np.unique(step(at[longer], codes[first[longer] + depth]), return_inverse=True)
            at[longer] = which + count + 1
            whole = lengths[longer] == depth + 1
            here = np.full(len(found), -1)
            here[which[whole]] = pieces[longer[whole]]
            steps.append(found)
            piece_at.append(here)
            count += len(found)
        self.steps, self.piece_at = np.concatenate(steps), np.concatenate(piece_at).astype(np.int32)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in one array, and where each text begins in it (and the last ends)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return codes, np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])


def step(beginnings: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return beginnings << 21 | characters


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Lattice:
    """Edges of many words, in the order of their ends within each word.

    Word ``w`` has the nodes ``first[w]`` to ``first[w + 1] - 1``. An edge that stands
    for an uncovered character has the vocabulary's size as its piece.
    """

    def __init__(self, words: list[str], known: Vocabulary):
        codes, begins = code_points(words)
        lengths = np.diff(begins)
        word = np.repeat(np.arange(len(words)), lengths)
        left = begins[1:][word] - np.arange(len(codes))
        covered = np.zeros(len(codes), bool)
        # From every character at once, follow the pieces' beginnings one character further.
        open_at, beginning, found, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), [], 0
        while len(open_at):
            wanted = step(beginning, codes[open_at + length])
            place = np.minimum(np.searchsorted(known.steps, wanted), len(known.steps) - 1)
            known_step = known.steps[place] == wanted
            open_at, beginning = open_at[known_step], place[known_step] + 1
            length += 1
            piece = known.piece_at[beginning]
            whole = piece >= 0
            found.append((open_at[whole], piece[whole], length))
            if length == 1:
                covered[open_at[whole]] = True
            more = left[open_at] > length
            open_at, beginning = open_at[more], beginning[more]
        bare = np.flatnonzero(~covered)
        found.insert(0, (bare, np.full(len(bare), known.size, np.int32), 1))
        # Longer pieces first, so that edges with one end are in the order of their starts.
        found.reverse()
        starts = np.concatenate([at for at, _, _ in found])
        ends = starts + np.repeat([n for _, _, n in found], [len(at) for at, _, _ in found])
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        # A word has one node more than characters.
        self.starts, self.ends = ((x + word[starts]).astype(np.int32) for x in (starts, ends))
        self.pieces = np.concatenate([piece for _, piece, _ in found])[order]
        self.places = (ends - begins[word[starts]]).astype(np.int32)
        self.first = (begins + np.arange(len(begins))).astype(np.int32)
        self.nodes = int(self.first[-1])
        self.last = self.first[1:] - 1

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """For each node the sum, over all ways to it, of the product of ``weights[piece]`` (one column per model).

        The true sum is ``exp(levels)`` times as much; only nodes after ``SCALED`` characters have a level.
        """
        sums = np.zeros((self.nodes, weights.shape[1]))
        sums[self.first[:-1]] = 1
        self.levels = np.zeros(self.nodes)
        by_place = np.argsort(self.places, kind="stable")
        for edges in np.split(by_place, np.flatnonzero(np.diff(self.places[by_place])) + 1):
            if not len(edges):
                continue
            place, ends = int(self.places[edges[0]]), self.ends[edges]
            if place > SCALED:
                self.levels[ends] = self.levels[ends - ((place - 1) % SCALED + 1)]
            self._gather(sums, edges, self.ends, self.starts, weights, place > SCALED)
            if place % SCALED == 0:
                nodes = np.unique(ends)
                top = sums[nodes].max(axis=1)
                sums[nodes] /= top[:, None]
                self.levels[nodes] += np.log(top)
        return sums

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """The same sums, without levels, over all ways from each node to its word's end; for words of a few dozen characters."""
        sums = np.zeros((self.nodes, weights.shape[1]))
        sums[self.last] = 1
        begins = self.places - (self.ends - self.starts)
        by_place = np.lexsort([self.starts, -begins])
        for edges in np.split(by_place, np.flatnonzero(np.diff(begins[by_place])) + 1):
            if len(edges):
                self._gather(sums, edges, self.starts, self.ends, weights)
        return sums

    def _gather(self, sums, edges, to, source, weights, scaled=False) -> None:
        """Add up, at each node in ``to``, what ``edges`` bring; edges of a node are neighbours."""
        nodes = to[edges]
        heads = np.flatnonzero(np.diff(nodes, prepend=-1))
        brought = sums[source[edges]] * weights[self.pieces[edges]]
        if scaled:
            brought *= np.exp(self.levels[source[edges]] - self.levels[nodes])[:, None]
        sums[nodes[heads]] = np.add.reduceat(brought, heads, axis=0)
