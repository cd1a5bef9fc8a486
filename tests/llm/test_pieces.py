"""Piece lattices against a plain search through every segmentation."""

import numpy as np

from perkline.llm import language_id
from perkline.llm.pieces import Lattice, model_path, vocabulary
from perkline.llm.sampled_pieces import parted


def segmentations(word, pieces, other):
    """All ways to cut ``word``; a character without a piece of its own may stand alone."""
    if not word:
        return [[]]
    ways = []
    for end in range(1, len(word) + 1):
        piece = pieces.get(word[:end], other if end == 1 else None)
        if piece is not None:
            ways += [[piece, *rest] for rest in segmentations(word[end:], pieces, other)]
    return ways


def test_sums_equal_those_over_all_segmentations():
    known = vocabulary(model_path(None))
    pieces = {text.decode().replace(" ", "▁"): i for i, text in enumerate(known.bytes) if text and i not in known.byte_ids}
    words = ["▁hello", "x", "▁▁▁", "\0a", "日本", "\n", "🎉é", "▁nations"]
    weights = np.random.default_rng(1).random((known.size + 1, 2))
    lattice = Lattice(words, known)
    expected = [sum(np.prod(weights[way], axis=0) for way in segmentations(w, pieces, known.size)) for w in words]
    np.testing.assert_allclose(lattice.forward(weights)[lattice.last], expected)
    np.testing.assert_allclose(lattice.backward(weights)[lattice.first[:-1]], expected)


def test_no_words_have_no_edges():
    assert len(Lattice([], vocabulary(model_path(None))).starts) == 0


def test_long_chunks_are_cut_only_where_no_piece_crosses():
    known = vocabulary(model_path(None))
    text = "abc日本語。xyz\n" * 9 + "x" * 50
    parts = parted(text, known)
    assert "".join(parts) == text and parts[-1].endswith("x" * 50)
    ends = np.cumsum([len(p) for p in parts])[:-1]
    spelled = [piece.decode("utf-8", "replace").replace(" ", "▁") for piece in known.bytes]
    assert not any(text[k - 1 : k + 1] in piece for k in ends for piece in spelled)


def test_sums_over_long_words_stay_in_range():
    known = vocabulary(model_path(None))
    weights = np.full((known.size + 1, 1), 1e-4)
    word = "x" * 70
    lattice = Lattice([word, "xy", word[:33]], known)
    sums = np.log(lattice.forward(weights)[lattice.last][:, 0]) + lattice.levels[lattice.last]
    pieces = {len(piece) for piece in known.bytes if piece and not piece.strip(b"x")}
    ways = [0.0]
    for end in range(1, 71):
        ways.append(np.logaddexp.reduce([ways[end - n] + np.log(1e-4) for n in pieces if n <= end]))
    np.testing.assert_allclose(sums[[0, 2]], [ways[70], ways[33]])


def test_language_scores_of_many_words_hold_few_lattices_at_once(monkeypatch):
    path = model_path(None)
    chances = np.random.default_rng(1).random((vocabulary(path).size + 1, 3))
    model = language_id.Model(["a", "b", "c"], chances / chances.sum(axis=0), path)
    # Made-up words, one of them longer than a part.
    words = [f"w{'abcdefghij'[i % 10] * (i % 7)}ord" for i in range(3_000)] + ["x" * 2_500, "end"]
    whole = language_id.word_logs(words, model)
    sizes, build = [], language_id.lattice_of
    monkeypatch.setattr(language_id, "LATTICE_CHARACTERS", 1_000)
    monkeypatch.setattr(language_id, "lattice_of", lambda ws, p: sizes.append(sum(map(len, ws))) or build(ws, p))
    assert np.array_equal(language_id.word_logs(words, model), whole)
    assert len(sizes) > 15 and sorted(sizes)[-2] <= 1_010
