"""Byte-level tokens and their alignment with pieces, against the tokenizers' own results."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from perkline.llm import byte_pieces, token_alignment
from perkline.llm.pieces import model_path

# Made up for the test: white space of all kinds around words, control strings, split characters.
TEXTS = [
    None, "", " ", "  ", "a  b", "a\n  b", "a \n b", " \n", "x ", "　 a  b", "café à", "\nb", "a\n",
    "<|endoftext|> </s> <s>", "日本語。日本" * 30_000, "a" * 3000, "it's  'seven' 12 ½", "\U0001f600‍ x\x00y",
    "a literal ▁ mark", " same words again", "same words again", "same words again", "صباح الخير добрый день",
]


@pytest.fixture(scope="module")
def documents(spark):
    # A column of the same name as one of the results must not get in the way.
    rows = [(i, text, None, 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int").repartition(3)


def rank_encoding():
    with open(byte_pieces.ranks_path(None), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=byte_pieces.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_places_and_decoded_texts(spark, documents):
    encoding = rank_encoding()
    encoded = byte_pieces.encode(documents)
    found = {r["doc_id"]: r for r in encoded.collect()}
    for i, text in enumerate(TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert found[i]["ids"] == ids
        if len(text or "") < 5000:
            # A token's characters are those that its bytes reach into.
            owner = [place for place, c in enumerate(text or "") for _ in c.encode()]
            ends = [0]
            for token in ids:
                ends.append(ends[-1] + len(encoding.decode_single_token_bytes(token)))
            assert found[i]["starts"] == [owner[a] for a in ends[:-1]]
            assert found[i]["ends"] == [owner[b - 1] + 1 for b in ends[1:]]
    decoded = {r["doc_id"]: r for r in byte_pieces.decode(encoded).collect()}
    assert [decoded[i]["text"] for i in range(len(TEXTS))] == [text or "" for text in TEXTS]
    assert [bytes(decoded[i]["bytes"]) for i in range(len(TEXTS))] == [(text or "").encode() for text in TEXTS]


def test_ids_that_split_a_character_decode_to_its_bytes(spark):
    ids = rank_encoding().encode_ordinary("\U0001f600")
    assert len(ids) > 1
    parts = spark.createDataFrame([(1, ids[:1]), (2, ids[1:]), (3, None)], "doc_id long, ids array<int>")
    first, rest, none = byte_pieces.decode(parts).orderBy("doc_id").collect()
    assert bytes(first["bytes"]) + bytes(rest["bytes"]) == "\U0001f600".encode()
    assert "�" in first["text"] and none["text"] == ""


def aligned_by_hand(texts):
    """Counts, scores and groups of each text, found token by token."""
    a_model = Tokenizer.from_file(token_alignment.byte_model_path(None))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=model_path(None))
    known = {c: b for b, c in enumerate(byte_pieces.byte_characters())}

    def b_bytes(i):
        return bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    told, holders = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_spelled, b_spelled = [bytes(known[c] for c in a_model.id_to_token(i)) for i in a], [b_bytes(i) for i in b]
        if b"".join(b_spelled) != b"".join(a_spelled):
            a = b = a_spelled = b_spelled = []
        links, groups, i, j, a_end, b_end, group = [], [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if not group[0]:
                group = ([a[i]], [b[j]])
                a_end, b_end = a_end + len(a_spelled[i]), b_end + len(b_spelled[j])
            links.append((a[i], b[j]))
            if a_end == b_end:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                i, j, group = i + 1, j + 1, ([], [])
            elif a_end < b_end:
                i += 1
                a_end += len(a_spelled[i])
                group[0].append(a[i])
            else:
                j += 1
                b_end += len(b_spelled[j])
                group[1].append(b[j])
        holders.update(set(links))
        told.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in told
    ]


def test_alignment_equals_one_made_token_by_token(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    expected = aligned_by_hand(TEXTS)
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert expected[TEXTS.index("a literal ▁ mark")] == (0, 0, 0, 0, 0, 0, "")


def test_stored_documents_align(spark, tmp_path):
    stored = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = spark.read.parquet(f"{stored}/documents.parquet").select("doc_id", "text").toPandas()
    found = token_alignment.aligned_documents(spark, stored).toPandas()
    own = sorted(zip(texts["doc_id"], aligned_by_hand(texts["text"])))
    assert sorted((r[0], tuple(r[1:])) for r in found.itertuples(index=False)) == own


def test_no_documents_have_no_tokens(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pieces.byte_encoded_documents(spark, str(tmp_path)).count() == 0
    assert token_alignment.aligned_documents(spark, str(tmp_path)).count() == 0
