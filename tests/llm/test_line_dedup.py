"""Repeated lines against a comparison of every line with all lines before it."""

import random
from collections import Counter

import pytest

from perkline.llm import line_dedup, similar_sets


def shingles(line: str) -> frozenset:
    words = [w for w in line.lower().split(" ") if w]
    if not any(c.isalnum() for c in line):
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4)) or frozenset([line])


def compared_with_all(texts: list[str | None]) -> set[tuple[int, int]]:
    earlier, gone = [], set()
    for doc_id, text in enumerate(texts):
        for place, line in enumerate((text or "").split("\n")):
            own = shingles(line)
            if any(5 * len(own & other) >= 4 * len(own | other) for other in earlier if own):
                gone.add((doc_id, place))
            earlier.append(own)
    return gone


def made_up_texts(seed: int) -> list[str | None]:
    """Invented lines: new ones, edited and exact copies, and new ones around a shared passage."""
    draw = random.Random(seed)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, lines = words(40), [words(30)]
    for _ in range(240):
        kind = draw.random()
        line = list(draw.choice(lines))
        if kind < 0.3:
            line = words(draw.randrange(1, 60)) if kind > 0.1 else [f"w{draw.randrange(9)}"] * draw.randrange(1, 7)
        elif kind < 0.5:
            line = words(draw.randrange(5, 30)) + passage + words(draw.randrange(5, 30))
        else:
            for _ in range(draw.randrange(0, 3)):
                line[draw.randrange(len(line))] = words(1)[0]
        lines.append(line)
    texts = ["\n".join(" ".join(x) for x in lines[i : i + 3]) for i in range(0, len(lines), 3)]
    return [None, "", "\n\n", *texts]


@pytest.mark.parametrize("crowded", [3, 100])
def test_no_repeated_line_is_missed(spark, monkeypatch, crowded):
    monkeypatch.setattr(similar_sets, "CROWDED", crowded)
    texts = made_up_texts(crowded)
    gone = compared_with_all(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(rows).collect()}
    for doc_id, text in enumerate(texts):
        left = None if text is None else "\n".join(x for at, x in enumerate(text.split("\n")) if (doc_id, at) not in gone)
        assert got[doc_id] == (left, sum(d == doc_id for d, _ in gone))
    assert len(got) == len(texts)


def test_rows_without_or_with_the_same_id(spark):
    # Made up for the test: repeated rows, rows without an id and columns with names that the operator uses.
    line = "a line that stands in more than one of these rows"
    rows = [(None, line, 7, 1), (None, None, 7, 1), (3, line + "\nown words here", 7, 1), (4, "twice\ntwice", 7, 1), (4, "twice\ntwice", 7, 1)]
    made = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, line int")
    got = Counter((r["doc_id"], r["text"], r["line"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(made).collect())
    assert got == {(None, line, 1, 0): 1, (None, None, 1, 0): 1, (3, "own words here", 1, 1): 1, (4, "twice", 1, 1): 2}


def test_an_empty_table_stays_empty(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_without_spaces_are_compared_by_characters(spark):
    # Made up for the test: Japanese and Thai lines, each repeated with one character more.
    lines = ["私たちは毎朝早く起きて近くの公園まで歩いて行きます", "ทุกเช้าเราตื่นแต่เช้าแล้วเดินไปที่สวนสาธารณะใกล้บ้าน"]
    rows = [(0, "\n".join(lines)), (1, "\n".join(line + line[0] for line in lines)), (2, "東京\n---"), (3, "東京\n---")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [rows[0][1], "", "東京\n---", "---"]
