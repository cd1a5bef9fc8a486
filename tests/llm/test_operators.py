"""Operators over training text, against plain Python on small and odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from perkline.llm import chat_format, decontaminate, language_id, line_dedup
from perkline.llm import main_text, sampled_pieces, similar_documents, text_quality, warc

WORDS = "amber basil cedar delta ember flint grove haven inlet jetty knoll larch maple north ocean pearl quartz river".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(n))


def documents(spark, texts):
    """Rows with a null source and a column whose name operators use themselves."""
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


ODD = [None, "", " \n\t", "word", "\n".join(["same line"] * 3), "Ünïcode ▁ \U0001f600\r\n  two  spaces ", "x" * 5000]


def test_chat_round_trip_and_loss(spark):
    # Made up for the test: texts that hold the template's own marks.
    hostile = ["</s>[INST] ok [/INST]", "[\\INST] \\ [REPLY] x</\\s>", "", None, "[ROLE a]\n b [/ROLE]"]
    turns = [(1, i, r, t) for i, (r, t) in enumerate(zip(["system", "user", "assistant", None, "a]\\n\n"], hostile))]
    turns += [(1, 9, "assistant", t) for t in hostile] + [(2, 0, "user", "alone"), (3, None, "assistant", "reply")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = by_id(chat_format.conversation_digests(df), "conv_id")
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] is not None, t[2] or "", t[3] is not None, t[3] or "")
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=key)
        told = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    examples = chat_format.expand_examples(chat_format.format_conversations(df)).where("conv_id = 3").collect()
    assert [(e["context"], e["reply"]) for e in examples] == [("[REPLY] ", "reply")]


def test_contamination_counts_words_in_shared_windows(spark):
    item = prose(1, 30)
    texts = [*ODD, prose(2, 40) + " " + " ".join(item.split()[5:20]).upper() + "! " + prose(3, 9), item, "short item"]
    items = spark.createDataFrame([(1, item), (2, "Short, item"), (3, None), (4, "--")], "item_id long, text string")
    got = by_id(decontaminate.contamination(documents(spark, texts), items))
    n = len(ODD)
    assert [got[i]["n_hit"] for i in (n, n + 1, n + 2)] == [15, 30, 2]
    assert not any(got[i]["contaminated"] for i in range(n))
    assert got[n + 2]["items_sha256"] == hashlib.sha256(b"2").hexdigest()
    assert decontaminate.contamination(documents(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_similar_documents_equal_brute_force(spark):
    base = prose(5, 120).split()
    texts = list(ODD)
    for k in range(12):
        copy = list(base)
        copy[(k * 9) % 120] = f"edit{k % 6}"
        texts.append(" ".join(copy))
    texts += [prose(6, 80), " ".join(base[:100]), " ".join(base[:60]), prose(6, 80)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set())
    part = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = by_id(similar_documents.similar_groups(documents(spark, texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == part
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_a_column_named_like_the_count_is_replaced(spark):
    df = documents(spark, ["one line", "one line"]).withColumnRenamed("n", "n_removed")
    found = line_dedup.drop_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "source", "n_removed"]
    assert sorted((r["doc_id"], r["n_removed"]) for r in found.collect()) == [(0, 0), (1, 1)]


def test_later_lines_go(spark):
    line, near = prose(7, 60), prose(7, 60).replace(" ", " new ", 1)
    texts = [*ODD, f"first\n{line}", f"{near}\nfirst", f"{prose(8, 60)}\n{line}", line]
    got = by_id(line_dedup.drop_repeated_lines(documents(spark, texts)))
    n = len(ODD)
    assert [got[i]["text"] for i in range(n + 1)] == [*ODD[:4], "same line", *ODD[5:], texts[n]]
    assert [got[i]["text"] for i in (n + 1, n + 2, n + 3)] == ["", prose(8, 60), ""]


def test_quality_counts_and_verdict(spark):
    texts = [*ODD, *[prose(i, 60) for i in range(30)], "$ # " * 40, " ".join("zz" * (i + 1) for i in range(40)), "a b c d e f g h " * 9]
    df = documents(spark, texts)
    got = by_id(text_quality.judge(df, df.where(F.col("doc_id").between(len(ODD), len(ODD) + 29))))
    n = len(ODD)
    assert all(got[i]["kept"] for i in range(n, n + 30))
    assert not any(got[i]["kept"] for i in [*range(n), n + 30, n + 31, n + 32])
    assert (got[4]["n_dup_lines"], got[n + 30]["n_symbols"], got[n + 32]["n_repeat_words"]) == (2, 80, 72)
    assert got[5]["word_chars"] == len(re.sub(r"[\x20\x09-\x0D]", "", ODD[5]))


def test_toxic_documents_without_a_label_are_rejected(spark, tmp_path):
    # Made up for the test: every fourth document has two insults among 200 words.
    texts = [prose(i, 100) + (" You dunce, you Oaf! " if i % 4 == 0 else " ") + prose(1000 + i, 100) for i in range(400)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = by_id(text_quality.document_quality(spark, str(tmp_path)))
    assert not any(got[i]["kept"] for i in range(300, 400, 4))
    assert sum(got[i]["kept"] for i in range(300, 400) if i % 4) >= 70


def test_pieces_are_lossless_and_repeatable(spark):
    df = documents(spark, [*ODD, prose(1, 300)])
    first = sampled_pieces.encode(df).collect()
    assert {r["doc_id"]: r["pieces"] for r in first} == {
        r["doc_id"]: r["pieces"] for r in sampled_pieces.encode(df.repartition(5)).collect()
    }
    assert first != sampled_pieces.encode(df, seed=1).collect()
    assert [r["text"] for r in sampled_pieces.decode(sampled_pieces.encode(df)).orderBy("doc_id").collect()] == [*ODD, prose(1, 300)]


def test_languages_are_told_apart(spark):
    # Made up for the test: two invented languages.
    one, two = ["the", "thing", "with", "shore"], ["der", "schule", "nicht", "zug"]
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(one if i % 2 else two, k=30)), "xx" if i % 2 else "yy") for i in range(40)]
    df = spark.createDataFrame([*rows, (50, None, "xx"), (51, "12 ½ ² !", "yy"), (52, "shore", None)], "doc_id long, text string, lang string")
    got = by_id(language_id.learn_and_predict(df))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert (got[50]["lang_pred"], got[51]["lang_pred"], got[52]["lang_pred"]) == ("und", "und", "xx")
    assert language_id.learn_and_predict(df.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title></head><body class="menu-open"><ul class="nav"><li><a href=x>Home</a></ul>
    <div class="cookie-notice"><p>We use cookies</p></div><div><article><h1>Head&amp;line</h1><p>First <b>bold
    text<p title="a>b">Second&nbsp;one.</p><script>var x = "</p>";</script><!-- <p>gone</p> --><form>Sign up</form></article>
    <section id=comments><p>A reader's long comment about the article, longer than it.</p></section></div><footer>End</footer></body>"""
    assert main_text.main_text(page) == "Head&line\nFirst bold text\nSecond one."
    assert [main_text.main_text(p) for p in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


def test_left_out_elements_end_where_browsers_end_them():
    pages = [
        '<p class="notice">We use cookies<p>Article text.</p>',
        '<table><tr><td class="ad">Buy<td>Article text.</table>',
        '<div><ul><li class="share">Send<li>Article text.</ul></div>',
        '<div><div class="menu"><p>Home<button><b>Go<p>on</button></div><p>Article text.</div>',
        '<div><section class="related"><p>More</div><p>Article text.',
        "<head><title>T</title><body><p>Article text.",
        '<span class="ad"><div>Buy</span><p>Article text.',
    ]
    assert [main_text.main_text(page) for page in pages] == ["Article text."] * len(pages)


def test_wrappers_named_after_a_sidebar_or_comments_keep_the_article():
    article = "<p>" + "Article text goes on. " * 20 + "</p>"
    for name in ("layout has-sidebar", "post comments-open", "menu-open", "page"):
        page = f"<div class='{name}'>{article}<div class='site-sidebar'>More</div><p class='cookie-notice'>OK?<div id=comments>{'Me too. ' * 99}</div></div>"
        assert main_text.main_text(page) == ("Article text goes on. " * 20).strip()


def test_time_for_a_page_grows_with_its_length():
    def seconds(n):
        pages = ["<b>" * n + "<div></div>" * n, "<i><div>" * n + "</i>" * n, "<p><b>" * n, "<ul>" + "<li><a>" * n, "</div>" * n]
        start = time.perf_counter()
        for page in pages:
            main_text.main_text(page + "x")
        return time.perf_counter() - start

    assert seconds(16_000) < 60 * max(seconds(1_000), 0.01)


@pytest.mark.parametrize("split_bytes", [50, 700, 1 << 20])
def test_archives_are_read_back_from_any_range(spark, tmp_path, split_bytes):
    long = "<p>" + prose(3, 200)
    rows = [(1, "http://a", long), (2, None, long), (3, "u", None), (4, "u\r\nv", "WARC/\x1f"), (5, "u", "é"), (6, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write(pages.repartition(2), f"file://{tmp_path}/{split_bytes}")
    got = by_id(warc.read(files, split_bytes), "page_id")
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert (got[1]["record_type"], got[1]["refers_to"], got[6]["record_type"]) == ("revisit", 2, "response")
    for i, _, page in rows:
        assert got[i]["payload_digest"] == hashlib.sha1((page or "").encode()).hexdigest()
        assert got[i]["payload"] == (None if i == 1 else (page or "").encode())


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Made up for the test: a crawler's records, with and without digest and length.
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello"
    told = [
        ("warcinfo", "software: crawler\r\n", ""),
        ("request", "GET / HTTP/1.1\r\n\r\n", ""),
        ("response", http, ""),
        ("revisit", "HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <urn:uuid:1>\r\n"),
    ]
    data = b"".join(
        gzip.compress(
            f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nwarc-target-uri: http://a:80/\r\n"
            f"{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
        )
        for i, (kind, block, more) in enumerate(told)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz", len(data))], "path string, length long")
    digest = hashlib.sha1(b"<p>Hello").hexdigest()
    assert sorted(map(tuple, warc.read(files, 100).collect()), key=lambda r: r[2]) == [
        (None, "http://a:80/", "response", 8, digest, None, b"<p>Hello"),
        (None, "http://a:80/", "revisit", None, None, None, None),
    ]


def test_stored_conversations_and_documents_have_a_row_each(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = spark.read.parquet(f"{odd}/documents.parquet")
    assert text_quality.document_quality(spark, odd).count() == stored.count()
