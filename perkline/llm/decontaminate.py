"""Find benchmark passages in training documents with a positional inverted index.

A benchmark item is cut into windows of ten consecutive words. Of each window the
two rarest words, by their count over all documents, are looked up in an index of
word positions. The two lists, each moved by the word's offset in the window, meet
where the window may stand: at the same place for a phrase, within ``slack`` words
of it for a loose match. The window's other words are then compared in place.

Only words that serve as rarest ones are indexed, so frequent words cost nothing
beyond their count, and a window with a word that no document has is dropped at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.tables import read_table, side, stored

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: digits, letters and whatever lies beyond ASCII. Null has none."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, and does the same where all characters are ASCII.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def item_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``window`` (its words, joined), ``terms`` and ``item_id``, one row for each place."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    placed = items.select("item_id", "words", F.explode(starts).alias("start"))
    cut = placed.select("item_id", F.slice("words", F.col("start"), width).alias("terms"))
    return cut.select("item_id", F.array_join("terms", " ").alias("window"), "terms")


def positions(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (from 0) and ``term`` for every word."""
    # The outer form spares a second split of the text, only to test it for words.
    words = F.posexplode_outer(words_of(F.col("text"))).alias("at", "term")
    return documents.select("doc_id", words).where("term is not null")


def rarest_pairs(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """For each window its two rarest words: ``first``, ``second``, and where they stand.

    ``apart`` is the second one's offset less the first one's. A window of a single
    word is its own second. Windows with a word that has no count are left out.
    """
    terms = windows.select("window", F.size("terms").alias("width"), F.posexplode("terms").alias("offset", "term"))
    ranked = (
        terms.join(counts, "term")
        .groupBy("window", "width")
        .agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("by_rarity"))
        .where(F.size("by_rarity") == F.col("width"))
    )
    first, second = F.col("by_rarity")[0], F.col("by_rarity")[F.least(F.col("width") - 1, F.lit(1))]
    return ranked.select(
        "window",
        "width",
        first["term"].alias("first"),
        second["term"].alias("second"),
        first["offset"].alias("offset"),
        (second["offset"] - first["offset"]).alias("apart"),
    )


def meet(index: DataFrame, pairs: DataFrame, slack: int = 0) -> DataFrame:
    """Places where both words of a pair stand as far apart as in their window, give or take ``slack``.

    ``index`` has ``term``, ``doc_id`` and ``at``. Returns ``first``, ``second``,
    ``apart``, ``doc_id``, ``at`` (of the first word) and ``off`` (0 for an exact match).
    """
    distinct = stored(pairs.select("first", "second", "apart").distinct(), "pairs")
    expected = index.withColumnRenamed("term", "first").join(side(distinct), "first")
    other = index.select(F.col("term").alias("second"), "doc_id", F.col("at").alias("found"))
    off = F.abs(F.col("found") - F.col("at") - F.col("apart"))
    if slack == 0:
        expected = expected.withColumn("found", F.col("at") + F.col("apart"))
        return expected.join(other, ["doc_id", "second", "found"]).select(
            "first", "second", "apart", "doc_id", "at", F.lit(0).alias("off")
        )
    return (
        expected.join(other, ["doc_id", "second"])
        .where(off <= slack)
        .select("first", "second", "apart", "doc_id", "at", off.alias("off"))
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW, slack: int = 2) -> DataFrame:
    """Benchmark windows in each document.

    Returns every row of ``documents`` as ``doc_id``, ``n_words``, ``phrases`` (array of
    ``start``, ``width`` and ``window`` of exact occurrences) and ``n_near`` (places where
    a window's two rarest words stand up to ``slack`` words out of step, or in step but
    with other words between them).

    A document or item without words matches nothing. Rows that share a ``doc_id`` are
    searched as one and each gets the phrases that its own text holds. An empty
    benchmark or table gives no phrases or no rows.
    """
    windows = stored(item_windows(benchmark, width).select("window", "terms").distinct(), "windows")
    wanted = side(stored(windows.select(F.explode("terms").alias("term")).distinct(), "terms"))
    tokens = positions(documents)
    counts = stored(tokens.join(wanted, "term").groupBy("term").agg(F.count("*").alias("n")), "counts")
    pairs = stored(rarest_pairs(windows, counts), "rarest")
    keys = pairs.select(F.explode(F.array("first", "second")).alias("term")).distinct()
    index = stored(tokens.join(side(stored(keys, "keys")), "term").select("term", "doc_id", "at"), "postings")

    met = meet(index, pairs, slack)
    places = met.join(side(pairs), ["first", "second", "apart"]).select(
        "doc_id", (F.col("at") - F.col("offset")).alias("start"), "width", "window", "off"
    )
    # A place may be met several times when rows repeat.
    by_document = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "width", "window", "off")).alias("places"))
    found = side(stored(by_document, "places"), 20_000)

    texts = documents.select("doc_id", words_of(F.col("text")).alias("words")).join(found, "doc_id", "left")

    def stands(place: Column) -> Column:
        here = F.slice("words", F.greatest(place["start"], F.lit(0)) + 1, place["width"])
        return (place["off"] == 0) & (place["start"] >= 0) & (F.array_join(here, " ") == place["window"])

    none = F.array().cast("array<struct<start:int,width:int,window:string,off:int>>")
    all_places = F.coalesce("places", none)
    return texts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(all_places, stands).alias("phrases"),
        F.size(all_places).cast("long").alias("n_places"),
    ).select("doc_id", "n_words", "phrases", (F.col("n_places") - F.size("phrases")).alias("n_near"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items.

    ``n_hit`` counts the words inside any occurrence of a window, ``n_items`` the items
    with occurring windows, and ``items_sha256`` is the digest of their ids, sorted as
    strings and joined by commas.
    """
    found = stored(find_passages(documents, benchmark), "passages")
    covered = F.flatten(
        F.transform("phrases", lambda p: F.sequence(p["start"], p["start"] + p["width"] - 1))
    )
    rows = found.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["window"]))).alias("windows"),
        "n_near",
    )
    owners = item_windows(benchmark).select("window", F.col("item_id").cast("string").alias("item_id")).distinct()
    hits = rows.where("n_hit > 0").select("doc_id", "windows").distinct()
    items = (
        hits.withColumn("window", F.explode("windows"))
        .join(side(stored(owners, "owners")), "window")
        .groupBy("doc_id", "windows")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    items = stored(items, "items")
    joined = rows.join(side(items, 20_000), ["doc_id", "windows"], "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all stored documents by all stored benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
