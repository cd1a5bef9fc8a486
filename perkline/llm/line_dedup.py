"""Remove lines that repeat an earlier line of any document, exactly or nearly.

Equal lines are found by a hash of their text, and only the first of them is indexed. A line is compared by the set of its five-word shingles, where each character of a script
that is written without spaces counts as a word. Its shingles are put in a
common order, frequent ones last, and only the first ones are indexed; entries of one list
are filtered by length and position; what is left is compared in full, and a line goes
when it is similar (Jaccard 0.8 or more) to a line with a smaller (``doc_id``, place).

Lines of fewer than five words go only when an earlier line is exactly the same. Lines
without a letter or digit always stay: they are rules, brackets and list marks. A null text stays null. A text of which all lines go
becomes empty. Rows that share a ``doc_id`` are one document; of its copies the lines
stay or go together. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm import similar_sets as ss
from perkline.llm.tables import read_table, side, stored

WIDTH, PERCENT = 5, 80
WORD = r"[\p{L}\p{N}]"
#: Stands for a missing ``doc_id``.
FIRST_ID = -(1 << 63)
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: The first of them is U+0E01. One range is far quicker to search for than scripts are.
MAYBE_UNSPACED = r"[\x{0E00}-\x{10FFFF}]"


def words_of(line: Column) -> Column:
    """Words in lower case; characters of unspaced scripts stand alone."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(MAYBE_UNSPACED) & line.rlike(UNSPACED)
    parted = F.when(unspaced, F.regexp_replace(line, f"({UNSPACED})", " $1 ")).otherwise(line)
    return F.array_remove(F.split(F.lower(parted), " "), "")


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (its place), ``part`` (its text) and ``same`` (a hash of that) of lines with a letter or digit."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "part"))
    return lines.where(F.col("part").rlike(WORD)).withColumn("same", F.xxhash64("part"))


def line_hashes(documents: DataFrame, width: int = WIDTH, keys: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``line``, ``same`` and ``hashes`` of the shingles of every line with a word, or of those in ``keys``; a short line is one shingle."""
    if keys is not None:
        documents = documents.join(side(stored(keys.select("doc_id").distinct(), "wanted")), "doc_id", "left_semi")
    lines = text_lines(documents)
    if keys is not None:
        lines = lines.join(side(keys, 1_000_000), ss.KEYS, "left_semi")
    words = lines.select("doc_id", "line", "part", "same", words_of(F.col("part")).alias("words"))
    # No word holds a space, so the shingle of a short line is like no other line's.
    whole = F.array_repeat(F.concat(F.lit(" "), "part"), width)
    enough = F.when(F.size("words") >= width, F.col("words")).otherwise(whole)
    return ss.shingle_hashes(words.withColumn("words", enough).drop("part"), width)


def first_of_each(sets: DataFrame) -> DataFrame:
    """Of equal lines the first one, by (``doc_id``, place)."""
    first = F.min(F.struct(*ss.KEYS, "n", "tokens")).alias("first")
    return sets.groupBy("same").agg(first).select("first.*", "same")


def entries_of(sets: DataFrame) -> DataFrame:
    """One row for each token that the index lists for a line."""
    return sets.select(*ss.KEYS, "n", F.posexplode_outer("tokens").alias("at", "token")).where("token is not null")


def rarest_first(sets: DataFrame, sets_of, percent: int) -> DataFrame:
    """``sets`` with index prefixes for an order in which frequent tokens come last.

    Lines that meet in crowded lists are counted in full, and their commonest tokens go
    to the end of the order. That changes the prefix of lines that list such a token; all
    others keep theirs.
    """
    entries = entries_of(sets)
    crowded = entries.groupBy("token").count().where(F.col("count") > ss.CROWDED)
    crowded = stored(crowded.select("token"), "crowded")
    if crowded.isEmpty():
        return sets
    met = stored(entries.join(side(crowded), "token", "left_semi").select(*ss.KEYS).distinct(), "met")
    counts = ss.repeated_tokens(sets_of(met).select(F.explode_outer("tokens").alias("token")))
    top = counts.where(F.col("count") > ss.CROWDED).orderBy(F.desc("count"), "token").limit(ss.MOST_FREQUENT)
    frequent = [r["token"] for r in top.collect()]
    if not frequent:
        return sets
    lists_one = F.exists("tokens", lambda t: t.isin(*frequent))
    late = stored(sets.where(lists_one).select(*ss.KEYS, "same"), "late")
    whole = sets_of(late.select(*ss.KEYS)).withColumnRenamed("tokens", "hashes")
    # Rows that share a doc_id may have other lines at the same places.
    moved = ss.prefixes(ss.ordered_sets(whole, frequent), percent).join(side(late), [*ss.KEYS, "same"], "left_semi")
    return stored(sets.where(~lists_one).unionByName(moved), "ordered")


def shared_entries(sets: DataFrame) -> DataFrame:
    """Index entries of tokens that several lines list, each with ``first_doc``, the smallest ``doc_id`` of its list."""
    entries = entries_of(sets)
    lists = entries.groupBy("token").agg(F.count("*").alias("listed"), F.min("doc_id").alias("first_doc"))
    # As a merge join at every size: both sides grow with the text.
    shared = entries.join(lists.where("listed > 1").drop("listed").hint("merge"), "token")
    return stored(shared, "shared").withColumn("same", F.xxhash64(*ss.KEYS))


def kept_lines(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``line`` and ``same`` of the lines with a word that are not similar to an earlier one."""

    def sets_of(keys: DataFrame) -> DataFrame:
        return ss.ordered_sets(line_hashes(documents, width, keys))

    sets = ss.prefixes(ss.ordered_sets(line_hashes(documents, width)), percent)
    sets = stored(first_of_each(sets), "lines")
    entries = shared_entries(rarest_first(sets, sets_of, percent))

    # Every line is compared with the one that heads most of its lists.
    entry = F.struct(*ss.KEYS, "n", "at", "same")
    heads = entries.where(F.col("doc_id") == F.col("first_doc")).groupBy("token").agg(F.min(entry).alias("first"))
    met = ss.first_pairs(entries.join(heads.hint("merge"), "token"), percent)
    met = met.groupBy("b").agg(F.max(F.struct("lists", "a")).alias("best")).select("best.a", "b")
    later = lambda found: found.where(ss.similar(percent)).select("b.doc_id", "b.line").distinct()
    gone = stored(later(ss.overlaps(ss.sharing_enough(met, entries, percent), sets_of)), "gone")

    # Lines that are unlike the one they were compared with may be like another one before them.
    open_rows = entries.join(side(gone), ss.KEYS, "left_anti").select("token", entry.alias("b"))
    a, b = F.col("a"), F.col("b")
    earlier = F.struct(a["doc_id"], a["line"]) < F.struct(b["doc_id"], b["line"])
    pairs = open_rows.join(entries.select("token", entry.alias("a")), "token").where(earlier & ss.may_match(a, b, percent))
    short = lambda s: F.struct(*[s[k] for k in (*ss.KEYS, "n", "same")])
    pairs = ss.meeting_enough(pairs.select(short(a).alias("a"), short(b).alias("b")), percent)
    if not pairs.isEmpty():
        gone = stored(gone.unionByName(later(ss.overlaps(pairs, sets_of))), "gone")
    return sets.select(*ss.KEYS, "same").join(side(gone), ss.KEYS, "left_anti")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and ``n_removed``, how many went.

    Rows without a ``doc_id`` count as one document before all others. A column that is
    already called ``n_removed`` is replaced.
    """
    columns = [c for c in documents.columns if c != "n_removed"]
    known = F.coalesce("doc_id", F.lit(FIRST_ID))
    kept = kept_lines(documents.select(known.alias("doc_id"), "text"))
    kept = kept.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.xxhash64("line", "same")).alias("_kept"))
    rows = documents.select(*columns, known.alias("_id")).join(kept.hint("merge"), "_id", "left")
    stays = lambda line, at: ~line.rlike(WORD) | F.coalesce(F.array_contains("_kept", F.xxhash64(at, F.xxhash64(line))), F.lit(False))
    rows = rows.withColumn("_lines", F.split("text", "\n")).withColumn("_left", F.filter("_lines", stays))
    removed = F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).cast("long")
    return rows.select(*[F.array_join("_left", "\n").alias(c) if c == "text" else c for c in columns], removed.alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents without their repeated lines: ``doc_id``, ``text``, ``n_removed``."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
