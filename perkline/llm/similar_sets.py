"""Parts of an exact set-similarity join over 64-bit shingle hashes.

A set is a row with ``doc_id``, ``line`` (0 where a document is one set), ``n`` (its
size), ``tokens`` (distinct hashes, rarest first) and ``same`` (a hash of all its content:
equal sets of one text have it in common).
Similarity is a whole percentage: two sets are similar when the intersection holds at
least ``percent`` per cent of the union.

Similar sets share a token among their first few, so only those are listed
(``prefixes``). Any common order gives right results; putting frequent tokens last keeps
passages that many texts share out of the prefixes. Counts over a part of the texts tell
them, or the crowded lists of a first index. Distinct texts are taken as distinct hashes.

Arrays are opened with the ``outer`` functions and empty ones dropped afterwards. The
plain functions make Spark test the array for emptiness below the projection that
computes it, which would split each text again for every single shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.llm.tables import side, stored

FREQUENT = 1 << 62
#: Lists of more entries are shortened by moving frequent tokens to the end of the common order.
CROWDED, MOST_FREQUENT = 100, 5_000
KEYS = ["doc_id", "line"]


def shingle_hashes(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``words`` by ``hashes``, the distinct hashes of ``width`` consecutive words, in ascending order.

    Words are hashed first, so that each step handles numbers only. Filters on ``hashes``
    belong after a stored table: Spark would compute the shingles once more for them.
    """
    rows = rows.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(0)))
    runs = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, width)]))
    return rows.withColumn("hashes", runs).withColumn("hashes", F.sort_array(F.array_distinct("hashes"))).drop("words")


def ordered_sets(hashes: DataFrame, frequent: list[int] = ()) -> DataFrame:
    """Sets with their tokens in the common order (ascending, ``frequent`` ones last), from ``doc_id``, ``line``, ``same`` and ``hashes``."""
    tokens = F.col("hashes")
    if frequent:
        tokens = F.concat(F.filter(tokens, lambda h: ~h.isin(*frequent)), F.filter(tokens, lambda h: h.isin(*frequent)))
    return hashes.select(*KEYS, F.size("hashes").alias("n"), tokens.alias("tokens"), "same")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Sets with only those tokens that the index lists."""
    length = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    return sets.withColumn("tokens", F.slice("tokens", F.lit(1), length))


def repeated_tokens(entries: DataFrame) -> DataFrame:
    """``token`` and ``count`` of the tokens that several entries list."""
    return entries.groupBy("token").count().where("count > 1")


def listed(sets: DataFrame) -> DataFrame:
    """Index entries ``token``, ``at`` (its place in the set), keys, ``n`` and ``same``."""
    entries = F.posexplode_outer("tokens").alias("at", "token")
    return sets.select(*KEYS, "n", "same", entries).where("token is not null")


def exact_copies(sets: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``same`` for every set ``b`` that an earlier one, first of them ``a``, equals; both are keys."""
    keys = F.struct(*KEYS)
    first = sets.where("n > 0").groupBy("same", "n").agg(F.min(keys).alias("a"), F.count("*").alias("size"))
    first = stored(first.where("size > 1").drop("size"), "copied")
    return sets.select("same", "n", keys.alias("b")).join(side(first), ["same", "n"]).where("a <> b").select("a", "b", "same")


def shared_entries(entries: DataFrame) -> DataFrame:
    """Entries of tokens that different sets list, each with ``listed`` (how many) and the list's first set.

    Tokens that only copies of one set have in common are left out; ``exact_copies`` finds
    those. The first set of a list, ``first``, is the one with the smallest keys.
    """
    lists = entries.groupBy("token").agg(
        F.count("*").alias("listed"), F.min("doc_id").alias("first_doc"), F.min("same").alias("low"), F.max("same").alias("high")
    )
    lists = stored(lists.where("low < high").drop("low", "high"), "lists")
    shared = stored(entries.join(side(lists, 2_000_000), "token"), "shared")
    heads = shared.where(F.col("doc_id") == F.col("first_doc"))
    head = F.min(F.struct("doc_id", "line", "n", "at", "same")).alias("first")
    return shared.drop("first_doc").join(side(stored(heads.groupBy("token").agg(head), "heads")), "token")


def needed(n_a: Column, n_b: Column, percent: int) -> Column:
    """The smallest intersection that makes sets of these sizes similar."""
    return F.ceil((n_a + n_b) * percent / (100 + percent))


def may_match(a: Column, b: Column, percent: int) -> Column:
    """Length and position filters for two entries of one list."""
    length = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent
    most = F.least(a["at"], b["at"]) + F.least(a["n"] - a["at"], b["n"] - b["at"])
    return length & (most >= needed(a["n"], b["n"], percent))


def overlaps(pairs: DataFrame, sets_of) -> DataFrame:
    """Add ``common``, the size of the intersection, to pairs of sets ``a`` and ``b``.

    ``a`` and ``b`` are structs with the keys, ``n`` and ``same``. ``sets_of`` takes a
    table of keys and returns those sets; it is asked only for sets that differ from
    their partner.
    """
    differ = pairs.where(F.col("a.same") != F.col("b.same"))
    keys = reduce(DataFrame.unionByName, (differ.select(*[F.col(f"{x}.{k}") for k in KEYS]) for x in "ab")).distinct()
    sets = stored(sets_of(stored(keys, "keys")).select(F.struct(*KEYS).alias("id"), "tokens"), "sets")
    for x in "ab":
        tokens = sets.select(F.col("id").alias(f"id_{x}"), F.col("tokens").alias(f"tokens_{x}"))
        differ = differ.withColumn(f"id_{x}", F.struct(*[F.col(f"{x}.{k}") for k in KEYS])).join(tokens, f"id_{x}")
    counted = differ.select("a", "b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("common"))
    alike = pairs.where(F.col("a.same") == F.col("b.same")).select("a", "b", F.col("a.n").alias("common"))
    # Rows that share their keys count as one set, with the best of their overlaps.
    return stored(counted.unionByName(alike).groupBy("a", "b").agg(F.max("common").alias("common")), "overlaps")


def similar(percent: int) -> Column:
    return F.col("common") >= needed(F.col("a.n"), F.col("b.n"), percent)


def first_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each list's first set paired with every other set of the list that passes the filters.

    ``lists`` says in how many lists a pair met so.
    """
    own = F.struct("doc_id", "line", "n", "at", "same")
    rows = entries.select("first", own.alias("other")).where(
        (F.struct("first.doc_id", "first.line") != F.struct("other.doc_id", "other.line"))
        & may_match(F.col("first"), F.col("other"), percent)
    )
    short = lambda x: F.struct(*[F.col(f"{x}.{k}") for k in (*KEYS, "n", "same")])
    return rows.groupBy(short("first").alias("a"), short("other").alias("b")).agg(F.count("*").alias("lists"))


def best_heads(entries: DataFrame, percent: int) -> DataFrame:
    """Each set ``b`` with ``a``, the set that heads most of its lists, if they share enough.

    One pair per set, however many sets a group of near-copies has.
    """
    pairs = first_pairs(entries, percent).groupBy("b").agg(F.max(F.struct("lists", "a")).alias("best"))
    return sharing_enough(pairs.select("best.a", "b"), entries, percent)


def rest(n_a: Column, n_b: Column, percent: int) -> Column:
    """How much two sets may share beyond what is indexed of both.

    Of two sets, take the one whose indexed part ends first in the common order. What it
    shares with the other is found in both indexed parts, or lies in its unindexed rest,
    which is as long as the smallest intersection with any partner, less one.
    """
    return F.greatest(*[F.ceil(n * percent / 100) - 1 for n in (n_a, n_b)])


def meeting_enough(met: DataFrame, percent: int) -> DataFrame:
    """Pairs from ``met``, a row for each list in which sets ``a`` and ``b`` meet, that meet often enough.

    Similar sets pass the filters in every list they share, so the rows of a pair are its common indexed tokens.
    """
    n_a, n_b = F.col("a.n"), F.col("b.n")
    pairs = met.groupBy("a", "b").agg(F.count("*").alias("lists"))
    return stored(pairs.where(F.col("lists") + rest(n_a, n_b, percent) >= needed(n_a, n_b, percent)).select("a", "b"), "pairs")


def sharing_enough(pairs: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Pairs whose indexed tokens have enough in common."""
    own = entries.groupBy(F.struct(*KEYS).alias("id"), "n").agg(F.collect_set("token").alias("tokens"))
    own = stored(own, "indexed")
    for x in "ab":
        tokens = own.select(F.col("id").alias(f"id_{x}"), F.col("tokens").alias(f"tokens_{x}"))
        pairs = pairs.withColumn(f"id_{x}", F.struct(*[F.col(f"{x}.{k}") for k in KEYS])).join(tokens, f"id_{x}")
    room = F.size(F.array_intersect("tokens_a", "tokens_b")) + rest(F.col("a.n"), F.col("b.n"), percent)
    return stored(pairs.where(room >= needed(F.col("a.n"), F.col("b.n"), percent)).select("a", "b"), "close")
