"""Chat transcripts as training examples, one per assistant turn.

A conversation is formatted once. Every assistant turn becomes an example whose
context is all that stands before the reply, and of which only the reply is
trainable. Examples are kept as positions in the formatted text, so that storage
grows with the conversation and not with the square of its turns;
``expand_examples`` cuts out the texts.

The template::

    [INST] user text [/INST]
    [REPLY] assistant text</s>
    [ROLE name] text of any other role [/ROLE]

A control string inside a text gets a backslash after its first character, and one
more if it already has some, which ``unescape`` takes away again.

Turns are ordered by ``turn``, then role and text, nulls first; repeated rows stay.
A null text is an empty one, and a null role is formatted as a role without a name.
Columns other than the four named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?INST\]|REPLY\]|ROLE[ \]]|/ROLE\]|/s>)"
TURN = r"(?s)\[INST\] (.*?) \[/INST\]|\[REPLY\] (.*?)</s>|\[ROLE(?: ([^\n]*?))?\]\n(.*?) \[/ROLE\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role name on one line: backslash, line feed and closing bracket are written as escapes."""
    plain = F.replace(role, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(plain, F.lit("\n"), F.lit("\\n")), F.lit("]"), F.lit("\\c"))


def unescape_role(role: Column) -> Column:
    """Undo ``escape_role``; a doubled backslash is parked as a character that no name holds."""
    parked = F.replace(role, F.lit("\\\\"), F.lit("\x00"))
    named = F.replace(F.replace(parked, F.lit("\\n"), F.lit("\n")), F.lit("\\c"), F.lit("]"))
    return F.replace(named, F.lit("\x00"), F.lit("\\"))


def _marked(turn: Column) -> Column:
    text = escape(F.coalesce(turn["text"], F.lit("")))
    return (
        F.when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
        .when(turn["role"] == "assistant", F.concat(F.lit("[REPLY] "), text, F.lit("</s>")))
        .when(turn["role"].isNull(), F.concat(F.lit("[ROLE]\n"), text, F.lit(" [/ROLE]")))
        .otherwise(F.concat(F.lit("[ROLE "), escape_role(turn["role"]), F.lit("]\n"), text, F.lit(" [/ROLE]")))
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``examples``.

    ``examples`` has, for every assistant turn, ``context_end`` (characters before
    the reply) and ``reply_chars``.
    """
    turn = F.struct("turn", "role", "text")
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], _marked(t).alias("part"))).alias("parts"))
    # Stored text of a reply lies between its marker and the end of turn.
    opening, closing = len("[REPLY] "), len("</s>")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<context_end:bigint,reply_chars:bigint>>").alias("found"))

    def walk(state: Column, part: Column) -> Column:
        size = F.length(part["part"]).cast("long")
        example = F.struct(
            (state["at"] + opening).alias("context_end"), (size - opening - closing).alias("reply_chars")
        )
        found = F.when(part["role"] == "assistant", F.array_append(state["found"], example)).otherwise(state["found"])
        return F.struct((state["at"] + size).alias("at"), found.alias("found"))

    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"),
        F.aggregate("parts", start, walk, lambda s: s["found"]).alias("examples"),
    )


def expand_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``context`` and ``reply``.

    Both are as formatted. The loss mask covers ``reply`` alone.
    """
    rows = formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "at"))
    return rows.select(
        "conv_id",
        "example",
        F.substring("formatted", F.lit(1), F.col("at.context_end").cast("int")).alias("context"),
        F.substring("formatted", (F.col("at.context_end") + 1).cast("int"), F.col("at.reply_chars").cast("int")).alias("reply"),
    )


def parse_formatted(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    group = lambda part, n: F.regexp_extract(part, TURN, n)

    def turn(part: Column) -> Column:
        return (
            F.when(part.startswith("[INST]"), F.struct(F.lit("user").alias("role"), unescape(group(part, 1)).alias("text")))
            .when(part.startswith("[REPLY]"), F.struct(F.lit("assistant").alias("role"), unescape(group(part, 2)).alias("text")))
            .when(part.startswith("[ROLE]"), F.struct(F.lit(None).cast("string").alias("role"), unescape(group(part, 4)).alias("text")))
            .otherwise(F.struct(unescape_role(group(part, 3)).alias("role"), unescape(group(part, 4)).alias("text")))
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each one from what was formatted.

    Turns and replies are read back from the formatted text and the examples; the
    digests let a caller compare them with the source. An absent role counts as an
    empty name.
    """
    done = format_conversations(turns)
    told = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    cut = lambda e: unescape(
        F.substring("formatted", (e["context_end"] + 1).cast("int"), e["reply_chars"].cast("int"))
    )
    back = done.select(
        "conv_id",
        parse_formatted(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("examples", cut), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("examples").cast("long").alias("n_examples"),
    )
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
