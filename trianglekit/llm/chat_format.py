"""Chat formatting: conversations of typed parts as one string with a loss mask.

A turn is written ``[INST]role[/INST]body</s>``.  Its body holds the turn's parts
in order, one below the other: a text as it is, and for an image, a piece of audio
or a document a placeholder such as ``<image:2>`` with the part's place in its
turn.  The attachment's reference and the number of tokens that the placeholder
expands to are listed beside the string.  Control strings inside texts and roles
get a backslash after their first character, and one more if they had some, so
they can't end a turn, and reading back restores them exactly.

Everything is built from Spark's own functions.  A conversation becomes one
string, so its turns meet in one row; the conversations are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_TYPE = "array<struct<type:string,text:string,ref:string,units:double>>"

#: Tokens that one unit of an attachment takes: a tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}

CONTROL_TAILS = r"(/?INST\]|/?s>|image:|audio:|document:)"


def escape(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL_TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL_TAILS, "$1$2$3")


def text_parts(text: Column) -> Column:
    """A plain text as a list of one typed part."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, nothing, nothing)).cast(PARTS_TYPE)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(part: Column, place: Column) -> Column:
    """What one part adds to the body of its turn."""
    placeholder = F.concat(F.lit("<"), part["type"], F.lit(":"), (place + 1).cast("string"), F.lit(">"))
    return F.when(_is_attachment(part), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attachments(parts: Column) -> Column:
    """The attachments among the parts of a turn, each with its place, reference and token count."""
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    placed = F.transform(parts, lambda part, i: F.struct(
        (i + 1).alias("place"), part["type"].alias("type"), part["ref"].alias("ref"),
        F.ceil(F.coalesce(part["units"], F.lit(1.0)) * per_unit[part["type"]]).cast("long").alias("n_tokens"),
    ))
    return F.filter(placed, _is_attachment)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_mask, attachments``: one row per conversation.

    ``turns`` has ``conv_id, turn, role, parts``, the parts as ``PARTS_TYPE``;
    other columns are ignored.  ``loss_mask`` lists where the bodies of
    ``learned_role`` start (from 0) and how long they are, in code points.

    Turns with one number are ordered by role, then parts, and repeated rows all
    stay.  A null number comes first; a null role, text or list of parts is empty;
    a part of unknown type is written as its text.  Turns without a ``conv_id``
    form one conversation.  An empty table gives no rows.
    """
    visited = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array().cast(PARTS_TYPE)).alias("parts"),
    ).select(
        "*",
        F.concat(F.lit("[INST]"), escape(F.col("role")), F.lit("[/INST]")).alias("head"),
        F.array_join(F.transform("parts", _visit), "\n").alias("body"),
        _attachments(F.col("parts")).alias("attachments"),
    ).withColumn("written", F.concat("head", "body", F.lit("</s>")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = visited.withColumn("end", F.sum(F.length("written")).over(in_order))
    joined = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "end", "written", F.length("head").alias("head"), F.length("body").alias("body"),
        (F.col("role") == learned_role).alias("learned"), "attachments",
    ))).alias("turns"))
    return joined.select(
        "conv_id",
        F.array_join("turns.written", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(
            (t["end"] - F.length(t["written"]) + t["head"]).alias("start"), t["body"].cast("long").alias("length"),
        )).alias("loss_mask"),
        F.flatten(F.transform("turns", lambda t, i: F.transform(
            t["attachments"], lambda a: F.struct((i + 1).alias("turn_place"), a.alias("attachment"))
        ))).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: a list of ``role, text``."""
    pieces = F.split(formatted, "</s>", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescape(F.substring_index(F.substr(piece, F.lit(7)), "[/INST]", 1)).alias("role"),
        unescape(F.split(piece, r"\[/INST\]", 2)[1]).alias("text"),
    ))


def read_learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(
        loss_mask, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"]))
    ), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats ``conv_id, turn, role, text`` rows and reads each conversation back from its string.

    Returns ``conv_id``, the number of turns, a digest of all roles and texts, the
    length and a digest of the text to learn from, and the length of the string.
    """
    made = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    back = made.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
