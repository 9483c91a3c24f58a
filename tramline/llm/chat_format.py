"""Chat turns as training text, with a mask of what to learn from.

A turn is written as ``[INST] role [/INST] text</s>``.  The grammar is regular
and read by one rule, so every turn is parsed again as soon as it is written;
if the parser does not return the very role and text, the control characters
in them are escaped.  Only ``</s>`` ends a turn and no end of it begins another,
so turns that parse alone also parse when they follow each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, MIDDLE, CLOSE = "[INST] ", " [/INST] ", "</s>"
ESCAPES = (("\\", "\\b"), ("[", "\\l"), ("<", "\\a"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def written_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(CLOSE))


def parsed_turns(formatted: Column) -> Column:
    """Role and text of every turn in a formatted text; null where a turn breaks the grammar."""
    bodies = F.split(formatted, rf"\Q{CLOSE}\E", -1)

    def turn(body: Column) -> Column:
        inner = F.substring(body, len(OPEN) + 1, F.char_length(body))
        role = F.substring_index(inner, MIDDLE, 1)
        text = F.substring(inner, F.char_length(role) + len(MIDDLE) + 1, F.char_length(inner))
        return F.when(F.startswith(body, F.lit(OPEN)) & F.contains(inner, F.lit(MIDDLE)),
                      F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.transform(F.slice(bodies, 1, F.greatest(F.lit(0), F.size(bodies) - 1)), turn)


def format_conversations(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted`` and ``loss`` (spans of characters to learn from).

    Turns follow each other by ``turn``, then role and text where numbers
    repeat; a missing number comes first.  A null role or text is empty.
    ``loss`` holds the start (from 0) and length of the text of each turn whose
    role is in ``learn``.  A conversation is one training text and so one row;
    rows without a ``conv_id`` form one conversation.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    plain = written_turn(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    safe = rows.withColumn("_escape", ~F.coalesce(parsed_turns(plain) == source, F.lit(False)))
    for c in ("role", "text"):
        safe = safe.withColumn(f"_{c}", F.when(F.col("_escape"), escaped(F.col(c))).otherwise(F.col(c)))
    piece = written_turn(F.col("_role"), F.col("_text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (safe.withColumn("_piece", piece)
              .withColumn("_n", F.row_number().over(order))
              .withColumn("_start", F.sum(F.char_length("_piece")).over(
                  order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE) - F.char_length("_text")))
    span = F.when(F.col("role").isin(*learn), F.struct(
        F.col("_start").alias("start"), F.char_length("_text").alias("length")))
    pieces = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "_n", F.col("_piece").alias("piece"), span.alias("span")))).alias("pieces"))
    return pieces.select(
        "conv_id", F.size("pieces").cast("long").alias("n_turns"), F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss"))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted, read back from the formatted text and summed up in digests."""
    done = format_conversations(turns)
    back = F.array_join(F.transform(parsed_turns(F.col("formatted")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "")
    return done.select(
        "conv_id", F.size(parsed_turns(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(back.cast("binary"), 256).alias("turns_sha256"), F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
