r"""Conversations as single training texts, with the assistant's words marked for the loss.

A conversation's turns are sorted, neighbours of one role share one header,
and everything is joined with SQL expressions only. Each run of turns reads

    ### role: first text<turn/>next text of the same role</turn>

In roles and texts ``\``, ``<``, ``#`` and ``:`` are written as ``\\``, ``\[``,
``\=`` and ``\;`` (the colon in roles only), so none can hold a mark of the
template, and reading back gives exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, NEXT, END = "### ", ": ", "<turn/>", "</turn>\n"
SAFE = {"<": "\\[", "#": "\\=", ":": "\\;"}


def escaped(text: Column, marks: str = "<#") -> Column:
    """``text`` with backslashes doubled and the given marks written as a backslash and another character."""
    for plain, safe in (("\\", "\\\\"), *((m, SAFE[m]) for m in marks)):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given: between double backslashes, every backslash belongs to a mark."""

    def plain(piece: Column) -> Column:
        for mark, safe in SAFE.items():
            piece = F.replace(piece, F.lit(safe), F.lit(mark))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def formatted(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """Columns ``id_col``, ``formatted`` and ``loss`` (array of structs ``start``, ``end`` in code points), one row per conversation.

    ``loss`` covers each text of ``loss_role`` by itself, without marks. Turns
    that tie are ordered by role and text. A null role or text counts as empty.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct(F.col(order_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    rows = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def merge(runs: Column, t: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        run = lambda texts: F.array(F.struct(t["role"].alias("role"), texts.alias("texts")))
        longer = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), run(F.concat(last["texts"], F.array(t["text"]))))
        return F.when(last["role"] == t["role"], longer).otherwise(F.concat(runs, run(F.array(t["text"]))))

    runs = F.aggregate("turns", F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), merge)
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    mark = lambda text: F.array(piece(text, F.lit(False)))

    def pieces(run: Column) -> Column:
        texts = F.transform(run["texts"], lambda t, i: F.concat(F.when(i > 0, mark(F.lit(NEXT))).otherwise(F.slice(mark(F.lit("")), 1, 0)), F.array(piece(escaped(t), run["role"] == loss_role))))
        return F.concat(mark(F.concat(F.lit(HEAD), escaped(run["role"], "<#:"), F.lit(COLON))), F.flatten(texts), mark(F.lit(END)))

    def cover(done: Column, p: Column) -> Column:
        end = done["at"] + F.char_length(p["text"])
        span = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))
    rows = rows.select("id", runs.alias("runs")).select("id", F.flatten(F.transform("runs", pieces)).alias("pieces"))
    return rows.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.aggregate("pieces", none, cover, lambda done: done["spans"]).alias("loss"),
    )


def turns_of(text: Column) -> Column:
    """The turns that a formatted text holds, as an array of structs ``role`` and ``text``."""

    def run(part: Column) -> Column:
        role = F.substring_index(part, COLON, 1)
        body = F.substr(part, F.char_length(role) + len(COLON) + 1, F.char_length(part) - F.char_length(role) - len(COLON) - len(END))
        return F.transform(F.split(body, NEXT, -1), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(text, HEAD, -1), lambda part: part != ""), run))


def loss_text(text: Column, loss: Column) -> Column:
    """All words under the loss mask, as they were before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(text, s["start"] + 1, s["end"] - s["start"]))), "")
