"""Drop lines whose template recurs across documents.

Lines are parsed as logs are: a tree of fixed depth leads from the number of tokens over the leading tokens to a
template, in which variable fields are blanked.  Numbers are always variable; besides, one of five equal stretches of
the remaining tokens may be.  Each line has one template per stretch, so two lines of equal length that agree on the
leading tokens and differ inside one stretch, which is at most a fifth of the line, share a template.

Passages also recur inside lines that differ otherwise.  Each longer sentence is therefore a unit of its own, whose
template blanks numbers only, and is dropped from its line if it recurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bottega.llm.batches import stored

LEADING_TOKENS = 4
STRETCHES = 5

# Shorter lines recur by chance and stay; lines up to the second length have no variable stretch.
LEAST_TOKENS = 3
EXACT_TOKENS = 9

# Sentences end before a space, which they are joined by again; shorter ones are common phrases and stay.
SENTENCE_END = "(?<=[.!?]) "
SENTENCE_TOKENS = 8

WHOLE_LINE = -1


def templates(line: Column) -> Column:
    """The hashes of a line's templates, none for a line of fewer than ``LEAST_TOKENS`` tokens; its numbers are blanked."""
    def parsed(tokens: Column) -> Column:
        count = F.size(tokens)
        path = F.xxhash64(count, F.slice(tokens, 1, LEADING_TOKENS))
        rest = count - LEADING_TOKENS
        cuts = [F.floor(rest * part / STRETCHES).cast("int") for part in range(STRETCHES + 1)]
        stretches = [F.xxhash64(F.slice(tokens, cuts[part] + LEADING_TOKENS + 1, cuts[part + 1] - cuts[part]))
                     for part in range(STRETCHES)]

        def blanked(hashes: Column) -> Column:
            return F.array(*[F.xxhash64(path, F.lit(part), *[hashes[i] for i in range(STRETCHES) if i != part])
                             for part in range(STRETCHES)])

        several = F.transform(F.array(F.array(*stretches)), blanked)[0]
        return (F.when(count < LEAST_TOKENS, F.array().cast("array<bigint>"))
                .when(count <= EXACT_TOKENS, F.array(F.xxhash64(tokens))).otherwise(several))

    return F.transform(F.array(_tokens(line)), parsed)[0]  # a one-element transform names the tokens, so they are cut once


def _tokens(text: Column) -> Column:
    return F.split(F.trim(text), r"\s+")


def _units(line: Column) -> Column:
    """A line's (part, template) pairs; a part is ``WHOLE_LINE`` or the place of a sentence in the line."""
    def sentence(text: Column, place: Column) -> Column:
        return F.transform(F.array(_tokens(text)), lambda tokens: F.struct(
            place.alias("part"), F.when(F.size(tokens) >= SENTENCE_TOKENS, F.xxhash64(tokens)).alias("template")))[0]

    whole = F.transform(templates(line), lambda template: F.struct(F.lit(WHOLE_LINE).alias("part"), template.alias("template")))
    return F.concat(whole, F.filter(F.transform(F.split(line, SENTENCE_END), sentence), lambda unit: unit.template.isNotNull()))


def _without(line: Column, parts: Column) -> Column:
    """What is left of a line, NULL if nothing is; ``parts`` is NULL for a line that stays."""
    left = F.array_join(F.filter(F.split(line, SENTENCE_END), lambda _, place: ~F.array_contains(parts, place)), " ")
    return F.when(parts.isNull(), line).when(~F.array_contains(parts, WHOLE_LINE) & (left != ""), left)


def drop_recurring_lines(documents: DataFrame, whole_text: str | None = None) -> DataFrame:
    """``documents`` without lines and sentences whose template already occurs in another document.

    ``dropped_lines`` counts the lines that were dropped or shortened.  The document of the smallest doc_id (a missing one
    comes last) keeps its line.  Documents of equal text count as
    one: whole copies are left to near-duplicate removal, and repetition inside a document is left alone.  No row is
    dropped: a text may end up empty, and NULL texts stay NULL.  Other columns pass through, but for any earlier
    ``dropped_lines``.  ``whole_text`` names a further column for the whole text of a shortened document, NULL for others.
    """
    key = F.xxhash64("text")
    blanked = F.regexp_replace("text", "[0-9]+", "0")
    lines = documents.select("doc_id", key.alias("text_key"), F.posexplode(F.split(blanked, "\n")).alias("line", "content"))
    lines = stored(lines.select("doc_id", "text_key", "line", F.inline(_units(F.col("content")))), "line_templates")
    last = F.lit(2**63 - 1)
    seen = lines.groupBy("template").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    recurring = stored(lines.join(seen.filter("low <> high").select("template"), "template"), "recurring_lines")
    owners = recurring.groupBy("template").agg(
        F.min(F.struct(F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), "text_key")).alias("first"))
    again = recurring.join(owners.select("template", F.col("first.text_key").alias("owner")), "template").filter(
        "text_key <> owner")
    parts = again.groupBy("doc_id", "text_key", "line").agg(F.collect_set("part").alias("parts"))
    dropped = parts.groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("line", "parts"))).alias("lines"))

    marks = dropped.select(F.struct("doc_id", "text_key").alias("at"), "lines")
    rows = documents.drop("dropped_lines").select(F.struct("*").alias("row"), F.struct("doc_id", key.alias("text_key")).alias("at"))
    joined = rows.join(marks, rows.at.eqNullSafe(marks.at), "left")
    kept = F.array_join(F.transform(F.split("row.text", "\n"), lambda line, place: F.transform(
        F.array(F.try_element_at("lines", place)), lambda parts: _without(line, parts))[0]), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(kept)
    names = documents.drop("dropped_lines").columns
    return joined.select(*[text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in names],
                         F.coalesce(F.size("lines"), F.lit(0)).alias("dropped_lines"),
                         *([F.when(F.col("lines").isNotNull(), F.col("row.text")).alias(whole_text)] if whole_text else []))
