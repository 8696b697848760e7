"""Parsers for the two raw-line inputs: the item catalogue and the vertex-name file.

Both are expressed with built-in string functions, so parsing runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_utf8(raw: Column) -> Column:
    """Bytes decoded as UTF-8, each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def drop_one_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))


def parse_catalog_lines(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Used catalogue lines as ``(line_no, item_id, title)``.

    Lines look like ``id<sep>title<sep>genres``. Trailing empty fields are dropped, as a line
    splitter does, and lines left with fewer than two fields are skipped. The first field is the
    integer id (lines whose id is not an integer are skipped too); the second is the title, kept
    exactly as written.
    """
    parts = _catalog_fields(sep)
    return (
        lines.select("line_no", parts.alias("parts"))
        .where(_has_title(F.col("parts")))
        .select(
            "line_no",
            F.element_at("parts", 1).try_cast("bigint").alias("item_id"),
            F.element_at("parts", 2).alias("title"),
        )
        .where(F.col("item_id").isNotNull())
    )


def _catalog_fields(sep: str) -> Column:
    text = drop_one_trailing_cr(decode_utf8(F.col("raw")))
    return F.split(text, sep.replace("|", "\\|"), -1)


def _has_title(parts: Column) -> Column:
    return F.exists(F.slice(parts, 2, F.size(parts)), lambda f: f != F.lit(""))


def catalog_line_used(sep: str = "::") -> Column:
    """True for a catalogue line that yields a title: two fields and an integer id."""
    parts = _catalog_fields(sep)
    return _has_title(parts) & F.element_at(parts, 1).try_cast("bigint").isNotNull()


def catalog_titles(lines: DataFrame, sep: str = "::") -> DataFrame:
    """One ``(item_id, title)`` per id: the used line with the highest ``line_no`` wins."""
    return (
        parse_catalog_lines(lines, sep)
        .groupBy("item_id")
        .agg(F.max_by("title", "line_no").alias("title"))
    )


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Used vertex-name lines as ``(line_no, id, name)``.

    A line reads ``id "NAME"``. It is used when the text after its first double quote holds a
    character other than a quote. The id is the trimmed text before that quote; the name runs to
    the next quote (or the end of the line) and keeps its inner and outer blanks.
    """
    value = F.col("value")
    quote_at = F.instr(value, '"')
    rest = value.substr(quote_at + 1, F.lit(1 << 30))
    return (
        lines.where((quote_at > 0) & rest.rlike('[^"]'))
        .select(
            "line_no",
            F.trim(value.substr(F.lit(1), quote_at - 1)).try_cast("bigint").alias("id"),
            F.substring_index(rest, '"', 1).alias("name"),
        )
        .where(F.col("id").isNotNull())
    )


def vertex_names(lines: DataFrame) -> DataFrame:
    """One ``(id, name)`` per vertex id: the used line with the lowest ``line_no`` wins."""
    return parse_name_lines(lines).groupBy("id").agg(F.min_by("name", "line_no").alias("name"))


def rating_fields(value: Column) -> Column:
    """A struct ``user_id, item_id, rating, epoch_s`` from a line of a rating file.

    Fields are separated by ``::`` if the line holds it, else by tabs; spaces around them don't
    matter and further ones are ignored. A field that is not a plain number gives null.
    """
    line = drop_one_trailing_cr(value)
    parts = F.split(line, F.when(line.contains("::"), "::").otherwise("\t"), -1)
    field = lambda i, form, kind: F.when(F.trim(F.get(parts, i)).rlike(form), F.trim(F.get(parts, i)).try_cast(kind))
    whole = r"\A[0-9]{1,18}\z"
    return F.struct(field(0, whole, "bigint").alias("user_id"), field(1, whole, "bigint").alias("item_id"),
                    field(2, r"\A[0-9]+(\.[0-9]+)?\z", "double").alias("rating"), field(3, whole, "bigint").alias("epoch_s"))


def catalog_genres(lines: DataFrame) -> DataFrame:
    """One ``(item_id, genre)`` for each genre on the line that gives an item its title."""
    last = (lines.where(catalog_line_used()).select("line_no", _catalog_fields("::").alias("parts"))
            .groupBy(F.element_at("parts", 1).try_cast("bigint").alias("item_id"))
            .agg(F.max_by(F.get("parts", F.lit(2)), "line_no").alias("genres")))
    return last.select("item_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")).where("genre <> ''")
