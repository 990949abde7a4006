"""Remove repeated passages: windows of three consecutive lines that occurred before.

Long lines are cut into sentences, which then count as lines, so a passage set
into a running paragraph is found as well.  One or two lines that are long
together are a window too.  Windows overlap, so a repeated passage is covered
line by line and lines next to it stay.  Only window hashes and positions are
shuffled to find repeats; a window shared by very many documents is reduced to
its first occurrence before it meets them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.session import materialize

WINDOW_LINES = 3
#: Lines with more words are cut into sentences, and fewer than three lines with more words are a window.
LONG_WORDS = 50
#: So many characters count as a word at least, for scripts without spaces.
WORD_CHARS = 8
BLANK = " \t\x0b\x0c\r"
#: The mark that ends a sentence within a line; a single letter before it may be an initial.
SENTENCE_END = (
    r"""[.!?\u2026\u3002\uff01\uff1f](?:(?<=[\u3002\uff01\uff1f])(?!$)"""
    r"""|(?<=[\p{L}\p{N}]{2}.)["')\]\u201d\u2019\u00bb]{0,2}+(?=\s++[^\s\p{Ll}]))"""
)


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _n_words(line: Column) -> Column:
    """About the number of words, from the line's spaces and length."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.greatest(spaces + 1, F.floor(F.length(line) / WORD_CHARS).cast("int"))


def _pieces(text: Column) -> Column:
    """(line, part, piece) of the text's lines in order, long ones cut into sentences."""

    def cut(line: Column, i: Column) -> Column:
        is_long = _n_words(F.trim(line, F.lit(BLANK))) > LONG_WORDS
        sentences = F.when(is_long, F.split(F.regexp_replace(line, SENTENCE_END, "$0\n"), "\n"))
        return F.transform(
            F.coalesce(sentences, F.array(line)),
            lambda piece, part: F.struct(i.alias("line"), part.alias("part"), piece.alias("piece")),
        )

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def _is_blank(piece: Column) -> Column:
    return F.trim(piece, F.lit(BLANK)) == ""


def _line_windows(text: Column) -> Column:
    """(hash, start, length) of each window, counted in the text's non-blank pieces."""
    trimmed = F.transform(_pieces(text), lambda x: F.trim(x["piece"], F.lit(BLANK)))
    filled = F.transform(
        F.filter(trimmed, lambda x: x != ""),
        lambda x: F.struct(x.alias("piece"), _n_words(x).alias("words")),
    )

    def windows(lines: Column) -> Column:
        def window(k: Column, length: int) -> Column:
            return _let(
                F.slice(lines, k + 1, length),
                lambda part: F.struct(
                    F.xxhash64(F.transform(part, lambda x: x["piece"])).alias("hash"),
                    k.alias("start"),
                    F.size(part).alias("length"),
                ),
            )

        def long_window(x: Column, k: Column) -> Column:
            both = x["words"] + F.get(lines, k + 1)["words"]
            return F.when(x["words"] > LONG_WORDS, window(k, 1)).when(both > LONG_WORDS, window(k, 2))

        starts = F.slice(lines, 1, F.greatest(F.size(lines) - WINDOW_LINES + 1, F.least(F.size(lines), F.lit(1))))
        return F.concat(
            F.transform(starts, lambda _, k: window(k, WINDOW_LINES)),
            F.filter(F.transform(lines, long_window), lambda w: w.isNotNull()),
        )

    return _let(filled, windows)


def _without(text: Column, covered: Column) -> Column:
    """The text without its non-blank pieces at the covered positions."""

    def rewritten(pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.size(pieces) - 1)
        filled = F.filter(numbers, lambda i: ~_is_blank(F.get(pieces, i)["piece"]))
        dropped = _let(filled, lambda at: F.transform(covered, lambda k: F.get(at, k)))
        return _let(F.transform(F.array_except(numbers, dropped), lambda i: F.get(pieces, i)), joined)

    def joined(kept: Column) -> Column:
        def with_break(x: Column, k: Column) -> Column:
            continues = (k > 0) & (F.get(kept, k - 1)["line"] == x["line"])
            piece = F.when(x["part"] > 0, F.ltrim(x["piece"])).otherwise(x["piece"])
            return F.when(continues, x["piece"]).when(k > 0, F.concat(F.lit("\n"), piece)).otherwise(piece)

        return F.array_join(F.transform(kept, with_break), "")

    return _let(_pieces(text), rewritten)


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Remove lines that lie in a window seen earlier in the corpus.

    A window is three lines, or one or two that have more than 50 words
    together.  The sentences of a line with more than 50 words count as lines.

    ``documents`` needs doc_id and text.  Every input row and column is
    returned, with ``text`` rewritten and ``removed_lines`` added (it replaces
    a column of that name).  Earlier means a smaller doc_id (null last), then
    text hash, then position, so one occurrence of each window always stays.
    Lines are compared without surrounding white space; blank lines are not
    counted and never removed.  A text with fewer than three lines is one
    window.  Null and empty texts stay as they are.  Rows that repeat both
    doc_id and text count as one document.
    """
    if "removed_lines" in documents.columns:
        documents = documents.drop("removed_lines")
    text_key = F.xxhash64("text")
    windows = materialize(
        documents.where("text is not null")
        .select("doc_id", text_key.alias("text_key"), F.explode(_line_windows(F.col("text"))).alias("w"))
        .select(
            F.col("w.hash").alias("hash"),
            F.struct(
                F.col("doc_id").isNull().alias("no_id"),
                "doc_id",
                "text_key",
                F.col("w.start").alias("line"),
            ).alias("place"),
            F.col("w.length").alias("length"),
        ),
        "line-windows",
    )
    firsts = materialize(
        windows.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last"),
        "repeated-windows",
    )
    covered = (
        windows.join(firsts, "hash")
        .where("place > first")
        .select(
            "place.doc_id",
            "place.text_key",
            F.explode(F.sequence("place.line", F.col("place.line") + F.col("length") - 1)).alias("line"),
        )
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_set("line").alias("covered"))
    )
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text", text_key.alias("text_key"))
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("covered")))
    # The covered lines grow with the corpus, so they are never broadcast.
    return rows.join(
        materialize(covered, "covered-lines").hint("merge"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
        "left",
    ).select(
        F.col("document").withField("text", text).alias("document"),
        F.coalesce(F.size("covered"), F.lit(0)).alias("removed_lines"),
    ).select("document.*", "removed_lines")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
