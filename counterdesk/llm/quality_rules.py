"""Quality rules for documents: a table of thresholds compiled into one projection.

Every measure is a column expression over the document's own text, and the
verdict is the conjunction of the table's bounds, so documents are judged in a
single pass over the table without a shuffle or a user function.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and U+0009 to U+000D.
SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are as with by be this from or an a at not have he you "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de et en un une du est que qui dans pour sur au pas par ne ce "
    "el y los del se las por para con una su al no es lo como más"
).split()
_AS_WRITTEN = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

#: Up to so many repeated windows are looked up one by one; more are found by sorting all windows.
FEW_REPEATS = 12

#: measure, lowest and highest value that a document may have (None: no bound)
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("repeated_word_percent", None, 50),
    ("mean_word_chars", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("repeated_line_share", None, 0.5),
]


MEASURES = (
    "n_words",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "word_chars",
    "n_symbols",
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``, which may refer to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window_hashes(words: Column) -> Column:
    """One hash per three-word window; window i starts at word i."""
    return F.transform(
        F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda last, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), last),
    )


def _covered_words(starts: Column) -> Column:
    """Words covered by three-word windows at these ascending positions; overlaps count once."""
    steps = F.transform(starts, lambda x, k: F.coalesce(F.least(F.get(starts, k + 1) - x, F.lit(3)), F.lit(3)))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _repeated_starts(windows: Column) -> Column:
    """Ascending positions of the windows whose hash occurs at least twice."""

    def by_lookup(repeated: Column) -> Column:
        marked = F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.filter(marked, lambda i: i.isNotNull())

    def by_sorting(_: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)),
            ),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    repeated = _let(
        F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, k: h == F.get(s, k + 1)))
    )
    return _let(repeated, lambda r: F.when(F.size(r) <= FEW_REPEATS, by_lookup(r)).otherwise(by_sorting(r)))


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    return _let(
        _window_hashes(words),
        lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), _let(_repeated_starts(h), _covered_words)
        ).otherwise(0),
    )


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the measures that the rules judge; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")
    others = [c for c in documents.columns if c.lower() not in MEASURES]
    counts = documents.withColumn(
        "measures_of_words",
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                repeated_window_words(w).cast("long").alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: x.isin(_AS_WRITTEN))).alias("n_stop_words"),
            ),
        ),
    ).withColumn(
        "measures_of_lines",
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ),
    )
    return counts.select(
        *(F.col(f"`{c}`") for c in others),
        "measures_of_words.*",
        "measures_of_lines.*",
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


#: The judged measures, each computed from those of ``with_measures``.
RATIOS = {
    "n_words": "n_words",
    "repeated_word_percent": "100 * n_repeat_words / greatest(n_words, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "stop_word_share": "n_stop_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def passes(thresholds: list[tuple[str, float | None, float | None]]) -> Column:
    """The conjunction of a threshold table's bounds."""
    bounds = []
    for measure, low, high in thresholds:
        value = F.expr(RATIOS[measure])
        bounds += [value >= low] if low is not None else []
        bounds += [value <= high] if high is not None else []
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def judged(
    documents: DataFrame, thresholds: list[tuple[str, float | None, float | None]] = THRESHOLDS
) -> DataFrame:
    """Add the measures and ``kept``, the verdict of the threshold table, to each document.

    ``documents`` needs ``text``; measures replace columns of the same name.
    Null, empty and blank texts have no words, so every measure is 0 and the
    default table rejects them.  Each row is judged by its own text alone, so
    repeated rows get equal verdicts.
    """
    return with_measures(documents).withColumn("kept", passes(thresholds))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; the default table has both bounds.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = [bounds for bounds in THRESHOLDS if bounds[0] in ("n_words", "repeated_word_percent")]
    return judged(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(base)).alias("base_failed"),
        "kept",
    )
