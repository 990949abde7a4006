"""Text columns: tokens for the intent model, words for category matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of two or more word characters: Unicode letters (accented and CJK
# letters included), Unicode digits and the underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def raw_tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text in order, repeats kept; empty for NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def lemmatize(tokens: Column, lemma_map: Column) -> Column:
    """Replace each token found in ``lemma_map`` (a MAP<form, lemma>) by its lemma."""
    return F.transform(tokens, lambda tok: F.coalesce(F.try_element_at(lemma_map, tok), tok))


def words(text: Column | str) -> Column:
    """Whitespace-separated pieces of a text, without empty pieces."""
    t = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(t, r"(?U)\s+"), lambda w: w != F.lit(""))


def similarity_form(text: Column | str) -> Column:
    """Lower-case, every non letter-or-digit character as a space, ends trimmed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}]", " "))
