"""Text features for the intent model: tokens, vocabulary with IDF, TF-IDF weights.

* tokens: lower-cased runs of two or more Unicode word characters, each
  replaced by its lemma when the lemma table lists it;
* vocabulary: the ``max_features`` terms with the largest total count over
  the corpus (ties by term, binary order), with
  ``idf = ln((1 + n) / (1 + doc_freq)) + 1``;
* weights: count x idf per (text, vocabulary term), scaled to unit L2 length
  per text.

All of it is column expressions, ``explode`` and aggregations; the
vocabulary, capped at ``max_features`` rows, is the only side that is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.functions.joins import spread_join
from counterdesk.functions.text import lemmatize, raw_tokens

MAX_FEATURES = 2000
#: Up to this many word forms are written into the plan; more are joined as a table.
LITERAL_LEMMAS = 1_000


def _joined_tokens(texts: DataFrame, forms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Normalised tokens by a join of every token with the word forms, put back by position.

    Each distinct text is taken apart once; only texts with a listed form come
    back from the join, all others keep their tokens as they are.
    """
    said = texts.select(id_col, F.col(text_col).alias("_said"))
    once = said.where("_said is not null").select(F.col("_said").alias("_text")).distinct()
    found = spread_join(
        once.select("_text", F.posexplode(raw_tokens("_text")).alias("_pos", "_token")), forms, {"_token": "form"}, "_text"
    )
    changed = found.groupBy("_text").agg(F.map_from_entries(F.collect_set(F.struct("_token", "lemma"))).alias("_lemmas"))
    none = F.create_map().cast("map<string,string>")
    return spread_join(said, changed, {"_said": "_text"}, id_col, "left").select(
        id_col, lemmatize(raw_tokens("_said"), F.coalesce("_lemmas", none)).alias("tokens")
    )


def normalize_text(texts: DataFrame, lemmas: DataFrame, id_col: str = "utterance_id",
                   text_col: str = "text", literal_lemmas: int = LITERAL_LEMMAS) -> DataFrame:
    """(id, tokens) for every text; an empty array for NULL or token-free text.

    ``lemmas`` may have any size.  Of several lemmas of one form, the first in
    binary order counts.
    """
    forms = lemmas.where("form is not null and lemma is not null").groupBy("form").agg(F.min("lemma").alias("lemma"))
    few = forms.limit(literal_lemmas + 1).collect()
    if len(few) > literal_lemmas:
        return _joined_tokens(texts, forms, id_col, text_col)
    pairs = [F.lit(x) for r in few for x in (r["form"], r["lemma"])]
    known = F.create_map(*pairs).cast("map<string,string>")
    return texts.select(id_col, lemmatize(raw_tokens(text_col), known).alias("tokens"))


def tfidf_fit(docs: DataFrame, id_col: str = "utterance_id", max_features: int = MAX_FEATURES) -> DataFrame:
    """(term, term_count, doc_freq, idf) for the vocabulary of a token corpus.

    ``docs`` has (id, tokens); every row counts as a text in ``n``, also
    those without tokens.
    """
    n = docs.agg(F.count(F.lit(1))).scalar()
    per_doc = (
        docs.select(id_col, F.explode("tokens").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    stats = per_doc.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("term_count"),
        F.count(F.lit(1)).alias("doc_freq"),
    )
    top = stats.orderBy(F.desc("term_count"), F.asc("term")).limit(max_features)
    return top.select(
        "term",
        "term_count",
        "doc_freq",
        (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)).alias("idf"),
    )


def tfidf_transform(docs: DataFrame, vocab: DataFrame, id_col: str = "utterance_id") -> DataFrame:
    """(id, term, weight): unit-length TF-IDF over vocabulary terms; no rows without any."""
    counts = (
        docs.select(id_col, F.explode("tokens").alias("term"))
        .join(F.broadcast(vocab.select("term", "idf")), "term")
        .groupBy(id_col, "term", "idf")
        .agg(F.count(F.lit(1)).alias("tf"))
        .withColumn("raw", F.col("tf") * F.col("idf"))
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return counts.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


NORMALIZE_TEXT_SQL = r"""
WITH u AS (
  SELECT utterance_id, coalesce(regexp_extract_all(lower(text), '[\pL\pN_]{2,}'), []) AS toks FROM utterances),
t AS (SELECT utterance_id, unnest(toks) AS tok, unnest(range(len(toks))) AS pos FROM u),
l AS (
  SELECT t.utterance_id, list(coalesce(m.lemma, t.tok) ORDER BY t.pos) AS tokens
  FROM t LEFT JOIN lemmas m ON m.form = t.tok GROUP BY t.utterance_id)
SELECT u.utterance_id, coalesce(l.tokens, []) AS tokens
FROM u LEFT JOIN l ON l.utterance_id = u.utterance_id
"""

_CORPUS_SQL = NORMALIZE_TEXT_SQL.replace(
    "FROM utterances)", "FROM utterances WHERE text IS NOT NULL)", 1
)

TFIDF_FIT_SQL = f"""
WITH docs AS ({_CORPUS_SQL}),
n AS (SELECT count(*) AS n FROM docs),
tf AS (SELECT utterance_id, unnest(tokens) AS term FROM docs),
s AS (SELECT term, count(*) AS term_count, count(DISTINCT utterance_id) AS doc_freq FROM tf GROUP BY term),
v AS (SELECT * FROM s ORDER BY term_count DESC, term ASC LIMIT 2000)
SELECT term, term_count, doc_freq, ln((1 + n.n) / (1 + doc_freq)) + 1 AS idf FROM v, n
"""

TFIDF_TRANSFORM_SQL = f"""
WITH docs AS ({_CORPUS_SQL}),
n AS (SELECT count(*) AS n FROM docs),
tf AS (SELECT utterance_id, unnest(tokens) AS term FROM docs),
s AS (SELECT term, count(*) AS term_count, count(DISTINCT utterance_id) AS doc_freq FROM tf GROUP BY term),
v AS (SELECT term, ln((1 + n.n) / (1 + doc_freq)) + 1 AS idf
      FROM (SELECT * FROM s ORDER BY term_count DESC, term ASC LIMIT 2000), n),
raw AS (SELECT tf.utterance_id, tf.term, count(*) * any_value(v.idf) AS raw
        FROM tf JOIN v ON v.term = tf.term GROUP BY 1, 2)
SELECT utterance_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY utterance_id)) AS weight FROM raw
"""
