"""Extract the main text of web pages by the text ratios of their tag paths.

An article's paragraphs share a tag path and are long and punctuated; menus,
notices and adverts sit on paths of short, unpunctuated or linked text.  Each
path gets the mean length and punctuation of its blocks.  The two are fused and
smoothed over the paths of the same container.  Steps named like page furniture
lower a path's score, so a sidebar loses against the article, but a layout class
around the whole page changes nothing.  Paths near the page's best score are
selected; headings and lists of the same container belong to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from counterdesk.llm.html_blocks import Block, parse_page
from counterdesk.llm.text_hashing import slices

PUNCTUATION = ".,;:!?、。，"
#: Elements that seldom hold article text.
OUTSIDE = frozenset("head nav footer aside form button select menu dialog fieldset".split())
#: Class, id and role words of page furniture and reader comments.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|nav\w*|menu\w*|breadcrumbs?|footer|"
    r"masthead|topbar|toolbar|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommended|widget|comments?|replies|respond|disqus|pagination|pager|search|"
    r"skip|hidden|contentinfo|complementary)(?:$|[\s_-])"
)
#: Factor of a path's score for each step that is page furniture.
FURNITURE_WEIGHT = 0.002
#: Share of the best score that selects a path.
THRESHOLD = 0.2


@lru_cache(maxsize=10_000)
def furniture_in(path: tuple[str, ...]) -> frozenset[tuple[str, ...]]:
    """The elements on a path that are page furniture by their tag, class, id or role."""
    found, in_article = [], False
    for place, step in enumerate(path):
        tag, _, words = step.partition(" ")
        if tag in OUTSIDE or (tag == "header" and not in_article) or (tag != "body" and FURNITURE.search(words)):
            found.append(path[: place + 1])
        in_article = in_article or tag in ("article", "main")
    return frozenset(found)


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Fused and smoothed ratio of each tag path, lowered for page furniture.

    If the best path itself lies in elements named like furniture, those are the
    page's layout and lower no score.
    """
    chars, marks, linked, count = (defaultdict(float) for _ in range(4))
    for block in found:
        chars[block.path] += len(block.text)
        marks[block.path] += sum(map(block.text.count, PUNCTUATION))
        linked[block.path] += min(block.link_chars, len(block.text))
        count[block.path] += 1
    fused = {
        p: chars[p] / count[p] * (1 + marks[p] / count[p]) * (1 - linked[p] / chars[p]) for p in chars
    }
    total, weight = defaultdict(float), defaultdict(float)
    for p, score in fused.items():
        total[p[:-1]] += score * chars[p]
        weight[p[:-1]] += chars[p]
    smooth = {p: (fused[p] + total[p[:-1]] / weight[p[:-1]]) / 2 for p in fused}
    layout = layout_around(smooth)
    return {p: score * FURNITURE_WEIGHT ** len(furniture_in(p) - layout) for p, score in smooth.items()}


def layout_around(scores: dict[tuple[str, ...], float]) -> frozenset[tuple[str, ...]]:
    """Elements named like furniture that hold the page's best path."""
    best = max(scores, key=lambda p: scores[p] * FURNITURE_WEIGHT ** len(furniture_in(p)), default=())
    return furniture_in(best)


def _shared(paths: list[tuple[str, ...]]) -> tuple[str, ...]:
    """The beginning that all paths have in common."""
    first, last = min(paths), max(paths)
    return first[: next((i for i, step in enumerate(first) if i >= len(last) or last[i] != step), len(first))]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if it has none."""
    found = parse_page(html).blocks
    scores = path_scores(found)
    best = max(scores.values(), default=0)
    if best <= 0:
        return ""
    selected = {p for p, score in scores.items() if score >= THRESHOLD * best}
    container = _shared([p[:-1] or p for p in selected])
    inside = next(
        (p[: i + 1] for p in sorted(selected) for i, step in enumerate(p) if step.partition(" ")[0] == "article"), container
    )
    # Below html and body, everything in the container that isn't furniture there belongs to the article.
    whole, layout = len(inside) > 2, furniture_in(max(scores, key=scores.__getitem__))

    def belongs(path: tuple[str, ...]) -> bool:
        return whole and path[: len(inside)] == inside and furniture_in(path) <= layout

    return "\n".join(block.text for block in found if block.path in selected or belongs(block.path))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs page_id, url and html; other columns are ignored.  Each
    input row gives one row: page_id, url, text and n_chars (code points).
    Null or empty html, and pages without an article, give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 100):
                texts = [main_text(html or "") for html in part["html"].to_pylist()]
                yield pa.record_batch(
                    {
                        "page_id": part["page_id"],
                        "url": part["url"],
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                    }
                )

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
