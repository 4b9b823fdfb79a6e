"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element leaves one line and every break
between page regions leaves blank ones. Lengths are summed over a sliding window
of lines: text surges where the sum passes a threshold and dives where it returns
to zero. All from the first surge to the last dive is kept, short parts between them
too, and so is the headline above. Elements that announce themselves as menus,
adverts, notices or comments go first, and so do forms, unless the page's text lies
in them. An element without an end tag ends where HTML ends it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinmart.llm.text import read_table

WINDOW_LINES = 3
SURGE_CHARS = 80

_RAW = "script|style|noscript|template|textarea|iframe|svg|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_HEADING = re.compile("h[1-6]")

DROPPED = set("nav footer aside menu dialog select button head".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
SPACING = {"br", "td", "th"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
REGIONS = set("div section table main article header body ul ol dl".split())
#: Elements that may lack an end tag, with the start tags that end them. A paragraph ends before any block.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
#: Words in class, id or role that mark a part of the page as something other than its text.
NOISE = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENTS = {"comment", "comments", "related"}


def _is_noise(name: str, attributes: str, inside: bool) -> bool:
    if name in DROPPED or (name == "header" and not inside):
        return True
    if name in ("html", "body", "main") or not attributes:
        return False
    words = set()
    for _, *values in _NAMES.findall(attributes):
        for value in "".join(values).lower().split():
            parts = re.split(r"[^a-z0-9]+", value)
            if parts[0] not in ("has", "with", "no"):
                words.update(parts)
    return bool(words & (COMMENTS if name == "article" else NOISE))


def _ends(dropped: list[str], name: str, closing: bool) -> bool:
    """Follows a tag through a dropped element and all that is open in it; whether the tag, standing outside, ends it."""
    if closing:
        if name in dropped:
            del dropped[len(dropped) - 1 - dropped[::-1].index(name) :]
            return False
        # The end of an element around it.
        return name not in INLINE and name not in VOID and (dropped[0] == "p" or dropped[0] in ENDED_BY)
    last = dropped[-1]
    if name not in INLINE and name not in VOID and (last == "p" or name in ENDED_BY.get(last, ())):
        dropped.pop()
        if not dropped:
            return True
    if name not in VOID:
        dropped.append(name)
    return False


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """The page's lines, blank ones between regions, whether each lies in a form, and its heading level or 0."""
    lines: list[tuple[str, bool, int]] = []
    parts: list[str] = []
    dropped: list[str] = []
    inside, forms, at, level = 0, 0, 0, 0

    def end_line(gap: bool) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, forms > 0, level))
        if gap and not inside:
            lines.extend([("", False, 0)] * WINDOW_LINES)

    for token in _TOKEN.finditer(page):
        if not dropped:
            parts.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if dropped:
            if not _ends(dropped, name, bool(token[2])):
                continue
            dropped.clear()
        if not token[2] and name not in VOID and _is_noise(name, token[4], inside > 0):
            if name not in INLINE:
                end_line(True)
            dropped.append(name)
        elif name == "form":
            end_line(True)
            forms = max(0, forms + (-1 if token[2] else 1))
        elif name in SPACING:
            parts.append(" ")
        elif name not in INLINE:
            end_line(name in REGIONS)
            level = int(name[1]) if _HEADING.fullmatch(name) and not token[2] else 0
            if name in ("article", "main"):
                inside = max(0, inside + (-1 if token[2] else 1))
    if not dropped:
        parts.append(page[at:])
    end_line(False)
    in_forms = sum(len(text) for text, form, _ in lines if form)
    return lines if 2 * in_forms > sum(len(text) for text, _, _ in lines) else [line for line in lines if not line[1]]


def _headline(page: str, lines: list[tuple[str, bool, int]]) -> int:
    """Where the last heading of the highest level stands; a line that makes up most of the page's title is one. -1 if none."""
    found = _TITLE.search(page)
    title = " ".join(html.unescape(found[1]).split()) if found else ""
    levels = [1 if text and text in title and 2 * len(text) >= len(title) else level for text, _, level in lines]
    return max((i for i, level in enumerate(levels) if level), key=lambda i: (-levels[i], i), default=-1)


def main_text(page: str) -> str:
    """The kept lines, joined by blank lines; empty if the page has no text."""
    lines = page_lines(page)
    sizes = [len(text) for text, _, _ in lines]
    sums = [sum(sizes[i : i + WINDOW_LINES]) for i in range(len(sizes))]
    runs, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            runs.append((max(sums[start:i]), start, i))
            start = None
    if not runs:
        return ""
    least = min(SURGE_CHARS, max(runs)[0])
    surges = [(a, b) for peak, a, b in runs if peak >= least]
    first, end = surges[0][0], surges[-1][1]
    headline = _headline(page, lines[:first])
    kept = lines[first if headline < 0 else headline : end]
    return "\n\n".join(text for text, _, _ in kept if text)


@F.arrow_udf(StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    """The main text of each page; NULL gives an empty text."""
    return pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
