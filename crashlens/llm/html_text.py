"""Main text of web pages by composite text density.

Page parts that their tag, role or class names as menus, adverts, forms,
comments and the like are left out first. Every other element gets a density: its characters
per tag, scaled down by how much of it is link text. The subtree whose children's densities
add up to the most is the article; other subtrees belong to it if they
are at least as dense as the thinnest element between it and the page body.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.tables import table_path

# A comment, a declaration or a tag with its attributes; quoted values may hold ">".
_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>|(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+>|[^>]*+>))", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td template "
             "tfoot th thead tr ul".split())
#: An opening tag of these ends an open element of the same group.
ENDS_OPEN = {**dict.fromkeys(("dd", "dt"), {"dd", "dt"}), "li": {"li"}, "option": {"option"}, **dict.fromkeys(("td", "th"), {"td", "th"}), "tr": {"tr", "td", "th"}}
NOT_ARTICLE = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg", "template"}
#: Words in a class, id or role that name page parts outside the article.
PART_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
                 "cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related respond search share "
                 "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say a part is elsewhere on the page, as in "with-sidebar".
ELSEWHERE = {"has", "no", "with", "without"}
KEPT_WHOLE = {"article", "body", "html", "main"}


def _is_part(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NOT_ARTICLE or tag == "header" and not in_article:
        return True
    if tag in KEPT_WHOLE or "=" not in attributes:
        return False
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(words & PART_NAMES) and not words & ELSEWHERE


def _densities(parents: list[int], own: list[int], chars: list[int], tags: list[int], link_chars: list[int], link_tags: list[int]) -> tuple[list[float], list[float]]:
    """Composite density of every element and, for each, the sum over its children and its own text."""
    for i in range(len(parents) - 1, 0, -1):
        for counts in (chars, tags, link_chars, link_tags):
            counts[parents[i]] += counts[i]
    density, sums = [0.0] * len(parents), [float(n) for n in own]
    link_share = link_chars[0] / max(chars[0], 1)
    for i in range(len(parents) - 1, -1, -1):
        c, t, lc, lt = chars[i], max(tags[i], 1), max(link_chars[i], 1), max(link_tags[i], 1)
        # One is added inside both logarithms, so that pages without links have finite densities.
        scale = math.log(1 + math.log(c / max(c - link_chars[i], 1) * link_chars[i] + link_share * c + math.e))
        density[i] = c / t * math.log(1 + c / lc * t / lt) / scale
        if i:
            sums[parents[i]] += density[i]
    return density, sums


def main_text(page: str | None) -> str:
    """The article of one page; see :func:`page_texts`."""
    page = page or ""
    # Element 0 stands for the whole page. Elements come before their children.
    parents, own, chars, tags, link_chars, link_tags = [0], [0], [0], [1], [0], [0]
    stack: list[tuple[str, int]] = [("", 0)]
    pieces: list[tuple[int, str]] = []
    skipped, articles, links = 0, 0, 0
    at, end = 0, len(page)

    def close(depth: int) -> None:
        nonlocal skipped, articles, links
        for tag, node in stack[depth:]:
            skipped -= node < 0
            articles -= tag in ("article", "main")
            links -= tag == "a"
        del stack[depth:]

    def add(text: str) -> None:
        if text and not skipped:
            node, size = stack[-1][1], len(text.strip())
            pieces.append((node, text))
            own[node] += size
            chars[node] += size
            if links:
                link_chars[node] += size

    while at < end:
        found = _TAG.search(page, at)
        if not found:
            add(html.unescape(page[at:]))
            break
        add(html.unescape(page[at: found.start()]))
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in RAW and not closing:
            stop = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else end
            continue
        block = tag in BLOCKS
        if block:
            pieces.append((-1, ""))
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth:
                close(depth)
            continue
        tags[stack[-1][1] if stack[-1][1] >= 0 else 0] += not skipped and not block and tag != "a"
        if tag == "br":
            add(" ")
        if tag in VOID or not block and tag != "a" and tag != "svg":
            continue
        ends = {"a"} if tag == "a" else ENDS_OPEN.get(tag, set()) | {"p"}
        while len(stack) > 1 and stack[-1][0] in ends | ({"a"} if block and stack[-2][0] == "p" else set()):
            close(len(stack) - 1)
        if skipped or _is_part(tag, attributes, articles > 0):
            node = -1
            skipped += 1
        else:
            node = len(parents)
            parents.append(stack[-1][1])
            for counts, n in ((own, 0), (chars, 0), (tags, 1), (link_chars, 0), (link_tags, tag == "a")):
                counts.append(int(n))
        articles += tag in ("article", "main")
        links += tag == "a"
        stack.append((tag, node))

    density, sums = _densities(parents, own, chars, tags, link_chars, link_tags)
    best = list(range(len(parents)))
    for i in range(len(parents) - 1, 0, -1):
        if sums[best[i]] > sums[best[parents[i]]]:
            best[parents[i]] = best[i]
    threshold, node = density[best[0]], best[0]
    while node:
        node = parents[node]
        threshold = min(threshold, density[node])
    chosen = {best[i] for i in range(len(parents)) if density[i] >= threshold}
    kept = [False] * len(parents)
    for i in range(len(parents)):
        kept[i] = i in chosen or i > 0 and kept[parents[i]]
    lines, line = [], []
    for node, text in [*pieces, (-1, "")]:
        if node >= 0:
            if kept[node]:
                line.append(text)
        elif line:
            joined = " ".join("".join(line).split())
            if joined:
                lines.append(joined)
            line = []
    return "\n".join(lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 500):
            rows = batch.slice(a, 500)
            texts = [main_text(p) for p in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    The text is the article: character references decoded, white space within a
    block turned into one space, blocks joined by a line feed. Null,
    empty and textless pages give an empty text. Tags may be unclosed, misplaced or cut off.
    """
    return pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return page_texts(spark.read.parquet(table_path(folder, "pages")))
