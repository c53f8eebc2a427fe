"""Extract the main text of web pages with two passes over their blocks.

A page is cut into blocks at block-level tags. The first pass decides a block by
its place in the page, its link density, length and density of function words.
Short blocks that this leaves open take the label of the nearest decided blocks
of the same article in the second pass. On a page without any block decided as
main text, all blocks left open are kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is it that for was on are with as be at this have from or by not but he she they we you "
    "der die das und ist in zu den von mit für auf im nicht ein eine dem des sich als auch es an werden aus er sie "
    "le la les de des et à un une est que qui dans pour par sur pas plus au avec ce il elle ne se sont ou "
    "el los las y del en que un una es por con no para su al lo como más o pero sus se".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and elements that never hold main text.
RAW_TAGS = frozenset("script style textarea title noscript iframe template".split())
SKIPPED_TAGS = RAW_TAGS | frozenset("head nav aside footer form button select option svg canvas object dialog menu label".split())
#: Parts of class, id and role values that mark something else than main text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notices?|alert|popup|modal|overlay|sidebar|side|aside|"
    r"widget|menu\w*|nav\w*|breadcrumbs?|toolbar|topbar|masthead|site-header|page-header|header|footer|comments?|commentlist|"
    r"disqus|respond|reply|replies|reviews|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|"
    r"contentinfo|complementary|navigation|copyright|legal|pagination|pager|tags)(?=$|[\s_-])", re.I)
LONG, SHORT = 200, 60
MAX_LINKS, MIN_STOP_WORDS = 0.4, 0.08

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    """A run of text between block-level tags. ``article`` numbers the article that it stands in, 0 outside of any."""

    text: str
    linked: int
    aside: bool
    article: int

    def verdict(self) -> bool | None:
        """Main text or not, or None where a short block doesn't tell."""
        size = len(self.text)
        if self.aside or self.linked > MAX_LINKS * size:
            return False
        words = [w.strip(".,;:!?\"'()#%&$*").lower() for w in self.text.split()]
        if size >= LONG or size >= SHORT and sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
            return True
        return None


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks, in page order; empty ones are left out."""
    found: list[Block] = []
    parts: list[tuple[str, bool]] = []
    # Open elements: tag, whether it starts an aside, the article it belongs to.
    stack: list[tuple[str, bool, int]] = []
    opened: Counter[str] = Counter()
    asides = links = articles = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(part for part, link in parts if link)).split()))
            found.append(Block(text, linked, asides > 0, stack[-1][2] if stack else 0))
        parts.clear()

    # No tag ends after the last ">", so what is there isn't searched for any.
    at, last = 0, page.rfind(">") + 1
    while at < len(page):
        tag = _MARKUP.search(page, at, last) if at < last else None
        text = page[at:tag.start()] if tag else page[at:].partition("<!--")[0]
        if text:
            parts.append((text, links > 0))
        if not tag:
            break
        at = tag.end()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in BLOCK_TAGS:
            close_block()
        elif name == "br":
            parts.append((" ", links > 0))
        if closing:
            if opened[name]:
                while True:
                    open_tag, aside, _ = stack.pop()
                    opened[open_tag] -= 1
                    asides -= aside
                    links -= open_tag == "a"
                    if open_tag == name:
                        break
        elif name in RAW_TAGS:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at, last)
            at = end.end() if end else len(page)
        elif name not in VOID_TAGS and not attributes.endswith("/"):
            if name in ("p", "li", "td", "tr", "dd", "dt", "option") and stack and stack[-1][0] == name:
                asides -= stack.pop()[1]
                opened[name] -= 1
            article = stack[-1][2] if stack else 0
            if name in ("article", "main") and not article:
                articles += 1
                article = articles
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            aside = (name in SKIPPED_TAGS or name == "header" and not article
                     or name not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(names))
                     or name == "article" and re.search(r"comment|reply", names, re.I) is not None)
            stack.append((name, aside, article))
            opened[name] += 1
            asides += aside
            links += name == "a"
    close_block()
    return found


def extract_text(page: str | None) -> str:
    """The main text of a page: its blocks joined by an empty line."""
    found = blocks(page or "")
    verdicts = [block.verdict() for block in found]
    # The nearest decided block of the same article before and after each block.
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for order, out in ((range(len(found)), before), (reversed(range(len(found))), after)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            out.append(last.get(found[i].article))
            if verdicts[i] is not None and not found[i].aside:
                last[found[i].article] = (i, verdicts[i])
    after.reverse()
    kept = []
    undecided_page = True not in verdicts
    for i, block in enumerate(found):
        keep = verdicts[i]
        if keep is None:
            near = [(abs(i - at), not verdict) for at, verdict in filter(None, (before[i], after[i]))]
            if undecided_page:
                keep = True
            elif block.article:  # one neighbour of main text is enough, and so is none that is decided
                keep = not near or not all(other for _, other in near)
            else:
                keep = bool(near) and not min(near)[1]
        if keep:
            kept.append(block.text)
    return "\n\n".join(kept)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    A NULL or empty page, or one without main text, has an empty text. Repeated
    rows are kept; other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return pages.select(id_col, url_col, html_col).mapInArrow(
        extract, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
