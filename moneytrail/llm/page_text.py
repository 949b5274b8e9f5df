"""Main text of web pages by two passes of rules over their blocks.

The first pass judges each block alone, by its length, its density of stop
words and its density of links. Short or undecided blocks then take the label
of the nearest decided block, so a two-word paragraph inside an article stays
and a stray line of a menu goes.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from moneytrail.llm.text_arrays import map_slices

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
# Elements whose content is never shown as text.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "title"}
RAW_END = {name: re.compile(rf"</{name}(?:\s[^>]*)?>", re.I) for name in RAW}
# Elements that hold menus, notices and other text around an article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "select", "button", "dialog"}
# Whole names only: a wrapper called "no-sidebar" or "has-comments" holds the article.
AROUND_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:(?:site|page|main|post|top)-)?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|cookies?|consent|notice|"
    r"sidebar|comments?|replies|share|social|promo|newsletter|menu|nav\w*|breadcrumbs?|related|popup|"
    r"footer|header|complementary)(?:-(?:area|bar|block|box|container|list|section|wrapper))?(?=[\"'\s>/]|\Z)", re.I)
ARTICLE = {"article", "main"}
# Elements that flow with the text around them; all others begin and end blocks.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mroot", "mrow", "msqrt", "msub", "msubsup", "msup", "mtext"}
VOID = {"br", "img", "wbr", "hr", "input", "meta", "link", "source", "area", "base", "col", "embed", "track"}
# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is it that for was on are as with be at by this from or an not have his her they we you
le la les de des du un une et est en que qui dans pour pas sur avec au aux ce il elle par plus son
der die das und ist ein eine in den von zu mit sich auf für nicht im dem des auch es an als er sie
el los las del y es en que por con para una se no su al lo como más pero sus o
""".split())
# Characters under which a block alone is undecided.
SHORT = 70


class Block(NamedTuple):
    text: str
    linked: int
    around: bool
    article: bool


def blocks(html: str) -> list[Block]:
    """Blocks of text of a page, with their linked characters and the kind of element they are in."""
    found: list[Block] = []
    parts: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []
    around = article = False
    linked, link_from, at = 0, None, 0

    def close() -> None:
        nonlocal linked, link_from
        text = " ".join(unescape("".join(parts)).split())
        if text:
            if link_from is not None:
                linked += sum(map(len, parts[link_from:]))
            found.append(Block(text, linked, around, article))
        parts.clear()
        linked, link_from = 0, 0 if link_from is not None else None

    while token := TOKEN.search(html, at):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        name, closing = token[2].lower(), bool(token[1])
        if name == "br":
            parts.append(" ")
        elif name == "a":
            if link_from is not None:
                linked += sum(map(len, parts[link_from:]))
            link_from = None if closing else len(parts)
        elif name in RAW and not closing:
            # Code may hold anything that looks like a tag, so the scan goes on after its end.
            if not (name == "svg" and token[3].endswith("/")):
                end = RAW_END[name].search(html, at)
                at = end.end() if end else len(html)
        elif name not in INLINE:
            close()
            if closing:
                for k in range(len(open_elements) - 1, -1, -1):
                    if open_elements[k][0] == name:
                        _, around, article = open_elements[k]
                        del open_elements[k:]
                        break
            elif name not in VOID and name != "p":
                open_elements.append((name, around, article))
                article |= name in ARTICLE
                around |= (name in AROUND and not (article and name == "header")) or bool(
                    AROUND_NAME.search(token[3]) and name not in ("html", "body"))
    parts.append(html[at:])
    close()
    return found


def judge(block: Block, short: int = SHORT, stop_share: float = 0.2, link_share: float = 0.5) -> bool | None:
    """First pass: True for article text, False for text around it, None where a block alone can't tell.

    ``short``: characters under which a block is undecided. ``stop_share``:
    stop words among the words of running text. ``link_share``: linked
    characters from which a block is a list of links.
    """
    if block.around or block.linked > link_share * len(block.text):
        return False
    if len(block.text) < short:
        return None
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?#*$%&|") in STOP_WORDS for w in words)
    return True if stops >= stop_share * len(words) else None


def main_text(html: str | None) -> str:
    """Blocks of the article, joined by line feeds; empty if there is none.

    Second pass: an undecided block takes the label of the nearest decided
    block of the same element kind (inside or outside an article element), of
    the next one at equal distance. Without any, blocks inside an article are
    kept and others aren't. Where stop words find no text, as in languages
    without a list, length and links alone decide.
    """
    found = blocks(html or "")
    labels = [judge(b) for b in found]
    kept = []
    for inside in (True, False):
        own = [k for k, b in enumerate(found) if b.article == inside and not b.around]
        if not any(labels[k] for k in own):
            for k in own:
                # In bytes, as a character of Chinese says more than one of English.
                labels[k] = True if labels[k] is None and len(found[k].text.encode()) >= SHORT else labels[k]
        before, nearest = None, {}
        for k in own:
            before = k if labels[k] is not None else before
            nearest[k] = before
        after = None
        for k in reversed(own):
            after = k if labels[k] is not None else after
            if labels[k] is None:
                near = [x for x in (after, nearest[k]) if x is not None]
                nearest[k] = min(near, key=lambda x: abs(x - k)) if near else None
            label = inside if nearest[k] is None else labels[nearest[k]]
            kept += [k] if label else []
        if kept:
            break  # text outside the article element counts only for pages without one
    return "\n".join(found[k].text for k in sorted(kept))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; a null page has an empty text."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(h) for h in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        map_slices("html", work), f"page_id {kind}, url string, text string, n_chars long")
