"""Main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and commas and passes them to the
elements around it, less with each level.  An element's points are discounted by
the share of its text that is links.  The best element holds the article.  An
article or main element around it is kept whole; elsewhere its siblings are kept too.
The points for length and commas are those of the Readability reader view.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marketbars.llm.frames import whole_text

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html"
    " li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
PARAGRAPHS = set("p li dd dt pre blockquote h1 h2 h3 h4 h5 h6 figcaption td th".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIST_LIKE = {"ul", "ol", "dl", "table", "tr", "body", "html", "div"}

# Elements that never hold article text, by their tag or role.
NOT_TEXT = set("script style noscript template title nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split())
NOT_TEXT_ROLES = set("navigation banner complementary contentinfo search dialog alert alertdialog menu menubar form toolbar".split())
# Words in the class or id of containers that, like forms, hold none unless the page's text is inside them.
# Within an article only a whole class name of such words counts.
NOT_TEXT_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert"
    " popup modal overlay newsletter subscribe subscription signup login comment comments disqus respond replies sidebar rail widget widgets related recommended"
    " recommendations share sharing social breadcrumb breadcrumbs menu nav navbar navigation pagination pager footer masthead toolbar skip hidden".split()
)
# Words that say nothing about what an element holds.
NEUTRAL_WORDS = set("area block box container content inner list outer post section wrap wrapper".split())
ALWAYS_TEXT = HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
ARTICLE_HOLDERS = {"html", "body", "article", "main"}


class PageTree(HTMLParser):
    """The page's block elements in page order, and the runs of text in them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.skipped, self.doubtful = ["html"], [-1], [False], [False]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.open[-1][1], text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def _pop(self) -> None:
        tag, _ = self.open[-1]
        if tag in BLOCKS:
            self._end_block()
        self.count[tag] -= 1
        self.open.pop()

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Closes the innermost open element of `tags`, unless one of `within` holds it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self._pop()
                return
            if self.open[k][0] in within:
                return

    def _is_skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NOT_TEXT or (tag == "header" and not (self.count["article"] or self.count["main"])):
            return True
        if tag in ARTICLE_HOLDERS:
            return False
        for name, value in attrs:
            if name == "role" and (value or "").lower() in NOT_TEXT_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
        return False

    def _is_doubtful(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body") or tag in ALWAYS_TEXT:
            return False
        if self.count["article"] or self.count["main"]:  # an article may be about advertising or cookies
            classes = next((value or "" for name, value in attrs if name == "class"), "")
            words = [{w.lower() for w in WORD.findall(c)} for c in classes.split()]
            return tag == "form" or any(not w.isdisjoint(NOT_TEXT_WORDS) and w <= NOT_TEXT_WORDS | NEUTRAL_WORDS for w in words)
        return tag == "form" or any(
            name in ("class", "id") and value and not NOT_TEXT_WORDS.isdisjoint(w.lower() for w in WORD.findall(value)) for name, value in attrs
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" ") if tag != "hr" else self._end_block()
            return
        if tag in BLOCKS:
            if self.count["p"]:
                self._close({"p"}, {"td", "th", "table", "button"})
            if tag in CLOSED_BY_NEXT:
                self._close(CLOSED_BY_NEXT[tag], {"ul", "ol", "dl", "table", "select"})
            self._end_block()
        elif tag == "a" and self.count["a"]:
            self._close({"a"}, BLOCKS)
        at = self.open[-1][1]
        skipped = self.skipped[at] or self._is_skipped(tag, attrs)
        doubtful = not skipped and self._is_doubtful(tag, attrs)
        if tag in BLOCKS or doubtful or skipped and not self.skipped[at]:
            self.tags.append(tag)
            self.parents.append(at)
            self.skipped.append(skipped)
            self.doubtful.append(doubtful)
            at = len(self.tags) - 1
        self.open.append((tag, at))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash means nothing

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0:
            self._close({tag}, set())
        elif tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1][1]]:
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data.strip())

    def finish(self) -> None:
        if self.rawdata.startswith("<!--"):  # a comment without an end goes on to the end of the page
            self.rawdata = ""
        self.close()
        while len(self.open) > 1:
            self._pop()
        self._end_block()


def _without_doubtful(tree: PageTree) -> list[tuple[int, str, int]]:
    """The page's blocks but those in doubtful elements that hold neither its article nor most of its paragraph text."""
    if not any(tree.doubtful):
        return tree.blocks
    n = len(tree.tags)
    length, in_paragraph = [0] * n, [False] * n
    for k in range(n):
        in_paragraph[k] = tree.tags[k] == "p" or k > 0 and in_paragraph[tree.parents[k]]
    for at, text, in_links in tree.blocks:
        length[at] += len(text) - in_links if in_paragraph[at] else 0
    for k in range(n - 1, 0, -1):
        length[tree.parents[k]] += length[k]
    # comments and teasers are often articles too, but marked as such or shorter
    articles = [k for k in range(n) if tree.tags[k] in ("article", "main") and not tree.doubtful[k] and length[k]]
    opened, k = set(), max(articles, key=lambda k: length[k], default=-1)
    while k >= 0:
        opened.add(k)
        k = tree.parents[k]
    out = [False] * n
    for k in range(1, n):
        closed = tree.doubtful[k] and tree.tags[k] not in ARTICLE_HOLDERS and k not in opened and 2 * length[k] <= length[0]
        out[k] = out[tree.parents[k]] or closed
    return [b for b in tree.blocks if not out[b[0]]]


def main_text(html: str) -> str:
    """The article's blocks, one a line."""
    tree = PageTree()
    tree.feed(html)
    tree.finish()
    blocks = _without_doubtful(tree)
    n = len(tree.tags)
    points, length, linked, links = [0.0] * n, [0] * n, [0] * n, [0] * n
    for at, text, in_links in blocks:
        length[at] += len(text)
        linked[at] += in_links
        links[at] += in_links > 0
        worth = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        holder = tree.parents[at] if tree.tags[at] in PARAGRAPHS and at else at
        for level in range(6):
            if holder < 0:
                break
            points[holder] += worth / (1, 2, 6, 9, 12, 15)[level]
            holder = tree.parents[holder]
    for k in range(n - 1, 0, -1):  # children come after their parents
        up = tree.parents[k]
        length[up] += length[k]
        linked[up] += linked[k]
        links[up] += links[k]
    density = [b / a if a else 0.0 for a, b in zip(length, linked)]
    score = [p * (1 - d) for p, d in zip(points, density)]
    best = max(range(n), key=lambda k: (score[k], -k))
    if not length[best]:
        return ""

    around, k = [], best
    while k >= 0:
        around.append(k)
        k = tree.parents[k]
    whole = [k for k in around if tree.tags[k] == "article"] or [k for k in around if tree.tags[k] == "main"]

    top = whole[-1] if whole else best

    def stays(k: int) -> bool:
        if k == top:
            return True
        if tree.parents[k] != tree.parents[top] or density[k] >= 0.3:
            return False
        if not whole:
            return True
        is_text = tree.tags[k] in HEADINGS or tree.tags[k] == "p" and length[k] > 80
        return top == best and (is_text or score[k] >= max(2.0, 0.2 * score[best]))  # an article in several parts

    kept = [False] * n
    for k in range(n):
        is_menu = not whole and tree.tags[k] in LIST_LIKE and k not in around and links[k] >= 3 and density[k] > 0.6
        kept[k] = not is_menu and (stays(k) or k > 0 and kept[tree.parents[k]])
    return "\n".join(text for at, text, _ in blocks if kept[at])


def extract_text(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """`df` without its html, plus the main text of each page and n_chars, its length.

    Each block of the article is one line, with its white space reduced to single
    spaces.  Null or empty pages, and pages of menus and notices only, give the empty
    text.  Every row gives one row; columns with the new names are replaced.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) if p else "" for p in pages], dtype=object)

    return df.withColumn(into, extracted(whole_text(html))).drop(*({html} - {into})).withColumn("n_chars", F.length(into).cast("long"))
