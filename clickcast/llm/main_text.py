"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them to its container, half
of them to the next one up, less to those above. A container's score is discounted by its link
density. The best container is kept together with those siblings that score well themselves.
What is never an article (menus, headers, footers, sidebars, notices, adverts, forms, scripts,
styles, reader comments) is left out of scoring and text alike. Names of classes and ids are weak
evidence, though: themes name the wrapper of a whole page after its sidebar, and some sites put all
of it into a form. What decides is the text outside: if a paragraph remains there, the named element
is furniture, however long; if none does, it wraps the article and is scored like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.llm.words import text_chunks

#: Elements whose content is no article text.
LEFT_OUT = frozenset(
    "head script style noscript template iframe object svg canvas nav aside footer button select textarea "
    "dialog menu audio video map".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr br".split())
#: Elements that hold paragraphs rather than being one.
CONTAINERS = frozenset("html body main article section div td".split())
#: Class and id names of page furniture, as whole words of the name. Page builders call every block a widget.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo|sidebar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"recommended|comments?|commentlist|disqus|replies|pagination|pager|toolbar|(?<!elementor-)widget)(?:$|[\s_-])", re.I)
#: Those of text that can be longer than the article; "has-comments" and the like describe a layout instead.
BESIDE_ARTICLE = re.compile(
    r"(?!(?:.*[_-])?(?:has|with|no)[_-])(?:.*[_-])?(?:cookies?|consent|related|recommended|comments?|commentlist|disqus|replies)"
    r"(?:$|[_-](?!open$|closed$|enabled$))", re.I)
ROLES = frozenset("navigation banner contentinfo complementary search menu menubar dialog alert".split())
#: An open element of the first set is closed by the start of one of the second.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"}}
#: Shorter paragraphs earn nothing; siblings stay from this share of the best score on.
LEAST_CHARS, SIBLING_SHARE = 25, 0.2


class PageTree(HTMLParser):
    """The elements of a page in order, each after its parent, and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.out = ["html"], [-1], [False]
        self.names: dict[int, list[str]] = {}  # what may be furniture, by the names that say so
        self.runs: list[tuple[int, list[tuple[int, str, bool]]]] = []  # element, its text with the innermost element, in a link
        self.built: set[int] = set()  # blocks of a page builder, which wraps every paragraph or heading on its own
        self.open, self.words, self.links = [0], [], 0
        cut = html.rfind("<")
        unfinished = cut > html.rfind(">") and (html[cut + 1:cut + 2].isalpha() or html[cut + 1:cut + 2] in ("/", "!", "?"))
        self.feed(html[:cut] if unfinished else html)
        self.close()
        self.end_block()
        if self.names:
            self.leave_out_furniture()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        for owner, words in self.runs:
            words = [word for word in words if not self.out[word[0]]]
            if text := " ".join("".join(data for _, data, _ in words).split()):
                self.blocks.append((owner, text, min(sum(len(data.strip()) for _, data, link in words if link), len(text))))

    def end_block(self) -> None:
        if self.words:
            owner = self.open[-1]
            while self.tags[owner] in INLINE:
                owner = self.parents[owner]
            self.runs.append((owner, self.words))
            self.words = []

    def leave_out_furniture(self) -> None:
        """Leave out the elements with furniture's names, but none that wraps the article.

        An element wraps it if it holds the page's main element or longest article, or if no paragraph
        is left outside the named elements: then the outermost ones of the names with most of the text are
        opened, until one appears. Comments and the like are only opened if they are all there is.
        """
        size = len(self.tags)
        chars, plain = [0] * size, [0] * size  # all, and those outside links
        for owner, words in self.runs:
            for _, data, link in words:
                n = len(data.strip())
                chars[owner] += n
                plain[owner] += 0 if link else n
        for element in range(size - 1, 0, -1):  # children come after their parents
            chars[self.parents[element]] += chars[element]
            plain[self.parents[element]] += plain[element]
        beside = {i for i, names in self.names.items() if any(map(BESIDE_ARTICLE.match, names))}
        articles = [i for i in range(size) if self.tags[i] == "article" and chars[i] and i not in beside]
        around_main, around_article = set(), set()
        for around, inner in ((around_main, [i for i in range(size) if self.tags[i] == "main" and chars[i]]),
                              (around_article, [max(articles, key=chars.__getitem__)] if articles else [])):
            for element in inner:
                while (element := self.parents[element]) >= 0 and element not in around:
                    around.add(element)
        let_in = around_main | {i for i in around_article if i not in beside or 2 * plain[i] > plain[0]}
        let_in |= {i for i in self.names if self.tags[i] == "article"}
        closed = [i in self.names and i not in let_in for i in range(size)]
        while True:
            outermost = [0] * size  # the outermost closed element around each, 0 if there is none
            for element in range(1, size):
                outermost[element] = outermost[self.parents[element]] or element * closed[element]
            held: dict[tuple[str, ...], int] = {}
            some, paragraph = False, False
            for owner, words in self.runs:
                n, linked = sum(len(data.strip()) for _, data, _ in words), sum(len(data.strip()) for _, data, link in words if link)
                if not outermost[owner]:
                    some |= n > 0
                    paragraph |= n >= LEAST_CHARS and 2 * linked < n
                elif outermost[owner] not in beside:
                    names = tuple(self.names[outermost[owner]])
                    held[names] = held.get(names, 0) + n - linked
            if paragraph or not any(held.values()):
                break
            most = max(held, key=held.__getitem__)
            for element in {i for i in outermost if i and i not in beside and tuple(self.names[i]) == most}:
                closed[element] = False
        if some or not beside:
            for element in range(1, size):
                self.out[element] |= closed[element] or self.out[self.parents[element]]

    def close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.links -= self.tags[element] == "a"
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append((0, " ", False))
        if tag not in INLINE:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                inner = self.tags[self.open[depth]]
                if inner == "p" or tag in CLOSED_BY.get(inner, ()):
                    self.close_to(depth)
                    break
                if inner not in INLINE:
                    break
        if tag in EMPTY:
            return
        parent = self.open[-1]
        given = {name: value or "" for name, value in attrs}
        inside_article = any(self.tags[i] in ("article", "main") for i in self.open)
        role = given.get("role", "").lower()
        names = [name for key in ("class", "id") for name in given.get(key, "").split() if FURNITURE.search(name)]
        if tag == "form" or role == "form":
            names.append("<form>")
        if names and tag not in ("html", "body", "main"):
            self.names[len(self.tags)] = names
        if "elementor-widget" in given.get("class", "").split():
            self.built.add(len(self.tags))
        self.tags.append(tag)
        self.parents.append(parent)
        self.out.append(bool(
            self.out[parent] or tag in LEFT_OUT or tag == "header" and not inside_article or role in ROLES or "hidden" in given))
        self.open.append(len(self.tags) - 1)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self.close_to(depth)
                break
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.words.append((self.open[-1], data, self.links > 0))


def best_containers(tree: PageTree) -> set[int]:
    """The elements whose text is the page's main text."""
    size = len(tree.tags)
    points, chars, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in tree.blocks:
        chars[element] += len(text)
        linked[element] += links
        if len(text) >= LEAST_CHARS:
            earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
            above = element if tree.tags[element] in CONTAINERS else tree.parents[element]
            for share in (1, 2, 6, 9, 12):
                if above < 0:
                    break
                points[above] += earned / share
                above = tree.parents[above]
    for element in range(size - 1, 0, -1):  # children come after their parents
        chars[tree.parents[element]] += chars[element]
        linked[tree.parents[element]] += linked[element]
    score = [p * (1 - linked[i] / chars[i]) if chars[i] else 0.0 for i, p in enumerate(points)]
    best = max(range(size), key=score.__getitem__)
    if not score[best]:
        articles = [i for i in range(size) if tree.tags[i] in ("article", "main") and chars[i]]
        return {articles[0]} if articles else {0}
    above = best
    while above > 0:  # a part of an article stands for all of it
        if tree.tags[above] in ("article", "main"):
            return {above}
        above = tree.parents[above]
    wrapper = best
    while wrapper > 0 and wrapper not in tree.built and chars[tree.parents[wrapper]] == chars[wrapper]:
        wrapper = tree.parents[wrapper]
    kept = {best}
    siblings_of = wrapper if wrapper in tree.built else best
    parent = tree.parents[siblings_of]
    for element in range(1, size):
        if tree.parents[element] == parent and element != siblings_of and chars[element]:
            density = linked[element] / chars[element]
            if score[element] >= SIBLING_SHARE * score[best] or (
                    (tree.tags[element] not in CONTAINERS or element in tree.built) and density < 0.25):
                kept.add(element)
    return kept


def main_text(html: str | None) -> str:
    """The blocks of the main text in page order, one a line; empty if the page has none.

    White space inside a block (line breaks too) becomes one space. Null counts as an empty page.
    """
    tree = PageTree(html or "")
    if not tree.blocks:
        return ""
    inside = [False] * len(tree.tags)
    kept = best_containers(tree)
    for element, parent in enumerate(tree.parents):
        inside[element] = element in kept or parent >= 0 and inside[parent]
    return "\n".join(text for element, text, _ in tree.blocks if inside[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = [main_text(html) for html in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
