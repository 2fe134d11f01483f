"""Main text of web pages: boosted trees over the nodes of a page, decoded down the tree.

A page is read into a tree of its block elements. Each node gets features of its subtree (text and link
density, sentences, paragraphs), its place (depth, siblings) and the words in its tag, class, id and role.
Boosted trees give each node a probability of being main text. The decoder then picks the likeliest
consistent choice for the whole tree: main text may begin at any node and unwanted parts inside it may
be cut out, but nothing below such a part comes back.

Pages are not labelled, so the trees learn from pages that mark their article with a semantic element.
Half of the examples hide those names, so that density and place must carry the decision there.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.llm.boosted_trees import BoostedTrees

# A quote opens a value only after an equals sign, and one that is never closed is an ordinary character. A tag
# that is never closed takes the rest of the page. No part is read twice, so time grows with the page.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_END = re.compile(r"[.!?](?:\s|$)")
# Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "title", "canvas", "math"}
# Those of them that hold no elements: they end at their own end tag only, or with the page.
RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>", re.I | re.A) for t in ("script", "style", "noscript", "textarea", "iframe", "title")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "div", "section", "main", "blockquote", "td", "th", "nav", "aside", "footer", "header", "form"}
# Words in the names of elements that hold main text, and of those that do not.
MAIN_WORDS = set("article main content post entry story body text".split())
OTHER_WORDS = set(
    "nav menu navigation breadcrumb breadcrumbs header footer foot aside sidebar side ad ads advert advertisement sponsor sponsored promo banner "
    "notice cookie cookies consent popup modal form login search subscribe newsletter share social related recommended comment comments reply "
    "replies disqus discussion widget toolbar copyright legal pagination pager tags meta".split()
)
# Those of them that also name subjects, as in share-price: they count only where there are no sentences.
SUBJECT_WORDS = {"share", "social", "related", "side", "banner", "legal", "tags", "story", "reply", "discussion", "promo", "form", "foot", "notice"}
# Headings over what readers write, whatever the names of the elements around it.
_COMMENTS = re.compile(r"\W*(?:\d+ )?(?:(?:reader|user|your) )?(?:comments?|replies|responses)\b[\W\d]*\Z", re.I)
MAIN_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "form"}
HEADINGS, WHOLE = {"h2", "h3", "h4", "h5", "h6"}, {"", "html", "body", "main", "article"}
BATCH_PAGES = 256


@dataclass
class Page:
    """Block elements in page order, and the runs of text as (node, block, text)."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    runs: list[tuple[int, int, str]] = field(default_factory=list)
    links: list[int] = field(default_factory=lambda: [0])  # characters of link text directly in a node


def read_page(source: str) -> Page:
    """Read HTML as browsers do in outline: unclosed and stray tags are put up with.

    An unseen element leaves no trace once it is closed. One that is never closed ends with its parent;
    only the text directly in it is left out then, since what follows may be the rest of the page."""
    page = Page()
    stack = [0]
    opened: Counter[str] = Counter()  # elements on the stack by tag
    block = at = 0
    in_link = False
    before: dict[int, tuple[int, int, bool]] = {}  # block, runs and in_link where an unseen element begins

    def close(k: int) -> None:
        """End the element at place ``k`` of the stack and all in it."""
        opened.subtract(page.tags[n] for n in stack[k:])
        del stack[k:]

    def enter(tag: str, names: str) -> None:
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.names.append(names)
        page.links.append(0)
        stack.append(len(page.tags) - 1)
        opened[tag] += 1

    while True:
        found = _TAG.search(source, at)
        text = source[at : found.start() if found else len(source)]
        if text and stack[-1] not in before:
            text = html.unescape(text) if "&" in text else text
            page.runs.append((stack[-1], block, text))
            if in_link:
                page.links[stack[-1]] += len(text)
        if not found:
            return page
        at = found.end()
        if not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if tag == "a":
            in_link = not closing
        if tag in UNSEEN:
            if closing:
                if opened[tag]:
                    k = next(k for k in range(len(stack) - 1, 0, -1) if page.tags[stack[k]] == tag)
                    ended = stack[k]
                    close(k)
                    node = -1
                    while node != ended:  # forget it and all that began in it
                        node, (block, runs, in_link) = before.popitem()
                    del page.runs[runs:]
                    for values in (page.tags, page.parents, page.names, page.links):
                        del values[node:]
            elif found[3].endswith("/"):
                pass
            elif tag in RAW_END:
                end = RAW_END[tag].search(source, at)
                at = end.end() if end else len(source)
            else:
                before[len(page.tags)] = (block, len(page.runs), in_link)
                enter(tag, "")
            continue
        if tag == "br":
            page.runs.append((stack[-1], block, " "))
        if tag in INLINE or tag in VOID and tag != "hr":
            continue
        block += 1
        if closing:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if page.tags[stack[k]] == tag))
            continue
        if tag == "hr":
            continue
        if page.tags[stack[-1]] == "p" or page.tags[stack[-1]] == "head" and tag == "body":
            close(len(stack) - 1)
        ends = ENDS.get(tag, ())
        for k in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ends) else ():
            if page.tags[stack[k]] in ends:
                close(k)
                break
            if page.tags[stack[k]] in SCOPES:
                break
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
        enter(tag, names)


def node_features(page: Page, named: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Features of each node, and the characters of text directly in it."""
    n = len(page.tags)
    own, sentences, runs = [0] * n, [0] * n, [0] * n
    comments = set()  # elements that such a heading stands in
    for node, _, text in page.runs:
        if text.strip():
            if page.tags[node] in HEADINGS and page.tags[page.parents[node]] not in WHOLE and _COMMENTS.match(text.strip()):
                comments.add(page.parents[node])
            own[node] += len(text)
            runs[node] += 1
            sentences[node] += len(_SENTENCE_END.findall(text))
    chars, links, ends, pieces, nodes = own[:], page.links[:], sentences[:], runs[:], [1] * n
    paragraphs = [int(t == "p") for t in page.tags]
    children = [0] * n
    for k in range(n - 1, 0, -1):
        up = page.parents[k]
        for sums in (chars, links, ends, pieces, nodes, paragraphs):
            sums[up] += sums[k]
        children[up] += 1
    depth, main, other, place = [0] * n, [0] * n, [0] * n, [0] * n
    within = [0] * n  # what the closest element with a telling name says: 1 main text, -1 not
    met = [0] * n
    rows = []
    for k in range(n):
        up = page.parents[k]
        if k:
            depth[k] = depth[up] + 1
            met[up] += 1
            place[k] = met[up]
            if named:
                words = {w.lower() for w in _WORD.findall(page.names[k])} | {page.tags[k]}
                main[k] = len(words & MAIN_WORDS) if page.tags[k] != "body" else 0
                if ends[k] > pieces[k] / 2:
                    words -= SUBJECT_WORDS
                other[k] = len(words & OTHER_WORDS) + (k in comments)
            within[k] = -1 if other[k] else 1 if main[k] else within[up]
        size = chars[k]
        rows.append((
            np.log1p(size), size / max(1, chars[0]), size / max(1, chars[up] if k else size), links[k] / max(1, size), size / nodes[k],
            ends[k] / max(1, pieces[k]), np.log1p(paragraphs[k]), depth[k], place[k] / max(1, children[up] if k else 1),
            children[up] if k else 0, main[k] > 0, other[k] > 0, within[k], page.tags[k] in ("p", "h1", "h2", "h3", "pre", "blockquote"),
        ))
    return np.array(rows, float), np.array(own, float)


def semantic_labels(page: Page) -> np.ndarray | None:
    """1 for nodes whose closest semantic element is an article; None if a page has no article."""
    inside = [0]
    for tag, names, up in list(zip(page.tags, page.names, page.parents))[1:]:
        words = {w.lower() for w in _WORD.findall(names)}
        other = tag in OTHER_TAGS or bool(words & OTHER_WORDS)
        inside.append(1 if tag in MAIN_TAGS else 0 if other else inside[up])
    return np.array(inside, float) if any(inside) else None


def decode(page: Page, probability: np.ndarray, own: np.ndarray) -> list[bool]:
    """Nodes that are main text in the likeliest consistent choice for the whole tree.

    A node lies before, in, or cut out of main text. Below a node that lies before it, main text may
    begin; below one in it, a part may be cut out; below a part cut out, all is cut out."""
    weight = 1 + own
    yes, no = weight * np.log(probability + 1e-9), weight * np.log(1 - probability + 1e-9)
    before, inside, out = no.tolist(), yes.tolist(), no.tolist()
    for k in range(len(before) - 1, 0, -1):
        up = page.parents[k]
        before[up] += max(before[k], inside[k])
        inside[up] += max(inside[k], out[k])
        out[up] += out[k]
    chosen = [inside[0] > before[0]]
    cut = [False]
    for k in range(1, len(before)):
        up = page.parents[k]
        cut.append(cut[up] or chosen[up] and out[k] > inside[k])
        chosen.append(not cut[k] and (chosen[up] or inside[k] > before[k]))
    return chosen


def text_of(page: Page, chosen: list[bool]) -> str:
    """Text of the chosen nodes: white space within a block is one space, each block is one line."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.runs:
        if chosen[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _examples(source: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training rows of one page: as it is, with names hidden, and with a menu inside
    the article and a side column that reads like one."""
    page = read_page(source)
    label = semantic_labels(page)
    if label is None:
        return []
    out = [(node_features(page, named)[0], label) for named in (True, False)]
    other = re.search(r"<(nav|aside|footer)\b.*?</\1>", source, re.S | re.I)
    article = re.search(r"<(article|main)\b[^>]*>(.*?)</\1>", source, re.S | re.I)
    heading = re.search(r"</h1>|</p>", article[2], re.I) if article else None
    if other and heading:
        at = article.start(2) + heading.end()
        mixed = read_page(f"{source[:at]}{other[0]}{source[at : article.end()]}<aside>{article[2]}</aside>{source[article.end() :]}")
        out.append((node_features(mixed)[0], semantic_labels(mixed)))
    return out


def fit_extractor(pages: DataFrame, max_pages: int = 300, id_col: str = "page_id", html_col: str = "html") -> BoostedTrees | None:
    """Trees fitted on at most ``max_pages`` pages with an article, those with the smallest hashes of their ids.

    None if no page marks its article."""
    marked = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)\b"))
    chosen = marked.orderBy(F.xxhash64(id_col), id_col).select(html_col).limit(max_pages)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for source in batch.column(0).to_pylist() for e in _examples(source)]
            for x, y in found:
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), pa.array(y)], ["x", "y"])

    data = chosen.mapInArrow(rows, "x array<double>, y double").collect()
    return BoostedTrees().fit(np.array([r.x for r in data]), np.array([r.y for r in data])) if data else None


def extract_main_text(pages: DataFrame, model: BoostedTrees | None, html_col: str = "html") -> DataFrame:
    """The pages with ``text`` (their main text) and ``n_chars`` in place of their HTML.

    Scripts, styles, form fields and comments in the source are never text. Character references are
    decoded. A null or empty page gives the empty text; a page without any block element is all text.
    Without a model every block is kept. Other columns stay, but ones named ``text`` or ``n_chars`` are
    replaced; repeated pages give repeated rows.
    """
    rows = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars", html_col)], F.col(html_col).alias("text"))
    names = [*rows.columns, "n_chars"]

    def texts(sources: list[str | None]) -> Iterator[str]:
        read = [read_page(s or "") for s in sources]
        nodes = [node_features(p) for p in read]
        p = model.probabilities(np.concatenate([x for x, _ in nodes])) if model else np.ones(sum(len(x) for x, _ in nodes))
        at = 0
        for page, (x, own) in zip(read, nodes):
            yield text_of(page, decode(page, p[at : at + len(x)], own) if len(x) > 1 else [True])
            at += len(x)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_PAGES):
                part = batch.slice(at, BATCH_PAGES)
                found = list(texts(part.columns[-1].to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(tasks, f"{fields}, n_chars long")
