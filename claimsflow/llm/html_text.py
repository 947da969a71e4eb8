"""Main text of web pages by composite text density.

A page becomes a tree of block elements. Menus, forms, adverts, comments and
other parts that announce themselves by tag, role, class or id are left out.
For the rest, a node's density is its characters per tag, scaled down where
much of the text sits in links. The node whose children's densities sum
highest holds the article; the lowest density on its path to the body is the
threshold that other parts must reach to be kept with it. Where that node lies in
an <article> or <main>, the whole of it is kept, with its headings and short
paragraphs, and only further <article> and <main> elements can join it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import takewhile
from math import e, log

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)
    |(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z))""", re.S | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")

# Elements whose content is never page text; their end tag is searched as plain text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
# Elements that never hold main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head",
         "object", "video", "audio", "canvas", "fieldset"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Classes, ids and roles that mark a part as something other than the article.
BOILERPLATE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
               "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "notices", "notification", "pagination",
               "popup", "promo", "recommended", "related", "respond", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
               "ad-banner", "ad-container", "ad-slot", "ad-wrapper", "adsbygoogle", "comment-list", "comment-section",
               "comments-area", "comments-section", "user-comments", "cookie-banner", "cookie-consent", "cookie-notice",
               "main-menu", "main-nav", "nav-menu", "site-footer", "site-header", "site-nav", "page-footer",
               "newsletter-signup", "related-articles", "related-links", "related-posts", "search-form",
               "share-buttons", "share-links", "social-links", "social-share", "widget-area"}
# Words in names joined by - or _ that mark page furniture too, unless a word before them only says
# whether the page has some.
NAME_PARTS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
              "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
              "notice", "notices", "pagination", "popup", "promo", "sidebar", "signup", "sponsored", "subscribe",
              "toolbar"}
MENTIONS = {"has", "no", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WHOLE = {"html", "body", "main", "article"}


class Node:
    """A block element: its text pieces and children in page order, and its totals.

    ``named`` says that its class or id is one of page furniture.
    """

    __slots__ = ("tag", "parent", "parts", "skip", "named", "chars", "tags", "link_chars", "links", "density")

    def __init__(self, tag: str, parent: Node | None, skip: bool, named: bool = False):
        self.tag, self.parent, self.parts, self.skip, self.named = tag, parent, [], skip, named
        self.chars = self.tags = self.link_chars = self.links = 0
        self.density = 0.0


def _names_furniture(names: str) -> bool:
    """Whether one of the class names, ids or roles, in lower case, is that of page furniture."""
    for name in names.split():
        if name in BOILERPLATE:
            return True
        said = takewhile(lambda part: part not in MENTIONS, re.split("[-_]", name))
        if not NAME_PARTS.isdisjoint(said):
            return True
    return False


def _furniture(tag: str, attrs: str) -> tuple[bool, bool]:
    """Whether an element is no page text by its tag, role or being hidden, and whether by class or id."""
    if tag in ASIDE:
        return True, False
    if tag in WHOLE or not attrs or attrs.isspace():
        return False, False
    named = False
    for name, *values in ATTRIBUTE.findall(attrs):
        value, name = "".join(values).lower(), name.lower()
        if name == "hidden" or name == "aria-hidden" and value.strip() == "true":
            return True, False
        if name in ("class", "id", "role") and _names_furniture(value):
            if name == "role":
                return True, False
            named = tag not in HEADINGS
    return False, named


def _skip_named(nodes: list[Node]) -> None:
    """Skip the parts that a class or id marks.

    A part with most of the page's text is kept whatever its name, except where
    the page has its <article> or <main> elsewhere.
    """
    if not any(n.named for n in nodes):
        return
    size = {id(n): n.chars for n in nodes}
    for node in reversed(nodes[1:]):
        size[id(node.parent)] += size[id(node)]
    inside, around = set(), set()
    for node in nodes:
        if node.tag in ("article", "main") and size[id(node)] or id(node.parent) in inside:
            inside.add(id(node))
    for node in reversed(nodes):
        if id(node) in inside or id(node) in around:
            around.add(id(node.parent))
    for node in nodes[1:]:
        most = 2 * size[id(node)] > size[id(nodes[0])] and (not inside or id(node) in inside or id(node) in around)
        node.skip |= node.parent.skip or node.named and not most


def parse(page: str) -> list[Node]:
    """Block elements in page order; the first is the root. Bad markup never fails."""
    root = Node("html", None, False)
    # Open elements: tag, block element that takes their text, and place of the nearest block tag.
    nodes, open_tags, at, in_link = [root], [("html", root, 0)], 0, 0
    n_open: Counter[str] = Counter()
    while True:
        found = MARKUP.search(page, at)
        node = open_tags[-1][1]
        piece = page[at:found.start() if found else len(page)]
        if piece and not node.skip:
            piece = html.unescape(piece) if "&" in piece else piece
            node.parts.append(piece)
            size = len(piece) if not piece.isspace() else 0
            node.chars += size
            node.link_chars += size * (in_link > 0)
        if not found:
            _skip_named(nodes)
            return nodes
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            if n_open[tag]:
                while True:
                    name = open_tags.pop()[0]
                    n_open[name] -= 1
                    in_link -= name == "a"
                    if name == tag:
                        break
            if tag not in INLINE:
                open_tags[-1][1].parts.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            if tag != "wbr":
                node.parts.append(" ")
            continue
        if tag not in INLINE:
            ended = ENDS.get(tag, {"p"})
            depth = open_tags[-1][2]
            while depth and open_tags[depth][0] == "p" and "p" not in ended:
                depth = open_tags[depth - 1][2]
            if depth and open_tags[depth][0] in ended:
                closed = Counter(t for t, _, _ in open_tags[depth:])
                n_open.subtract(closed)
                in_link -= closed["a"]
                del open_tags[depth:]
            node = open_tags[-1][1]
        skip, named = (True, False) if node.skip else _furniture(tag, found["attrs"])
        n_open[tag] += 1
        if tag == "a":
            in_link += 1
            node.links += 1
        if tag in INLINE and skip == node.skip and not named:
            node.tags += 1
            open_tags.append((tag, node, open_tags[-1][2]))
            continue
        child = Node(tag, node, skip, named)
        node.parts.append(child)
        nodes.append(child)
        open_tags.append((tag, child, open_tags[-1][2] if tag in INLINE else len(open_tags)))


def _score(nodes: list[Node]) -> None:
    """Add up the totals from the leaves and set each node's composite density."""
    for node in reversed(nodes):
        if node.parent is not None and not node.skip:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.links += node.links
    root = nodes[0]
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.chars and not node.skip:
            c, t = node.chars, max(1, node.tags)
            lc, lt = max(1, node.link_chars), max(1, node.links)
            base = log(c / max(1, c - node.link_chars) * node.link_chars + share * c + e)
            node.density = c / t * max(0.0, log(max(1.0, c / lc * t / lt)) / max(1.0, log(max(base, 1.0) + e - 1)))


def _text(node: Node, out: list[str]) -> None:
    stack = [iter((node,))]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            out.append(" ")
        elif isinstance(part, str):
            out.append(part)
        elif not part.skip:
            out.append(" ")
            stack.append(iter(part.parts))


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, joined by single spaces; empty if none."""
    if not page:
        return ""
    nodes = parse(page)
    _score(nodes)
    kept = [n for n in nodes if not n.skip]
    sums = {id(n): sum(p.density for p in n.parts if isinstance(p, Node)) for n in kept}
    best = max(kept, key=lambda n: (sums[id(n)], n.density))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    whole = [n for n in path if n.tag in ("article", "main")]
    threshold = min((n.density for n in path if n.tag != "html"), default=0.0)
    out: list[str] = []
    if whole:
        taken = set()
        for node in kept:
            if id(node.parent) in taken:
                taken.add(id(node))
            elif node is whole[-1] or node.tag in ("article", "main") and node.density >= threshold:
                taken.add(id(node))
                _text(node, out)
    else:
        on_path = {id(n) for n in path}
        stack = [iter((best,) if best is nodes[0] else nodes[0].parts)]
        while stack:
            part = next(stack[-1], None)
            if part is None:
                stack.pop()
            elif isinstance(part, str):
                out.append(part)
            elif part is best or id(part) not in on_path and part.density >= threshold:
                _text(part, out)
            elif id(part) in on_path:
                stack.append(iter(part.parts))
    return " ".join("".join(out).split())


def extract_main_text(page: Column) -> Column:
    """Main text of a column of HTML; null, empty and text-free pages give ''."""
    return F.pandas_udf(lambda pages: pages.map(main_text), "string")(F.coalesce(page, F.lit("")))
