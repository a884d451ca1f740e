"""Main text of web pages, found with a wrapper inferred for every host.

Pages of one host come from few templates. Their element streams are aligned one after the other
into a wrapper, a regular expression without unions: where a page lacks something, the wrapper
gets an optional group; where it returns to something it has passed, the part between becomes a
repeated group; text becomes a slot. Any mix of paragraphs, headings and lists is thus one repeated
group of optional members, and a wrapper is as small as its template, however many pages it covers.

Every slot remembers how much text it held, how much of that were links, and whether the text ever
differed. This tells the article from menus, adverts and template phrases for the whole host at once,
so a page with a short article and a long advert is still cut at the right places.

Each task infers wrappers of the pages it reads; those of one host are then merged in the same way,
so no task ever sees all pages of a large host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.llm.storage import stored

#: Elements inside a line of text; they neither start nor end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without content, and those whose content is never text of the page.
VOID = frozenset("area base br col embed hr input link meta param source track".split())
UNREAD = "script|style|title|textarea|template|noscript|iframe|svg|select|object|canvas|audio|video"
#: An element of the first kind ends where one of the second begins.
IMPLIED_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"},
}
#: Elements, and words in the class, id or role of elements, that hold no part of an article.
OUTSIDE_TAGS = frozenset("head nav footer aside form menu button dialog".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar complementary footer contentinfo copyright cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended "
    "comment comments disqus respond reply replies pagination pager widget toolbar masthead hidden".split()
)
#: Words that mark the article where no ``article`` element does, the surest first.
ARTICLE_WORDS = (("article",), ("articlebody", "post", "entry", "story"), ("main", "content"))
#: Other class names fall into this many kinds, which bounds a wrapper whatever names a site makes up.
NAME_KINDS = 64
#: Share of link text from which a slot counts as a menu; pages that show a phrase to be the template's.
LINK_SHARE = 0.8
TEMPLATE_PAGES = 3
#: Slots a task holds before it hands its wrappers over.
HELD_SLOTS = 50_000
#: Size of all hosts' slot lists up to which every task gets them; beyond it, pages are joined to them.
BROADCAST_BYTES = 32 << 20

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unread>{UNREAD})\b[^>]*(?:/>|>.*?(?:</(?P=unread)\s*>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(^|\s)hidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_KNOWN = OUTSIDE_WORDS | {word for words in ARTICLE_WORDS for word in words} | {"header"}


@lru_cache(maxsize=1 << 14)
def element_name(tag: str, attributes: str) -> str:
    """The element's name in a wrapper: its tag and what its class, id and role say, such as ``div.ad``."""
    tag = re.sub(r"[^a-z0-9:-]", "", tag.lower())
    found = " ".join(value.strip("\"'") for _, value in _NAMES.findall(attributes))
    words = [word.lower() for word in _WORD.findall(found)]
    if tag in ("html", "body", "article", "main"):  # these name the layout of the whole page, too
        words = [word for word in words if word in ("comment", "comments")]
    known = sorted(_KNOWN.intersection(words))
    if _HIDDEN.search(attributes):
        known.append("hidden")
    other = "".join(word for word in words if word not in _KNOWN)
    return ".".join([tag, *known, *([str(crc32(other.encode()) % NAME_KINDS)] if other else [])])


@dataclass
class Block:
    """A run of text that no block element interrupts."""

    path: str  # names from the root to the element that holds it
    text: str
    links: int  # characters of it that are links


def read_page(html: str) -> tuple[list[Block], list[tuple[str, list[str]]]]:
    """The page's blocks in order, and the children of each element as ``(path, names)``."""
    stack: list[tuple[str, str, list[str]]] = [("", "", [])]  # tag, path, children
    blocks: list[Block] = []
    elements: list[tuple[str, list[str]]] = []
    pieces: list[str] = []
    links, in_link, end = 0, False, 0

    def close_block():
        nonlocal links, in_link
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(stack[-1][1], text, min(links, len(text))))
            stack[-1][2].append("#")
        pieces.clear()
        links, in_link = 0, False

    def close_elements(depth: int):
        while len(stack) > depth:
            _, path, children = stack.pop()
            elements.append((path, children))

    for token in _TOKEN.finditer(html):
        if token.start() > end:
            pieces.append(html[end : token.start()])
            if in_link:
                links += token.start() - end
        end = token.end()
        tag = (token["tag"] or "").lower()
        if tag in ("br", "wbr"):
            pieces.append(" " if tag == "br" else "")
        elif tag in INLINE:
            in_link = in_link if tag != "a" else not token["end"]
        elif tag:
            close_block()
            if tag in VOID:
                continue
            if token["end"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    close_elements(depth)
                continue
            ends = IMPLIED_ENDS.get(tag, ())
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] in ends):
                close_elements(len(stack) - 1)
            name = element_name(tag, token["rest"])
            _, path, children = stack[-1]
            if path.endswith("/" + name) and tag != "li":  # equal elements in each other count as one
                stack.append((tag, path, []))
                continue
            children.append(name)
            stack.append((tag, f"{path}/{name}", []))
    pieces.append(html[end:])
    close_block()
    close_elements(0)
    return blocks, elements


@dataclass
class Slot:
    """What the text at one place of a template looked like over all pages."""

    pages: int = 0
    chars: int = 0
    links: int = 0
    text: int | None = None  # CRC-32 of the text, -1 once it has differed


@dataclass
class Element:
    """The content of an element: groups in order, each with its members and whether it repeats."""

    seen: int = 0
    groups: list[tuple[list[str], bool]] = field(default_factory=list)
    present: dict[str, int] = field(default_factory=dict)

    def align(self, names: list[str]) -> None:
        """Fit one more sequence of children into the groups."""
        last = -1
        for name in names:
            at = next((i for i, (members, _) in enumerate(self.groups) if name in members), None)
            if at is None:
                last += 1
                self.groups.insert(last, ([name], False))
            elif at > last:
                last = at
            elif at < last or not self.groups[at][1]:
                members = [member for group, _ in self.groups[at : last + 1] for member in group]
                self.groups[at : last + 1] = [(members, True)]
                last = at

    def add(self, names: list[str]) -> None:
        self.seen += 1
        for name in set(names):
            self.present[name] = self.present.get(name, 0) + 1
        self.align(names)

    def merge(self, other: Element) -> None:
        for members, repeats in other.groups:
            if repeats:
                self.align(members * 2)
        self.align([member for members, _ in other.groups for member in members])
        self.seen += other.seen
        for name, count in other.present.items():
            self.present[name] = self.present.get(name, 0) + count


class Wrapper:
    """The template of a host's pages."""

    def __init__(self):
        self.elements: dict[str, Element] = {}
        self.slots: dict[str, Slot] = {}

    def add_page(self, html: str) -> None:
        blocks, elements = read_page(html)
        for path, names in elements:
            self.elements.setdefault(path, Element()).add(names)
        texts: dict[str, list[Block]] = {}
        for block in blocks:
            texts.setdefault(block.path, []).append(block)
        for path, found in texts.items():
            text = crc32("\n".join(block.text for block in found).encode("utf-8", "replace"))
            chars = sum(len(block.text) for block in found)
            self._add_slot(path, Slot(1, chars, sum(block.links for block in found), text))

    def _add_slot(self, path: str, more: Slot) -> None:
        slot = self.slots.setdefault(path, Slot())
        slot.text = more.text if slot.text in (None, more.text) else -1
        slot.pages += more.pages
        slot.chars += more.chars
        slot.links += more.links

    def merge(self, other: Wrapper) -> None:
        for path, element in other.elements.items():
            self.elements.setdefault(path, Element()).merge(element)
        for path, slot in other.slots.items():
            self._add_slot(path, slot)

    def dump(self) -> str:
        elements = {path: [e.seen, e.groups, e.present] for path, e in self.elements.items()}
        return json.dumps([elements, {path: [s.pages, s.chars, s.links, s.text] for path, s in self.slots.items()}])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        elements, slots = json.loads(text)
        wrapper = cls()
        for path, (seen, groups, present) in elements.items():
            wrapper.elements[path] = Element(seen, [(members, repeats) for members, repeats in groups], present)
        wrapper.slots = {path: Slot(*values) for path, values in slots.items()}
        return wrapper

    def expression(self, path: str = "") -> str:
        """The wrapper as a regular expression over elements; ``#`` is a text slot."""
        element = self.elements.get(path, Element())
        parts = []
        for members, repeats in element.groups:
            inner = []
            for name in members:
                text = "#" if name == "#" else f"<{name}>{self.expression(f'{path}/{name}')}</{name.split('.')[0]}>"
                optional = element.present[name] < element.seen
                inner.append(f"({text})?" if optional else text)
            parts.append(f"({''.join(inner)})+" if repeats else "".join(inner))
        return "".join(parts)

    def _repeats(self, path: str) -> bool:
        """Whether the element, or one around it, may occur several times on a page."""
        names = path.split("/")[1:]
        around = ["/".join(["", *names[:i]]) for i in range(len(names))]
        return any(
            repeats and name in members
            for parent, name in zip([*around, path], [*names, "#"]) if parent in self.elements
            for members, repeats in self.elements[parent].groups
        )

    def article_slots(self) -> tuple[list[str], list[str]]:
        """Paths of the slots that hold the article, and those that do on pages without any of these."""
        texts = {
            path: slot for path, slot in self.slots.items()
            if not outside_article(path) and slot.links < LINK_SHARE * slot.chars
        }
        inside = next(filter(None, (
            [path for path in texts if any(w in name.split(".") for name in path.split("/") for w in words)]
            for words in ARTICLE_WORDS
        )), None)
        if inside is None:
            inside = self._densest(texts)
        if any(texts[path].text == -1 for path in inside):
            inside = [
                path for path in inside
                if texts[path].text == -1 or texts[path].pages < TEMPLATE_PAGES or self._repeats(path)
            ]
        return inside, [path for path in texts if path not in inside]

    @staticmethod
    def _densest(texts: dict[str, Slot]) -> list[str]:
        """Slots below the smallest element that holds most of the text."""
        whole = sum(slot.chars - slot.links for slot in texts.values())
        held: dict[str, int] = {}
        for path, slot in texts.items():
            names = path.split("/")
            for i in range(1, len(names) + 1):
                above = "/".join(names[:i])
                held[above] = held.get(above, 0) + slot.chars - slot.links
        tops = [above for above, chars in held.items() if chars >= 0.7 * whole and not above.endswith(("/p", "/li"))]
        top = max(tops, key=lambda above: above.count("/"), default="")
        return [path for path in texts if path == top or path.startswith(top + "/")]


def outside_article(path: str) -> bool:
    """Whether an element on the path is a menu, footer, advert, form, comment or the like."""
    within = False
    for name in path.split("/"):
        tag, *words = name.split(".")
        if tag in OUTSIDE_TAGS or not OUTSIDE_WORDS.isdisjoint(words):
            return True
        if not within and (tag == "header" or "header" in words):
            return True
        within = within or tag in ("article", "main")
    return False


def infer_wrappers(pages: DataFrame, *, host: str = "host", html: str = "html") -> DataFrame:
    """``host`` and ``wrapper`` (for :meth:`Wrapper.load`) of every host, inferred from all its pages."""

    def local(batches) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        held = 0
        for batch in batches:
            for name, page in zip(batch.column(host), batch.column(html)):
                wrapper = wrappers.setdefault(name.as_py(), Wrapper())
                held -= len(wrapper.elements)
                wrapper.add_page(page.as_py() or "")
                held += len(wrapper.elements)
                if held > HELD_SLOTS:
                    yield from _rows(wrappers)
                    wrappers, held = {}, 0
        yield from _rows(wrappers)

    def merge(batches) -> Iterator[pa.RecordBatch]:
        current, whole = None, None
        for batch in batches:
            for name, text in zip(batch.column("host").to_pylist(), batch.column("wrapper")):
                if name != current and whole is not None:
                    yield from _rows({current: whole})
                    whole = None
                current, part = name, Wrapper.load(text.as_py())
                if whole is None:
                    whole = part
                else:
                    whole.merge(part)
        if whole is not None:
            yield from _rows({current: whole})

    schema = "host string, wrapper string"
    found = pages.select(host, html).mapInArrow(local, schema)
    return found.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(merge, schema)


def _rows(wrappers: dict[str, Wrapper]) -> Iterator[pa.RecordBatch]:
    for name, wrapper in wrappers.items():
        yield pa.RecordBatch.from_pydict({"host": pa.array([name], pa.string()), "wrapper": [wrapper.dump()]})


@lru_cache(maxsize=1024)
def _slot_lists(text: str) -> list[frozenset[str]]:
    return [frozenset(paths) for paths in json.loads(text)]


def article_text(html: str, slots: list[frozenset[str]]) -> str:
    """The page's blocks in the first set of slots that it fills, one per line."""
    blocks, _ = read_page(html)
    for paths in slots:
        if found := [block.text for block in blocks if block.path in paths]:
            return "\n".join(found)
    return ""


def extract_text(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page; ``text`` is its article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, comments and markup
    are left out. Character references are decoded, white space inside a block (a line break, too)
    becomes one space, and blocks are joined by a line feed. A null or empty page has an empty text.
    Pages without a host in their url share one wrapper. Rows that repeat a key are separate pages;
    other columns are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, "^.*?://([^/?#]*)", 1)), F.lit(""))
    named = pages.select(key, url, html, host.alias("_host"))

    def choose(batches):
        for batch in batches:
            slots = [json.dumps(Wrapper.load(text.as_py()).article_slots()) for text in batch.column("wrapper")]
            yield pa.RecordBatch.from_pydict({"_host": batch.column("host"), "_slots": pa.array(slots, pa.string())})

    slots = stored(infer_wrappers(named, host="_host", html=html).mapInArrow(choose, "_host string, _slots string"), "page-slots")
    size = slots.agg(F.sum(F.length("_host") + F.length("_slots"))).first()[0] or 0
    joined = named.join(F.broadcast(slots) if size <= BROADCAST_BYTES else slots, "_host")

    def extract(batches):
        for batch in batches:
            texts = [
                article_text(page.as_py() or "", _slot_lists(chosen.as_py()))
                for page, chosen in zip(batch.column(html), batch.column("_slots"))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column(url), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[key, url, "text", "n_chars"],
            )

    types = {f.name: f.dataType.simpleString() for f in named.schema.fields}
    columns = joined.select(key, url, html, "_slots")
    return columns.mapInArrow(extract, f"`{key}` {types[key]}, `{url}` {types[url]}, text string, n_chars long")
