"""Parse a web page into containers with normalised paths, content scores and text.

A name such as ``ad-slot`` identifies an element as boilerplate. One such as ``related-work`` is
ambiguous: it lowers a container's score, but the element only counts as boilerplate if other pages
on the same host confirm it.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_hexdigest

# HTML tags, grouped by how the parser treats them.
CONTAINER_TAGS = frozenset("article div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header li menu nav ol p pre summary table th tr ul""".split()
)
AUTO_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("div ol ul".split())
# Keywords in a class, id or role that indicate text not written by the author, other boilerplate,
# or just layout. Names with one of the prefixes describe a state rather than the element itself.
NON_CONTENT_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement comment comments consent cookie cookies disqus
    notice promo replies sponsor sponsored""".split()
)
BOILERPLATE_WORDS = NON_CONTENT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs complementary contentinfo dialog footer masthead menu
    modal nav navbar navigation newsletter pagination popup related share sharing sidebar social
    subscribe toolbar""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container entry form icons
    inline inner item items left link links list main outer page panel post posts reader right
    section signup site slot stories thread top unit user widget wrap wrapper""".split()
)
STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
# Fraction of a container's score passed to its parent, and fraction kept by suspected boilerplate.
INHERITED, DOUBTED = 0.5, 0.2
# Maximum text runs in a block's fingerprint, so that nested blocks are processed in linear time.
MARKED_RUNS = 32

# Matches a comment, a raw-text element, a tag, or a declaration. Each may extend to the end of
# the page, so nothing is scanned twice; html.parser takes quadratic time on malformed pages.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)[\s>].*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integers with thousands of digits. Eight digits already exceed every code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text runs from ``start`` to ``end``."""

    tag: str
    parent: "Element | None"
    path: str
    start: int
    end: int | None = None
    unread: bool = False
    furniture: bool = False
    in_story: bool = False
    named_as: frozenset[str] = frozenset()
    classed_as: frozenset[str] = frozenset()
    doubted: bool = False
    # Cross-page fingerprint, set if repetition on other pages would make the element boilerplate.
    mark: str | None = None
    headline: "Element | None" = None
    stories: int = 0
    links: int = 0
    prose: int = 0
    all_prose: int = 0
    score: float = 0.0

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, excluding the body."""
        element = self
        while element.parent:
            yield element
            element = element.parent


@lru_cache(maxsize=4096)
def _extract_boilerplate_words(names: str) -> tuple[frozenset[str], frozenset[str]]:
    """Return the boilerplate keywords found in unambiguous names, and those found in any name."""
    stateless_names = [
        name for name in names.split() if not name.startswith(STATE_PREFIXES)
    ]
    word_sets = [
        {part.lower() for part in _NAME_PART.findall(name)} - LAYOUT_WORDS
        for name in stateless_names
    ]
    unambiguous_words = frozenset().union(
        *(words for words in word_sets if words <= BOILERPLATE_WORDS)
    )
    return unambiguous_words, BOILERPLATE_WORDS & set().union(*word_sets)


def _annotate_element(element: Element, attributes: dict[str, str]) -> None:
    tag, parent = element.tag, element.parent
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    element.unread = parent.unread or tag in IGNORED_TAGS or bool(hidden)
    element.in_story = parent.in_story or tag in ("article", "main")
    element.furniture = tag in BOILERPLATE_TAGS and not (
        tag == "header" and element.in_story
    )
    # Heading ids are generated from the heading text, and an inline 'comment' is a code comment.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    unambiguous_words, hints = _extract_boilerplate_words(
        " ".join(attributes.get(key, "") for key in keys)
    )
    element.named_as = (
        unambiguous_words | ({tag} & {"form"})
        if tag in BLOCK_TAGS
        else unambiguous_words - {"comment"}
    )
    element.doubted = parent.doubted or bool(hints) or tag == "form"
    if tag in BLOCK_TAGS and hints:
        element.classed_as = _extract_boilerplate_words(attributes.get("class", ""))[1]


def _digest(text: str) -> str:
    return xxh3_64_hexdigest(text.encode())


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Join the tag and its classes, omitting state and numbered classes, which vary by page."""
    classes = {
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(STATE_PREFIXES) and not any(map(str.isdigit, name))
    }
    return ".".join([tag, *sorted(classes)])


class _TreeBuilder:
    """Parses HTML into elements and text runs, closing tags that malformed markup leaves open."""

    def __init__(self):
        self.elements = [Element("body", None, "body", 0)]
        self.runs: list[tuple[Element, str]] = []
        self._stack, self._blocks = self.elements[:], self.elements[:]
        self._open: Counter[str] = Counter()

    def _break(self) -> None:
        self.runs.append((self.elements[0], " "))

    def _close(self, tag: str) -> None:
        while True:
            element = self._stack.pop()
            element.end = len(self.runs)
            self._open[element.tag] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()
                self._break()
            if element.tag == tag:
                return

    def _close_implied(self, tag: str) -> None:
        if self._blocks[-1].tag == "p":
            self._close("p")
        if tag in AUTO_CLOSED_TAGS and self._blocks[-1].tag == tag:
            self._close(tag)

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._break()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._stack[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        element = Element(tag, parent, parent.path, len(self.runs), links=tag == "a")
        if tag in CONTAINER_TAGS:
            element.path = _digest(f"{parent.path}>{_path_segment(tag, attributes)}")
        _annotate_element(element, attributes)
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
        if raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            self._close(tag)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._break()
        if self._open[tag]:
            self._close(tag)

    def _text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if raw_text and not element.unread:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
            self.runs.append((element, text))
            if not self._open["a"]:
                element.prose += len(text.strip(" \t\r\n|·•»>/"))

    def read(self, html: str) -> None:
        offset = 0
        for markup in _MARKUP.finditer(html):
            self._text(html[offset : markup.start()])
            offset = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["rest"])
        self._text(html[offset:])


class PageOutline:
    """A parsed page. A container's path hashes the container tags and classes from root to it."""

    def __init__(self, html: str):
        builder = _TreeBuilder()
        builder.read(html)
        self._elements = builder.elements
        self._runs = builder.runs
        self._take_stock()
        self._judge_names()
        self._score()
        self._containers = [
            element
            for element in self._elements
            if (element.tag in CONTAINER_TAGS or not element.parent)
            and not element.furniture
        ]

    def _take_stock(self) -> None:
        """Aggregate each element's prose length, headline and article count, however it's named."""
        for element in reversed(self._elements):
            element.all_prose += element.prose
            if element.tag == "h1":
                element.headline = element
            is_article = element.tag == "article" and not element.named_as
            element.stories += element.tag == "main" or (
                is_article and not element.doubted
            )
            if element.tag == "header" and element.stories:
                element.furniture = False
            if (parent := element.parent) and not element.furniture:
                parent.all_prose += element.all_prose
                parent.stories += element.stories
                parent.headline = element.headline or parent.headline

    def _judge_names(self) -> None:
        """Flag elements with boilerplate names, unless they appear to hold the main content."""
        root = self._elements[0]
        for element in self._elements[1:]:
            if element.named_as and not element.furniture:
                has_most_prose = 2 * element.all_prose > root.all_prose
                has_article_elsewhere = root.stories and not element.in_story
                may_be_content = (
                    not has_article_elsewhere
                    and not element.named_as & NON_CONTENT_WORDS
                )
                is_main_content = element.stories or (
                    has_most_prose and (element.headline or may_be_content)
                )
                element.furniture = not is_main_content
            element.furniture |= element.parent.furniture

    def _score(self) -> None:
        """Sum prose scores bottom-up, and fingerprint link-only lists and suspected boilerplate."""
        prose_starts = (e.start for e in self._elements if e.prose and not e.furniture)
        first_prose_start = next(prose_starts, len(self._runs))
        for element in self._elements:
            element.score = element.prose
        for element in reversed(self._elements[1:]):
            is_link_list = (
                element.tag in LIST_TAGS and element.links and not element.prose
            )
            if is_link_list and not (element.furniture or element.headline):
                # Reset the link count so that enclosing lists don't hash the same text again.
                element.mark, element.links = _digest(self._text(element)), 0
                element.furniture = (
                    not element.in_story and element.start < first_prose_start
                )
            if element.classed_as and not element.furniture:
                element.mark = self._doubtful_mark(element)
            if not element.furniture:
                parent = element.parent
                parent.links += element.links
                parent.prose += element.prose
                parent.score += element.score * (
                    INHERITED if element.tag in CONTAINER_TAGS else 1
                )
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture

    def _doubtful_mark(self, element: Element) -> str:
        """Fingerprint a suspected boilerplate block.

        The text of ads, comments and links varies between pages, so it is left out. Other
        boilerplate repeats its text, so that is included.
        """
        normalised_text = ""
        if element.prose and not element.classed_as & NON_CONTENT_WORDS:
            end = min(element.end or len(self._runs), element.start + MARKED_RUNS)
            normalised_text = re.sub(
                r"[\d\s]", "", "".join(t for _, t in self._runs[element.start : end])
            )
        return _digest(
            f"{element.path} {element.tag} {sorted(element.classed_as)} {normalised_text}"
        )

    def _text(self, element: Element, excluded: Collection[Element] = ()) -> str:
        runs = self._runs[element.start : element.end]
        return "".join(
            text for owner, text in runs if not (owner.furniture or owner in excluded)
        )

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container, or of the article that encloses it.

        Without an ``article`` tag, the enclosing container with the headline serves as the article.
        Returns None if the page has no prose.
        """
        best = max(
            self._containers, key=lambda e: e.score * (DOUBTED if e.doubted else 1)
        )
        ancestors = [
            element for element in best.outwards() if element.tag in CONTAINER_TAGS
        ]
        articles = [element for element in ancestors if element.tag == "article"]
        for element in [element for element in ancestors if element.headline][:1]:
            if element.tag == "main" or element.headline.path == element.path:
                articles.append(element)
        return [*articles, best][0].path if best.score else None

    def features(self) -> list[str]:
        """Return the container paths and the fingerprints that cover at most half of the prose."""
        prose_by_fingerprint = Counter()
        for element in self._elements:
            prose_by_fingerprint[element.mark] += element.prose
        fingerprints = {
            fp
            for fp in prose_by_fingerprint
            if fp and 2 * prose_by_fingerprint[fp] <= self._elements[0].prose
        }
        return sorted(fingerprints.union(element.path for element in self._containers))

    def text_at(
        self, path: str | None, repeated_fingerprints: Collection[str] = ()
    ) -> str | None:
        """Return the text of all containers at ``path`` in page order, or None if there are none.

        Descendants whose fingerprint is in ``repeated_fingerprints`` are excluded.
        """
        matches = [element for element in self._containers if element.path == path]
        subtree, excluded = set(matches), set()
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
                if element.parent in excluded or element.mark in repeated_fingerprints:
                    excluded.add(element)
        return (
            " ".join(" ".join(self._text(e, excluded) for e in matches).split())
            if matches
            else None
        )
