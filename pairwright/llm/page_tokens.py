"""Executor-side tokenizer that splits a possibly malformed HTML page into tags and text runs.

Only non-text content is dropped: scripts, styles, graphics and HTML comments. Menus, footers and
adverts are kept. Each token gets features describing its context in the page, whose weights are learned.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from itertools import groupby
from typing import NamedTuple

WORD = "word"

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Block tags that structure prose. All remaining elements are layout containers, referred to as boxes.
PROSE_TAGS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer menu dialog button select".split()
)
# Unlisted tags map to "other" and class names are hashed into buckets, which keeps the model size fixed.
BOX_TAGS = BOILERPLATE_TAGS | {
    "article",
    "main",
    "section",
    "div",
    "form",
    "table",
    "tr",
    "td",
    "th",
    "other",
}
NAME_BUCKETS = 512

_KNOWN_TAGS = INLINE_TAGS | PROSE_TAGS | BOX_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These containers are boilerplate if a class, id or role has a boilerplate word and otherwise only
# qualifiers: "cookie-notice" and "topMenu" match, while "side-effects" and "has-sidebar" do not.
_CONTAINER_TAGS = frozenset("div section ul ol p ins".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing side sidebar social sponsor sponsored subscribe topbar widget".split()
)
_QUALIFIERS = frozenset(
    "area bar block bottom box buttons container inline left links list main page posts right section site "
    "slot thread top unit user wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe|svg|template)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))
      | <[!?][^>]*+>?
      | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element that opens at token index ``start``, with its own and inherited ``features``.

    ``box`` is the nearest layout container, and ``insert`` the nearest enclosing element that may interrupt text,
    such as a form or an advert. Either may be the element itself. Page-level menus and footers are not inserts.
    """

    def __init__(self, name: str, parent: Element | None, attributes: str, start: int):
        self.name = name
        self.parent = parent
        self.start = start
        parent_features = parent.features if parent else frozenset()
        in_content = not parent_features.isdisjoint({"in article", "in main"})
        own_features = _extract_element_features(name, attributes, in_content)
        self.features = (
            parent_features
            if own_features <= parent_features
            else parent_features | own_features
        )
        self.box = parent.box if name in INLINE_TAGS or name in PROSE_TAGS else self
        is_page_boilerplate = name in BOILERPLATE_TAGS and not (
            in_content or parent.box.n_words
        )
        is_insert = name == "form" or (
            "furniture" in own_features and not is_page_boilerplate
        )
        self.insert = self if is_insert else parent and parent.insert
        self.n_words = 0
        self.last_word = -1
        self.has_headline = False


class Token(NamedTuple):
    """A tag, named by ``kind``, or a text run of ``count`` words. Block-level tags use a space as their text."""

    element: Element
    kind: str
    count: int
    text: str

    @property
    def is_inline(self) -> bool:
        """Whether the token is text or an inline tag rather than a block boundary."""
        return self.kind == WORD or self.kind in INLINE_TAGS


def tokenize_page(page: str | None) -> list[Token]:
    """Return the tokens of a page in document order."""
    page, tokens, open_counts, pos = page or "", [], Counter(), 0
    current = Element("html", None, "", -1)

    def add_text(raw: str) -> None:
        text = html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        n_words = len(text.split())
        if n_words and current.features.isdisjoint({"in a", "furniture"}):
            current.box.n_words += n_words
            current.box.last_word = len(tokens)
            current.box.has_headline |= "in h1" in current.features
        tokens.append(Token(current, WORD, n_words, text))

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP.finditer(page):
        if pos < match.start():
            add_text(page[pos : match.start()])
        pos, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if match["closes"]:
            element = close_element(name) if open_counts[name] else current
        elif name in _VOID_TAGS or match["attributes"].endswith("/"):
            element = current
        else:
            if open_counts["p"] and name not in INLINE_TAGS:
                close_element("p")
            if open_counts[name] and (name == "a" or name == "li" == current.name):
                close_element(name)
            element = current = Element(name, current, match["attributes"], len(tokens))
            open_counts[name] += 1
        tokens.append(
            Token(
                element,
                _normalise_tag_name(name),
                1,
                "" if name in INLINE_TAGS else " ",
            )
        )
    add_text(page[pos:])
    return tokens


def extract_token_features(tokens: list[Token]) -> list[frozenset[str]]:
    """Return each token's features: its kind, its element's features, and these context features.

    * ``size <n>``: its largest enclosing box has about 2**-n as many plain words as the page's largest box.
    * ``headline``: an enclosing box has a headline. ``beside article``: it is outside the page's ``<article>``.
    * ``links``: its block contains only link text. ``inset``: a tag of an insert that interrupts the text.
    * ``after headline``: a tag between a headline and the next word.

    A box's opening and closing tags are boundaries, so they take their context from the parent element.
    """
    max_words = max(token.element.box.n_words for token in tokens)
    has_article = any(token.kind == "article" for token in tokens)
    context_stats = {None: (0, False, -1)}
    element_features = {}
    for element in _list_elements_in_preorder(tokens):
        own_stats = element.n_words, element.has_headline, element.last_word
        n_words, has_headline, _ = context_stats[element] = tuple(
            map(max, own_stats, context_stats[element.parent])
        )
        extra = [f"size {min(((max_words + 1) // (n_words + 1)).bit_length() - 1, 3)}"]
        extra += ["headline"] * has_headline
        extra += ["beside article"] * (
            has_article and "in article" not in element.features
        )
        element_features[element] = element.features.union(extra)

    token_features, follows_headline = [], False
    for (element, kind, count, _), in_link_block in zip(
        tokens, _link_block_mask(tokens), strict=True
    ):
        features = element_features[element]
        extra = [kind] + ["links"] * in_link_block
        insert = element.insert
        if kind == WORD:
            follows_headline = "in h1" in features if count else follows_headline
        else:
            extra += ["after headline"] * follows_headline
            extra += ["inset"] * (
                insert is not None and context_stats[insert.parent][2] > insert.start
            )
            if (
                element.parent
                and element.box is element
                and kind == _normalise_tag_name(element.name)
            ):
                features = element_features[element.parent] | (
                    element.features - {"in article"}
                )
        token_features.append(features.union(extra))
    return token_features


def _list_elements_in_preorder(tokens: list[Token]) -> list[Element]:
    first = tokens[0].element
    return list(
        dict.fromkeys([first.parent or first, *(token.element for token in tokens)])
    )


def _link_block_mask(tokens: list[Token]) -> list[bool]:
    """Return a mask of the tokens in link-only blocks, including the boundary tag on each side."""
    mask, start = [False] * (len(tokens) + 2), 0
    for _, group in groupby(tokens, lambda token: token.is_inline):
        block = list(group)
        link_flags = [
            "in a" in token.element.features
            for token in block
            if token.kind == WORD and token.count
        ]
        if link_flags and all(link_flags):
            mask[start : start + len(block) + 2] = [True] * (len(block) + 2)
        start += len(block)
    return mask[1:-1]


def _normalise_tag_name(name: str) -> str:
    return name if name in _KNOWN_TAGS else "other"


def _extract_element_features(name: str, attributes: str, in_content: bool) -> set[str]:
    """Return an element's own features. Article headers hold the headline, so only page headers are boilerplate."""
    exempt_names = {"header"} if in_content else set()
    features = {f"in {name}"} if name in _KNOWN_TAGS else set()
    is_boilerplate = name in BOILERPLATE_TAGS and name not in exempt_names
    for key, raw_value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), raw_value.strip("\"'")
        if key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "").lower()
        ):
            is_boilerplate = True
        for identifier in value.split() if key in ("class", "id", "role") else ():
            parts = set(map(str.lower, _NAME_PART.findall(identifier)))
            features.update(
                f"name {zlib.crc32(part.encode()) % NAME_BUCKETS}" for part in parts
            )
            if name in _CONTAINER_TAGS and parts - _QUALIFIERS:
                is_boilerplate |= (
                    parts - _QUALIFIERS <= _BOILERPLATE_WORDS - exempt_names
                )
    return features | {"furniture"} if is_boilerplate else features
