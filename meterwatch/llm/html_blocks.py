"""Split an HTML page into text blocks and hash the element subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

import xxhash

# HTML tag categories: void (no content), block (starts a text block), boilerplate (never main text).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Qualifiers that cancel a boilerplate keyword, e.g. "has-sidebar" is not itself a sidebar.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

_BODY, _MAIN, _ARTICLE = range(3)
_MENU_LINK_DENSITY = 0.8


class Subtree(NamedTuple):
    """A block element with text. ``digest`` hashes its path, tags and text, but not attributes."""

    digest: int
    in_article: bool
    blocks: range


class _Element(NamedTuple):
    tag: str
    region: int
    is_furniture: bool
    in_form: bool = False


class _OpenBlock(NamedTuple):
    tag: str
    path_hash: int
    first_block: int
    contents: list[str]


class ParsedPage:
    """The text blocks and ``subtrees`` of a page. Parses even malformed HTML in linear time."""

    def __init__(self, markup: str):
        self.subtrees: list[Subtree] = []
        # One (region, text) pair per block. The text is empty for boilerplate.
        self._blocks: list[tuple[int, str]] = []
        self._elements = [_Element("", _BODY, False)]
        self._open_blocks = [_OpenBlock("", 0, 0, [])]
        self._open_tags = Counter()
        self._runs: list[tuple[str, bool, bool]] = []

        leading_text, *parts = _MARKUP.split(markup)
        self._add_text(leading_text)
        for _, closing_slash, tag, attributes, text in zip(
            *[iter(parts)] * 5, strict=True
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._elements) > 1:
            self._pop()

    def main_text(self, template_digests: Container[int] = ()) -> tuple[str, int]:
        """Return the main text and the number of template blocks removed.

        Boilerplate and subtrees in ``template_digests`` are excluded. Only article text is used if
        the page has any, falling back to the main region and then to the body.
        """
        removed_blocks = set()
        min_removed_index = len(self._blocks)
        # Reverse order visits parents first, so descendants of a removed subtree can be skipped.
        for subtree in reversed(self.subtrees):
            if (
                subtree.blocks.start < min_removed_index
                and subtree.digest in template_digests
            ):
                removed_blocks.update(subtree.blocks)
                min_removed_index = subtree.blocks.start
        content_region = max(
            (region for region, text in self._blocks if text), default=_BODY
        )
        content_blocks = (
            text
            for index, (region, text) in enumerate(self._blocks)
            if text and region == content_region and index not in removed_blocks
        )
        return "\n".join(content_blocks), len(removed_blocks)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        element = self._elements[-1]
        self._runs.append(
            (text, element.is_furniture or element.in_form, self._open_tags["a"] > 0)
        )

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag != "a" and not is_block
        ):
            return
        if is_block:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            path_hash = xxhash.xxh3_64_intdigest(
                tag.encode(), self._open_blocks[-1].path_hash
            )
            self._open_blocks.append(_OpenBlock(tag, path_hash, len(self._blocks), []))
        self._elements.append(_classify_element(tag, attributes, self._elements[-1]))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _pop(self) -> str:
        tag, region, _, _ = self._elements[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            _, path_hash, first_block, contents = self._open_blocks.pop()
            if contents:
                digest = (
                    xxhash.xxh3_64_intdigest("\n".join(contents).encode(), path_hash)
                    >> 1
                )
                blocks = range(first_block, len(self._blocks))
                self.subtrees.append(Subtree(digest, region == _ARTICLE, blocks))
                self._open_blocks[-1].contents.append(f"\t{digest}")
        self._elements.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if not (runs and (text := _collapse_whitespace(runs))):
            return
        self._open_blocks[-1].contents.append(text)
        region = self._elements[-1].region
        content_runs = [run for run in runs if not run[1]]
        if len(content_runs) < len(runs):
            text = _collapse_whitespace(content_runs)
        if text and region != _ARTICLE:
            link_chars = sum(
                sum(map(str.isalnum, run))
                for run, _, is_link in content_runs
                if is_link
            )
            if link_chars and link_chars >= _MENU_LINK_DENSITY * sum(
                map(str.isalnum, text)
            ):
                text = ""
        self._blocks.append((region, text))


def _collapse_whitespace(runs: list[tuple[str, bool, bool]]) -> str:
    return " ".join("".join([run[0] for run in runs]).split())


def _classify_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Determine an element's page region and whether its markup identifies it as boilerplate."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    if tag in ("html", "body"):
        return _Element(tag, parent.region, False)
    if "main" in (tag, attr_values.get("role")):
        return _Element(tag, max(parent.region, _MAIN), is_hidden)
    # Inside an article, a header contains the headline and a nested article is a user comment.
    excluded_tag = "article" if parent.region == _ARTICLE else "header"
    is_boilerplate = (
        parent.is_furniture
        or is_hidden
        or tag in _BOILERPLATE_TAGS
        or tag == excluded_tag
    )
    if attr_values and not is_boilerplate:
        names = " ".join(
            attr_values.get(key, "") for key in ("class", "id", "role")
        ).split()
        is_boilerplate = any(
            _is_boilerplate_name(name, parent.region) for name in names
        )
    # Some sites wrap the whole page in a form, so articles do not inherit ``in_form``.
    if tag == "article":
        return _Element(tag, _ARTICLE, is_boilerplate)
    return _Element(tag, parent.region, is_boilerplate, parent.in_form or tag == "form")


def _is_boilerplate_name(name: str, region: int) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    is_page_header = region == _BODY and "header" in words
    return words.isdisjoint(_QUALIFIER_WORDS) and (
        is_page_header or bool(words & _BOILERPLATE_WORDS)
    )
