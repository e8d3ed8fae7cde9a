"""Parse possibly malformed HTML into text blocks under a tree of container paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

import xxhash

# HTML elements grouped by their role in parsing.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article center div form header main section table td".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul""".split()
    )
)
_LANDMARK_TAGS = frozenset({"article", "main", "h1"})
# The open elements that a start tag implicitly closes; any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Elements, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    consent cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names that describe a page's topic or state rather than the element's role in the layout.
_STATE_CLASS = re.compile(
    r"(?:author|category|has|is|no|tag|with|without)[-_]|.*[-_](?:closed|disabled|enabled|open)$"
)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ContentStatus(IntEnum):
    """Whether an element can be part of the article."""

    CONTENT = 0
    SUSPECT = (
        1  # named like boilerplate, but such names also appear on whole-page wrappers
    )
    FURNITURE = 2


@dataclass(eq=False, repr=False, slots=True)
class Path:
    """All containers in a page that share the same chain of tags and normalized classes."""

    parent: "Path | None"
    label: str
    digest: int
    suspect: bool = False
    article: "Path | None" = None  # the innermost <article> at or above this path
    has_landmark: bool = False
    children: dict[tuple[str, bool], "Path"] = field(default_factory=dict)

    def __str__(self) -> str:
        labels, path = [], self
        while path:
            labels.append(path.label)
            path = path.parent
        return ">".join(reversed(labels))


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item."""

    path: Path
    text: str
    prose_chars: int  # number of characters outside links
    is_headline: bool


class _Element(NamedTuple):
    tag: str
    path: Path
    is_furniture: bool
    block_index: int  # stack index of the nearest block at or above this element


def parse_blocks(page: str) -> tuple[list[Path], list[Block]]:
    """Parse a page into its paths (parents first) and non-boilerplate blocks, in linear time."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(page, position).start()
    parser.text(page[position:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.paths = [Path(None, "body", 0)]
        self.blocks = []
        self._stack = [_Element("body", self.paths[0], False, 0)]
        self._open: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._chars = Counter()
        self._in_link = False

    def text(self, raw: str) -> None:
        if not self._stack[-1].is_furniture:
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._chars[self._in_link] += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while self._stack[
                nearest := self._stack[-1].block_index
            ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_from(nearest)
        if tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (
            not is_block and attributes.endswith("/") and tag != "a"
        ):
            return

        _, path, is_boilerplate, block_index = self._stack[-1]
        if not is_boilerplate:
            label, status = _classify_element(
                tag, attributes, in_article=path.article is not None
            )
            is_boilerplate = status > (
                ContentStatus.SUSPECT if is_block else ContentStatus.CONTENT
            )
            if not is_boilerplate and (status or tag in _CONTAINER_TAGS):
                path = self._child(path, label, bool(status), tag)
            path.has_landmark |= tag in _LANDMARK_TAGS and not is_boilerplate
        self._in_link |= tag == "a" and "href" in attributes.lower()
        index = len(self._stack)
        self._open.setdefault(tag, []).append(index)
        self._stack.append(
            _Element(tag, path, is_boilerplate, index if is_block else block_index)
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._in_link &= tag != "a"
        # A misnested inline end tag does not close a block.
        if (open_indices := self._open.get(tag)) and (
            tag in _BLOCK_TAGS or self._may_close(open_indices[-1])
        ):
            self._close_from(open_indices[-1])

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            block = self._stack[self._stack[-1].block_index]
            prose_chars = min(self._chars[False], len(text))
            self.blocks.append(Block(block.path, text, prose_chars, block.tag == "h1"))
        self._parts.clear()
        self._chars.clear()

    def _may_close(self, index: int) -> bool:
        starts_boilerplate = (
            self._stack[index].is_furniture > self._stack[index - 1].is_furniture
        )
        return index > self._stack[-1].block_index or starts_boilerplate

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            tag = self._stack.pop().tag
            self._open[tag].pop()
            self._in_link &= tag != "a"

    def _child(self, parent: Path, label: str, is_suspect: bool, tag: str) -> Path:
        if (label, is_suspect) not in parent.children:
            digest = xxhash.xxh64_intdigest(label.encode(), parent.digest) >> 1
            child = parent.children[label, is_suspect] = Path(
                parent, label, digest, is_suspect
            )
            child.article = child if tag == "article" else parent.article
            self.paths.append(child)
        return parent.children[label, is_suspect]


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, ContentStatus]:
    """Return an element's path label and content status.

    Classes containing digits are usually page or build ids, so the label omits them.
    """
    if tag in _BOILERPLATE_TAGS:
        return tag, ContentStatus.FURNITURE
    label, words = tag, {tag}
    if attributes:
        values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        classes = {
            name
            for name in values.get("class", "").split()
            if not _STATE_CLASS.match(name)
        }
        label = ".".join(
            [tag, *sorted(name for name in classes if not re.search(r"\d", name))]
        )
        # Ignore a heading's id, which usually repeats its text.
        names = [*classes, "" if tag in _HEADING_TAGS else values.get("id", "")]
        words.update(re.findall("[a-z]+", " ".join(names)))
        is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
        if (
            is_hidden
            or values.get("role") in _BOILERPLATE_ROLES
            or words & _COMMENT_WORDS
        ):
            return label, ContentStatus.FURNITURE
    # A header inside an article is not suspect because it contains the headline.
    is_suspect = (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        or ("header" in words and not in_article)
    )
    return label, ContentStatus.SUSPECT if is_suspect else ContentStatus.CONTENT
