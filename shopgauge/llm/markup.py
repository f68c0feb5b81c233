"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

# Elements that start a new block of text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS.union(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset".split(),
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section".split(),
    "summary table tbody td tfoot th thead tr ul".split(),
)
# Elements without an end tag, and inline elements whose content is not prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Elements implicitly closed by any block start tag, and those also closed by specific start tags.
_LEAF_TAGS = HEADING_TAGS | {"p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies dialog footer hidden masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    share sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Elements that are always boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Tags and class keywords that identify articles and headers.
ARTICLE_WORDS = frozenset("article entry main post story".split())
HEADER_WORDS = frozenset("banner header masthead".split())

_TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
        | [!?][^>]*>?
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.IGNORECASE)
# Split names into words and numbers, but keep generated names such as "x3ad2" intact.
_NAME_PART_PATTERN = re.compile(
    r"[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*|[A-Z]?[a-z]+|[A-Z]+|\d+"
)
# Ignore a container's state, topic or numeric ID, as in "has-sidebar tag-social post-417".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:\b(?:has|with|no)|(?<![\w-])(?:tag|category))[-_][\w-]+|-\d{3,}\b"
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
# Deeper containers are emitted only if they add a role, which bounds recursion depth downstream.
_MAX_DEPTH = 48


class StartTag(NamedTuple):
    """A start tag, labelled with its name and its class, id and role words, separated by spaces."""

    label: str


class TextBlock(NamedTuple):
    text: str
    linked: int


END = None
Token = StartTag | TextBlock | None


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether its attributes mark it as boilerplate."""
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            name_parts = _NAME_PART_PATTERN.findall(
                _IGNORED_NAME_PATTERN.sub("", value)
            )
            words.update(
                p.lower() for p in name_parts if name == "class" or not p.isdigit()
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return " ".join([tag, *sorted(words)]), not BOILERPLATE_WORDS.isdisjoint(words)


def is_boilerplate(label: str, subtree_tags: Iterable[str]) -> bool:
    """Return whether the markup identifies an element and its entire subtree as boilerplate."""
    tag, *_ = words = label.split(" ")
    if tag in _BOILERPLATE_TAGS:
        return True
    if tag in ("main", "h1") or tag != "form" and BOILERPLATE_WORDS.isdisjoint(words):
        return False
    # Some sites wrap the whole page in a form, or name the page wrapper after the sidebar.
    tags = set(subtree_tags)
    return not HEADER_WORDS.isdisjoint(words) or not (
        "main" in tags or {"h1", "p"} <= tags
    )


def _find_boilerplate_starts(tokens: list[Token]) -> set[int]:
    """Return the token indices of boilerplate start tags at any depth."""
    indices, stack = set(), [(None, set())]
    for index, token in enumerate(tokens):
        if isinstance(token, StartTag):
            stack.append((index, {token.label.partition(" ")[0]}))
        elif token is END:
            start, subtree_tags = stack.pop()
            stack[-1][1].update(subtree_tags)
            if is_boilerplate(tokens[start].label, subtree_tags):
                indices.add(start)
    return indices


def _flatten_deep_containers(tokens: list[Token]) -> list[Token]:
    """Unwrap containers nested deeper than `_MAX_DEPTH` that add no new semantic role.

    Paragraphs, headings and the outermost boilerplate, article or header elements are preserved.
    """
    boilerplate_starts = _find_boilerplate_starts(tokens)
    role_words = ARTICLE_WORDS | HEADER_WORDS
    result, stack = [], [(frozenset(), True)]
    for index, token in enumerate(tokens):
        keep_token = stack.pop()[1] if token is END else True
        if isinstance(token, StartTag):
            roles = parent_roles = stack[-1][0]
            if len(stack) > _MAX_DEPTH:
                tag, *_ = words = token.label.split(" ")
                roles |= (
                    {"#furniture"}
                    if index in boilerplate_starts
                    else role_words.intersection(words)
                )
                roles |= {f"<{tag}>"} if tag in role_words else set()
                keep_token = tag in _LEAF_TAGS or roles != parent_roles
            stack.append((roles, keep_token))
        if keep_token:
            result.append(token)
    return result


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.too_deep = False
        self._open: list[str] = []
        self._depths = Counter()
        self._runs: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        # Tag of the inline element being skipped, with one entry per nesting level.
        self._skipping: list[str] = []

    def text(self, raw: str) -> None:
        if not self._skipping:
            decoded = (
                html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", raw))
                if "&" in raw
                else raw
            )
            self._runs.append(decoded)
            self._after_break = self._after_break and decoded.isspace()
            self._linked += len(decoded.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        self._skipping.clear()
        if self._runs:
            if text := " ".join("".join(self._runs).split()):
                self.tokens.append(TextBlock(text, min(self._linked, len(text))))
            self._runs, self._linked = [], 0

    def _close(self) -> str:
        self.tokens.append(END)
        self._depths[self._open[-1]] -= 1
        self._in_link = False
        return self._open.pop()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open and (
                self._open[-1] in _LEAF_TAGS or self._open[-1] in tags_to_close
            ):
                self._close()
            self._open.append(tag)
            self._depths[tag] += 1
            self.too_deep |= len(self._open) > _MAX_DEPTH
            self.tokens.append(
                StartTag(_build_label(tag, attributes)[0] if attributes else tag)
            )
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            pass
        elif self._skipping:
            self._skipping += [tag] * (tag == self._skipping[0])
        elif (
            tag in _CONTROL_TAGS
            or _LABEL_ATTRIBUTE_PATTERN.search(attributes)
            and _build_label(tag, attributes)[1]
        ):
            self._skipping.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._depths[tag] and self._close() != tag:
                pass
        elif tag in self._skipping[-1:]:
            self._skipping.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> None:
        self._end_block()
        while self._open:
            self._close()


def tokenize(page: str) -> list[Token]:
    """Parse a page into `StartTag`, `TextBlock` and `END` tokens, inserting missing end tags.

    Scripts, styles, comments and controls are dropped, and inline elements are merged into their
    enclosing block. Character references are decoded and whitespace is collapsed to single spaces.
    A single `<br>` is treated as whitespace; two in a row end the block.
    """
    tokenizer, position = _HtmlTokenizer(), 0
    for match in _TOKEN_PATTERN.finditer(page):
        if match.start() > position:
            tokenizer.text(page[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            tokenizer.end_tag(tag.lower())
        elif tag:
            tokenizer.start_tag(tag.lower(), attributes)
    tokenizer.text(page[position:])
    tokenizer.finish()
    return (
        _flatten_deep_containers(tokenizer.tokens)
        if tokenizer.too_deep
        else tokenizer.tokens
    )
