"""Article extraction: select the wrapper slots that hold the article and extract their text."""

from collections import Counter
from collections.abc import Mapping
from copy import copy
from itertools import takewhile

from shopgauge.llm.markup import (
    ARTICLE_WORDS,
    HEADER_WORDS,
    HEADING_TAGS,
    is_boilerplate,
)
from shopgauge.llm.wrappers import TEXT, Pattern, align_patterns, iter_hashed_paths

# HTML tags that make up an article body.
_PROSE_TAGS = HEADING_TAGS.union(
    "blockquote dd dl dt figcaption figure li ol p pre th ul".split()
)
_PLAIN_CONTENT_TAGS = _PROSE_TAGS.union(
    "caption header section table tbody td thead tr".split()
)

# Minimum ratio of a region's prose weight to its best container's score to select the region.
_UNIQUE_PROSE_THRESHOLD = 0.4
# Minimum link density at which text is classified as a menu.
_MENU_LINK_DENSITY = 0.7
# Minimum fraction of shared text at which a site's pages are considered duplicates.
_DUPLICATE_PAGE_THRESHOLD = 0.8
# Weight multiplier for template text and repeated records such as comments or teasers.
_WEIGHT_DISCOUNT = 0.1


def _get_tag(part: Pattern) -> str:
    return part.label.partition(" ")[0]


def _has_label_word(part: Pattern, words: frozenset[str]) -> bool:
    return not part.is_group and not words.isdisjoint(part.label.split(" "))


def _is_template(text: Pattern) -> bool:
    return text.literal is not None and text.pages > 1


def _is_menu(text: Pattern) -> bool:
    return text.linked >= _MENU_LINK_DENSITY * text.characters


def _is_repeated_record(part: Pattern) -> bool:
    """Return whether the part is one of several similar containers, excluding text sections."""
    is_compound = len(part.parts) > 1 and _get_tag(part) in ("article", "div", "li")
    return (
        part.repeated
        and is_compound
        and not any(child.repeated for child in part.parts)
    )


def _apply_wrapper_stats(page: Pattern, wrapper: Pattern) -> None:
    """Overwrite the page's statistics with the wrapper's for every matching part."""
    page.repeated |= wrapper.repeated
    page.pages, page.characters, page.linked = (
        wrapper.pages,
        wrapper.characters,
        wrapper.linked,
    )
    page.literal = page.literal if page.literal == wrapper.literal else None
    for page_part, wrapper_part in (
        align_patterns(page, copy(wrapper)) if page.parts else ()
    ):
        if page_part and wrapper_part:
            _apply_wrapper_stats(page_part, wrapper_part)
        elif wrapper_part and not _is_boilerplate(wrapper_part):
            # Also count content that appears in this container only on other pages.
            page.characters += round(_content_weight(wrapper_part) * wrapper_part.pages)


def _apply_path_stats(part: Pattern, literal: int | None, stats: Mapping) -> None:
    """Apply a path's statistics if they cover more pages than the part's current ones.

    `literal` is the part's original literal, before wrapper statistics were applied.
    """
    if stats["pages"] <= part.pages:
        return
    part.pages = stats["pages"]
    part.repeated |= stats["repeated"]
    if part.label == TEXT:
        part.characters, part.linked = stats["characters"], stats["linked"]
        part.literal = literal if literal == stats["literal"] else None


def _is_boilerplate(part: Pattern) -> bool:
    return not part.is_group and is_boilerplate(part.label, map(_get_tag, part.walk()))


def _strip_boilerplate(
    part: Pattern, in_article: bool = False, in_header: bool = False
) -> bool:
    """Remove boilerplate based on markup and link density, and return whether content remains.

    Within a header, keep only headings that belong to an article or vary between pages.
    """
    if part.label == TEXT:
        return not in_header and not _is_menu(part)
    if _is_boilerplate(part) or not part.parts:
        return False
    first_child = part.parts[0]
    if _get_tag(part) in HEADING_TAGS:
        return not in_header or in_article or first_child.literal is None
    if _get_tag(part) == "p":
        return not in_header and not (_is_menu(first_child) and first_child.pages > 1)
    in_article = in_article or _has_label_word(part, ARTICLE_WORDS)
    in_header = in_header or _has_label_word(part, HEADER_WORDS)
    old_parts, part.parts = part.parts, [
        p for p in part.parts if _strip_boilerplate(p, in_article, in_header)
    ]
    # If stripping leaves only subheadings, treat the whole container as boilerplate.
    only_subheadings = all(
        _get_tag(child) in HEADING_TAGS - {"h1"} for child in part.parts
    )
    emptied = (
        only_subheadings
        and len(part.parts) < len(old_parts)
        and not (in_header or part.is_group)
    )
    return bool(part.parts) and not emptied


def _content_weight(part: Pattern) -> float:
    """Return the mean non-link text length per page, discounting templates and repeated records."""
    weight = (part.characters - part.linked) / part.pages + sum(
        map(_content_weight, part.parts)
    )
    return weight * (
        _WEIGHT_DISCOUNT if _is_template(part) or _is_repeated_record(part) else 1
    )


def _is_title(part: Pattern, tag: str = "h1") -> bool:
    """Return whether the part is a `tag` heading, excluding template text such as the site name."""
    return _get_tag(part) == tag and not _is_template(part.parts[0])


def _score_container(frame: Pattern) -> float:
    """Score a container by content weight, boosted if it has article markup or a title."""
    nodes = list(frame.walk())
    has_article_tag = any(
        _get_tag(node) in ("article", "main") and not node.repeated for node in nodes
    )
    title_weight = sum(_content_weight(node) for node in nodes if _is_title(node))
    weight = _content_weight(frame)
    return (weight + 1) / _WEIGHT_DISCOUNT ** (
        has_article_tag + (0 < 3 * title_weight < weight)
    )


def _find_preceding_title(parts: list[Pattern]) -> list[Pattern]:
    titles = [node for part in parts for node in part.walk() if _is_title(node)]
    return titles[-1:] or [part for part in parts[-1:] if _is_title(part, "h2")]


def _is_embedded_widget(part: Pattern, mid_article: bool) -> bool:
    """Return whether a container among paragraphs is a widget, such as an ad, teasers or comments.

    A widget has a template caption, repeated records or only unstructured text. After the start
    of the article (`mid_article`), plain paragraphs also count as unstructured.
    """
    if _get_tag(part) not in ("div", "section", "ol", "ul") or part.label in (
        "section",
        "ol",
        "ul",
    ):
        return False
    nodes = list(part.walk())
    content_tags = _PLAIN_CONTENT_TAGS.intersection(map(_get_tag, nodes)) - (
        {"p"} if mid_article else set()
    )
    caption = next(node for node in nodes if node.label == TEXT)
    is_unstructured = part.label != "div" and not content_tags
    return (
        is_unstructured or _is_template(caption) or any(map(_is_repeated_record, nodes))
    )


def _find_article(region: Pattern) -> list[Pattern]:
    """Return the parts of the innermost element with most of the text, and the preceding title."""
    parts, label_weights = region.members(), Counter()
    for part in parts:
        label_weights[part.label] += (
            0 if _get_tag(part) in HEADING_TAGS else _content_weight(part)
        )
    top_label = max(label_weights, key=label_weights.get, default=None)

    def is_prose(part: Pattern) -> bool:
        """Return whether the part is prose, including containers some sites use as paragraphs."""
        is_paragraph = part.label == top_label and all(
            child.label == TEXT for child in part.parts
        )
        return is_paragraph or part.label == TEXT or _get_tag(part) in _PROSE_TAGS

    prose_weight = sum(
        _content_weight(part)
        for part in parts
        if is_prose(part) and _get_tag(part) not in HEADING_TAGS
    )
    best = max(
        (part for part in parts if not is_prose(part)),
        key=_score_container,
        default=None,
    )
    body_start = len(list(takewhile(lambda part: part.label != top_label, parts)))
    content = [
        p
        for i, p in enumerate(parts)
        if p.label == top_label or not _is_embedded_widget(p, i > body_start)
    ]
    if best is None or prose_weight >= _UNIQUE_PROSE_THRESHOLD * _score_container(best):
        return content
    if _get_tag(region) == "article":
        return [
            node
            for part in content
            for node in (_find_article(part) if part is best else [part])
        ]
    # An article may continue in sibling containers with the same label.
    container_label = None if best.label in ("div", "table", "td", "tr") else best.label
    containers = [
        part for part in parts if part is best or part.label == container_label
    ]
    article_parts = [node for part in containers for node in _find_article(part)]
    if any(_is_title(node) for part in article_parts for node in part.walk()):
        return article_parts
    return (
        _find_preceding_title(
            list(takewhile(lambda part: part is not containers[0], parts))
        )
        + article_parts
    )


def _extract_content(
    part: Pattern, num_pages: int, is_plain: bool = True
) -> list[tuple[int, str]]:
    """Return a part's text blocks. Text shared by most pages is kept only within plain prose."""
    if part.label == TEXT:
        return (
            []
            if not is_plain and _is_template(part) and 2 * part.pages > num_pages
            else part.blocks
        )
    is_plain = is_plain and (
        part.is_group or part.label in _PLAIN_CONTENT_TAGS or _get_tag(part) == "h1"
    )
    return [
        block
        for child in part.parts
        for block in _extract_content(child, num_pages, is_plain)
    ]


def _has_only_duplicate_pages(page: Pattern) -> bool:
    """Return whether the site's pages are near-duplicates, so their shared text is the article."""
    texts = [part for part in page.walk() if part.label == TEXT]
    titles = (
        text
        for part in page.walk()
        if _get_tag(part) in HEADING_TAGS
        for text in part.parts
    )
    shared_chars = sum(text.characters for text in texts if _is_template(text))
    return all(
        map(_is_template, titles)
    ) and shared_chars >= _DUPLICATE_PAGE_THRESHOLD * sum(t.characters for t in texts)


def extract_article_blocks(
    page: Pattern,
    wrapper: Pattern | None,
    path_stats: Mapping[int, Mapping] | None = None,
) -> list[str]:
    """Return the article's text blocks in page order. `page` is mutated and must not be reused.

    `path_stats` holds the host's statistics by path, for parts that are missing or undercounted
    in a trimmed wrapper. Parts found in neither use only the page's own statistics.
    """
    hashed_paths = iter_hashed_paths(page) if path_stats else ()
    matches = [
        (part, part.literal, path_stats[path])
        for path, part in hashed_paths
        if path in path_stats
    ]
    if wrapper is not None:
        _apply_wrapper_stats(page, wrapper)
    for match in matches:
        _apply_path_stats(*match)
    _strip_boilerplate(page)
    if _has_only_duplicate_pages(page):
        for part in page.walk():
            part.literal = None
    parts = _find_article(page)
    num_pages = max((part.pages for part in parts), default=0)
    blocks = [block for part in parts for block in _extract_content(part, num_pages)]
    return [text for _, text in sorted(blocks)]
