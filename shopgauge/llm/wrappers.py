"""Union-free regular expressions over page tokens, inferred by aligning pages with each other.

This is the approach of Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialised
from one page and generalised on mismatches with each further page. A text mismatch turns a literal
into a data field, tags present on only one side become optional, and adjacent runs of matching tags
collapse into a repeated group. Without unions, a wrapper is a tree whose nodes accumulate statistics.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

from xxhash import xxh3_64_intdigest

from shopgauge.llm.markup import END, StartTag, Token

TEXT, PAGE = "#text", "#page"

_MAX_GROUP_LENGTH = 4


@dataclass(slots=True)
class Pattern:
    """A tree node: text, an element with child `parts`, or a group with a parenthesised label."""

    label: str
    parts: list["Pattern"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    # Number of pages containing this node.
    pages: int = 1
    # Text nodes only: total character count across pages, character count inside links, and the
    # text hash (None once the text differs between pages).
    characters: int = 0
    linked: int = 0
    literal: int | None = None
    # Root node only: whether any node has ever been pruned from the wrapper.
    trimmed: bool = False
    # Single-page patterns only: matched text blocks as (token position, text) pairs.
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def walk(self) -> Iterator["Pattern"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.parts)

    def members(self) -> list["Pattern"]:
        """Return the child nodes with groups recursively flattened."""
        return [
            member
            for p in self.parts
            for member in (p.members() if p.is_group else [p])
        ]

    def __str__(self) -> str:
        """Render the expression, using #PCDATA for data fields and #TEXT for literals."""
        body = "".join(map(str, self.parts))
        if self.label == TEXT:
            body = "#PCDATA" if self.literal is None else "#TEXT"
        elif not self.is_group and self.label != PAGE:
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _prefix_signature(part: Pattern) -> tuple:
    """Return the label path to the first text node and whether it is link text in a container.

    This distinguishes containers with the same label, such as a menu and an article.
    """
    labels = []
    while part.parts:
        labels.append(part.label)
        part = part.parts[0]
    return (
        *labels,
        part.label,
        labels[-1:] != ["p"] and 2 * part.linked > part.characters,
    )


def _group(parts: list[Pattern]) -> Pattern:
    label = f"({','.join(part.label for part in parts)})"
    optional = all(part.optional for part in parts)
    return Pattern(label, parts, optional, pages=max(part.pages for part in parts))


def _group_matching_runs(
    parts: list[Pattern], other_parts: list[Pattern]
) -> list[Pattern]:
    """Group each run of `parts` that matches one occurrence of a group in `other_parts`."""
    groups = {
        tuple(part.label for part in other.parts)
        for other in other_parts
        if other.is_group
    }
    groups -= {
        tuple(child.label for child in part.parts) for part in parts if part.is_group
    }
    if not groups:
        return parts
    labels = tuple(part.label for part in parts)
    result, pos = [], 0
    while pos < len(parts):
        widths = (
            n
            for n in range(_MAX_GROUP_LENGTH, 1, -1)
            if labels[pos : pos + n] in groups
        )
        width = next(widths, 1)
        result.append(_group(parts[pos : pos + width]) if width > 1 else parts[pos])
        pos += width
    return result


def _align_by_lcs(
    left: list[Pattern], right: list[Pattern], key: Callable
) -> list[tuple]:
    """Align nodes by longest common subsequence (LCS) of keys, pairing unmatched nodes with None.

    Each row of the LCS table is stored as an integer bit vector (Allison and Dix, 1986).
    """
    left_keys = list(map(key, left))
    right_keys = list(map(key, right))
    if left_keys == right_keys:
        return list(zip(left, right))
    match_masks = defaultdict(int)
    for i, part_key in enumerate(reversed(left_keys)):
        match_masks[part_key] |= 1 << i
    rows = [0]
    for part_key in reversed(right_keys):
        combined_mask = rows[-1] | match_masks[part_key]
        rows.append(combined_mask & ~(combined_mask - (rows[-1] << 1 | 1)))

    pairs, i, j = [], len(left), len(right)
    while i or j:
        if i and j and left_keys[-i] == right_keys[-j]:
            pairs.append((left[-i], right[-j]))
            i, j = i - 1, j - 1
        elif not i or rows[j] >> (i - 1) & 1:
            pairs.append((None, right[-j]))
            j -= 1
        else:
            pairs.append((left[-i], None))
            i -= 1
    return pairs


def align_patterns(left: Pattern, right: Pattern) -> list[tuple]:
    """Align the children of two patterns after regrouping each in place to match the other.

    Nodes are matched by prefix signature first, then by label within the remaining gaps.
    """
    if (
        len(left.parts) == len(right.parts) == 1
        and left.parts[0].label == right.parts[0].label
    ):
        return [(left.parts[0], right.parts[0])]
    left.parts = _group_matching_runs(left.parts, right.parts)
    right.parts = _group_matching_runs(right.parts, left.parts)
    pairs = []
    for matched, run in groupby(
        _align_by_lcs(left.parts, right.parts, _prefix_signature), all
    ):
        lhs, rhs = ([part for part in side if part] for side in zip(*run))
        pairs += (
            zip(lhs, rhs) if matched else _align_by_lcs(lhs, rhs, attrgetter("label"))
        )
    return pairs


def generalise(wrapper: Pattern, sample: Pattern, same_page: bool = False) -> Pattern:
    """Merge `sample` into `wrapper` in place so it matches both. Do not reuse `sample`."""
    wrapper.pages += 0 if same_page else sample.pages
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.trimmed |= sample.trimmed
    if wrapper.label == TEXT:
        wrapper.characters += sample.characters
        wrapper.linked += sample.linked
        if wrapper.literal != sample.literal:
            # Repeated text remains a literal if every page has the same sequence of values.
            wrapper.literal = (
                (31 * wrapper.literal + sample.literal) % 2**64 if same_page else None
            )
        wrapper.blocks += sample.blocks if same_page else []
        return wrapper
    pairs = align_patterns(wrapper, sample)
    for wrapper_part, sample_part in pairs:
        if wrapper_part and sample_part:
            generalise(wrapper_part, sample_part, same_page)
        else:
            (wrapper_part or sample_part).optional = True
    wrapper.parts = [wrapper_part or sample_part for wrapper_part, sample_part in pairs]
    return wrapper


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse each run of matching nodes or groups into a repeated node, shortest groups first."""
    for width in range(1, min(_MAX_GROUP_LENGTH, len(parts) // 2) + 1):
        keys = list(map(_prefix_signature, parts))
        result, pos = [], 0
        while pos < len(parts):
            end = pos + width
            while (
                end < len(parts) and keys[end : end + width] == keys[pos : pos + width]
            ):
                end += width
            if end == pos + width:
                result.append(parts[pos])
                pos += 1
                continue
            occurrences = (
                parts[start : start + width] for start in range(pos, end, width)
            )
            first, *others = (
                _group(chunk) if width > 1 else chunk[0] for chunk in occurrences
            )
            for other in others:
                generalise(first, other, same_page=True)
            first.repeated = True
            result.append(first)
            pos = end
        parts = result
    return parts


def build_page_pattern(tokens: list[Token]) -> Pattern:
    """Build the pattern for a single page, storing its text in the text nodes' `blocks`."""
    stack = [Pattern(PAGE)]
    for pos, token in enumerate(tokens):
        if token is END:
            element = stack.pop()
            element.parts = _collapse_repeats(element.parts)
            if element.parts:
                stack[-1].parts.append(element)
        elif isinstance(token, StartTag):
            stack.append(Pattern(token.label))
        else:
            text_node = Pattern(TEXT, characters=len(token.text), linked=token.linked)
            text_node.literal = xxh3_64_intdigest(token.text.encode())
            text_node.blocks.append((pos, token.text))
            stack[-1].parts.append(text_node)
    (page,) = stack
    page.parts = _collapse_repeats(page.parts)
    return page


def trim_wrapper(wrapper: Pattern, max_parts: int) -> Pattern:
    """Keep the top `max_parts` nodes by page count, breaking ties by document order."""
    parts = list(wrapper.walk())
    if len(parts) > max_parts:
        retained_ids = set(
            map(id, sorted(parts, key=lambda part: -part.pages)[:max_parts])
        )
        for part in parts:
            part.parts = [child for child in part.parts if id(child) in retained_ids]
        wrapper.trimmed = True
    return wrapper


def iter_hashed_paths(page: Pattern) -> Iterator[tuple[int, Pattern]]:
    """Yield two (path hash, node) pairs per node, for matching equivalent nodes across pages.

    Each path segment is a node's key and its ordinal among siblings with that key. As in
    `align_patterns`, the first pass keys on the prefix signature and the second on the label.
    """
    for root_hash, key_fn in enumerate((_prefix_signature, attrgetter("label"))):
        stack = [(root_hash, page)]
        while stack:
            path_hash, part = stack.pop()
            yield path_hash, part
            sibling_counts = Counter()
            for child in part.members():
                sibling_counts[key := key_fn(child)] += 1
                child_path = f"{path_hash}/{key}/{sibling_counts[key]}"
                stack.append((xxh3_64_intdigest(child_path.encode()) >> 1, child))


def dump_wrapper(wrapper: Pattern) -> bytes:
    """Serialise the wrapper to compressed JSON, excluding page text."""

    def serialise_node(part: Pattern) -> list:
        stats = [part.pages, part.characters, part.linked, part.literal, part.trimmed]
        return [part.label, part.parts, part.optional, part.repeated, *stats]

    return zlib.compress(json.dumps(wrapper, default=serialise_node).encode())


def load(dumped: bytes) -> Pattern:
    def deserialise_node(label: str, parts: list, *rest) -> Pattern:
        return Pattern(label, [deserialise_node(*part) for part in parts], *rest)

    return deserialise_node(*json.loads(zlib.decompress(dumped)))
