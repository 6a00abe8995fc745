"""Wrapper induction: union-free regular expressions over a site's tokens (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page, and each subsequent page is matched against it. On a text mismatch, the
literal becomes a *slot*. On a tag mismatch, the two sequences are aligned: consecutive matching blocks collapse into
a *repeated* group, and blocks present on only one side become *optional*. Two wrappers merge the same way, so they
can be inferred on subsets of a site and then combined. Trees are traversed with explicit stacks and queues, so pages
may be nested to any depth.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from operator import attrgetter

from ledger_metrics.llm.markup import TEXT, Node

# Label for a run: a sequence of siblings that repeats as a unit.
RUN_LABEL = "#run"

# Maximum number of ancestor and descendant levels used to identify an element, regardless of its depth in the page.
CONTEXT_LEVELS = 16

# Text that stays constant across this many distinct articles is treated as part of the template.
TEMPLATE_REPEATS = 3

# When unnamed, these tags do not identify their content, so they are distinguished by their first child.
_GENERIC_TAGS = frozenset(("div", "section", "table", "tbody", "td", "tr"))


@dataclass(slots=True)
class WrapperNode:
    """An element, text or run node, with its match count and character counts inside and outside links.

    ``literal`` is the text's checksum while every match has been identical, and None for a slot.
    ``versions`` lists the distinct digests of the matched nodes, then those of each ancestor level, innermost first.
    It is truncated before the first level to reach ``TEMPLATE_REPEATS`` digests. Duplicates do not affect it.
    """

    label: str
    children: list[WrapperNode] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    seen: int = 0
    chars: int = 0
    linked: int = 0
    literal: int | None = None
    versions: list[list[int]] = field(default_factory=list)

    def __str__(self) -> str:
        body = "".join(map(str, self.children))
        if self.label == TEXT:
            body = "#slot" if self.literal is None else "#literal"
        elif self.label != RUN_LABEL:
            body = f"<{self.label}>{body}</>"
        quantifier = "?+*"[self.optional + 2 * self.repeated - 1]
        return f"({body}){quantifier}" if self.optional or self.repeated else body

    def walk(self) -> Iterator[WrapperNode]:
        """Yield this node and all its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (group := stack.pop())
            stack += reversed(group.children)


def dumps(wrapper: WrapperNode) -> str:
    """Serialise a wrapper as a flat JSON list of nodes in pre-order, each with its child count."""
    get_fields = attrgetter(*WrapperNode.__slots__[2:])
    return json.dumps(
        [
            (group.label, len(group.children), *get_fields(group))
            for group in wrapper.walk()
        ]
    )


def loads(text: str) -> WrapperNode:
    stack: list[WrapperNode] = []
    for label, n_children, *fields in reversed(json.loads(text)):
        stack.append(
            WrapperNode(label, [stack.pop() for _ in range(n_children)], *fields)
        )
    return stack.pop()


def _alignment_key(part: WrapperNode | Node) -> str:
    """Return the key that two nodes must share to be aligned."""
    key = ""
    while (
        part.label == RUN_LABEL
        or part.label in _GENERIC_TAGS
        and part.children
        and key.count(">") < CONTEXT_LEVELS
    ):
        key = key if part.label == RUN_LABEL else f"{key}{part.label}>"
        part = part.children[0]
    return key + part.label


def _key_sequence(group: WrapperNode) -> tuple[str, ...]:
    return tuple(
        map(_alignment_key, group.children if group.label == RUN_LABEL else [group])
    )


def _collapse_runs(
    groups: list[WrapperNode], run: tuple[str, ...]
) -> list[WrapperNode]:
    """Collapse each sequence of one or more consecutive occurrences of ``run`` into a single group."""
    sequences = list(map(_key_sequence, groups))
    pattern = [(key,) for key in run]
    collapsed = []
    index = 0
    while index < len(groups):
        width = len(run) if sequences[index : index + len(run)] == pattern else 1
        group = (
            WrapperNode(
                RUN_LABEL, groups[index : index + width], seen=groups[index].seen
            )
            if width > 1
            else groups[index]
        )
        _append(collapsed, group)
        index += width
    return collapsed


def _append(groups: list[WrapperNode], group: WrapperNode) -> None:
    if groups and _key_sequence(groups[-1]) == _key_sequence(group):
        merge(groups[-1], group).repeated = True
    else:
        groups.append(group)


def _collapse_tandem_repeats(groups: list[WrapperNode]) -> list[WrapperNode]:
    """Collapse tandem repeats (adjacent sibling blocks with the same keys) into repeated groups."""
    collapsed: list[WrapperNode] = []
    for group in groups:
        _append(collapsed, group)
    keys = list(map(_alignment_key, collapsed))
    last_index_by_key = {}
    runs = {}
    for index, key in enumerate(keys):
        block = keys[last_index_by_key.get(key, index) : index]
        if block and block == keys[index : index + len(block)]:
            runs[tuple(block)] = None
        last_index_by_key[key] = index
    for run in sorted(runs, key=len):
        collapsed = _collapse_runs(collapsed, run)
    return collapsed


def build_wrapper(node: Node, ancestor_digests: tuple[int, ...] = ()) -> WrapperNode:
    """Build a wrapper from a single page, or from a subtree and its ``ancestor_digests`` (innermost first)."""
    dummy_root = WrapperNode("")
    queue = [(dummy_root, node, ancestor_digests)]
    for parent, node, ancestor_digests in queue:
        digests = (node.digest, *ancestor_digests[:CONTEXT_LEVELS])
        literal = zlib.crc32(node.text.encode()) if node.label == TEXT else None
        group = WrapperNode(
            node.label,
            seen=1,
            chars=len(node.text),
            linked=node.linked,
            literal=literal,
        )
        group.versions = [[digest] for digest in digests]
        parent.children.append(group)
        queue += ((group, child, digests) for child in node.children)
    for group in reversed(list(dummy_root.walk())):
        group.children = _collapse_tandem_repeats(group.children)
    return dummy_root.children[0]


def _record_digests(
    group: WrapperNode, digests_by_level: Iterable[Iterable[int]]
) -> None:
    """Add digests to the group's versions, level by level."""
    for level, (known, digests) in enumerate(zip(group.versions, digests_by_level)):
        known += [digest for digest in digests if digest not in known]
        if len(known) >= TEMPLATE_REPEATS:
            del group.versions[level:]
            return


def merge(wrapper: WrapperNode, other: WrapperNode) -> WrapperNode:
    """Generalise ``wrapper`` in place so that it also matches everything ``other`` matches."""
    stack = [(wrapper, other)]
    while stack:
        stack += _merge_level(*stack.pop())
    return wrapper


def _merge_level(
    wrapper: WrapperNode, other: WrapperNode
) -> list[tuple[WrapperNode, WrapperNode]]:
    """Merge two groups, align their children and return the child pairs that still need merging."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.seen += other.seen
    wrapper.chars += other.chars
    wrapper.linked += other.linked
    if wrapper.literal != other.literal:
        wrapper.literal = None
    del wrapper.versions[len(other.versions) :]
    _record_digests(wrapper, other.versions)

    children, other_children = wrapper.children, other.children
    for run in dict.fromkeys(
        _key_sequence(group)
        for group in children + other_children
        if group.label == RUN_LABEL
    ):
        children, other_children = _collapse_runs(children, run), _collapse_runs(
            other_children, run
        )
    wrapper.children, pairs = [], []
    for is_match, left, right in _align_siblings(children, other_children):
        if is_match:
            wrapper.children += left
            pairs += zip(left, right)
        else:
            # Order alternatives by key so they align regardless of which one a wrapper saw first.
            for group in heapq.merge(left, right, key=_key_sequence):
                group.optional = True
                wrapper.children.append(group)
    return pairs


def _align_siblings(
    left: list[WrapperNode], right: list[WrapperNode]
) -> list[tuple[bool, list[WrapperNode], list[WrapperNode]]]:
    """Align two sibling lists and return their matching and mismatching segments."""
    left_keys = list(map(_key_sequence, left))
    right_keys = list(map(_key_sequence, right))
    if left_keys == right_keys:
        return [(True, left, right)]
    opcodes = SequenceMatcher(None, left_keys, right_keys, autojunk=False).get_opcodes()
    return [
        (op == "equal", left[i1:i2], right[j1:j2]) for op, i1, i2, j1, j2 in opcodes
    ]


def match(wrapper: WrapperNode, node: Node) -> tuple[list[WrapperNode | None], bool]:
    """Return the group matching each child of ``node`` (None if unmatched) and whether the match is complete."""
    keys, matched_groups, is_match, remaining = (
        tuple(map(_alignment_key, node.children)),
        [],
        True,
        wrapper.children,
    )
    sequences = list(map(_key_sequence, remaining))
    while len(matched_groups) < len(keys):
        for index, sequence in enumerate(sequences):
            if (
                keys[len(matched_groups) : len(matched_groups) + len(sequence)]
                == sequence
            ):
                group = remaining[index]
                is_match = is_match and all(
                    skipped.optional for skipped in remaining[:index]
                )
                members = group.children if group.label == RUN_LABEL else [group]
                matched_groups += members
                while (
                    group.repeated
                    and keys[len(matched_groups) : len(matched_groups) + len(sequence)]
                    == sequence
                ):
                    matched_groups += members
                remaining, sequences = remaining[index + 1 :], sequences[index + 1 :]
                break
        else:
            matched_groups.append(None)
            is_match = False
    return matched_groups, is_match and all(group.optional for group in remaining)


def generalise_wrapper(wrapper: WrapperNode, page: Node) -> None:
    """Match a page against a wrapper, generalising the wrapper in place at each mismatch."""
    stack = [(wrapper, page, ())]
    while stack:
        group, node, ancestor_digests = stack.pop()
        digests = (node.digest, *ancestor_digests[:CONTEXT_LEVELS])
        if group.versions:
            _record_digests(group, zip(digests))
        if node.label == TEXT:
            group.seen += 1
            group.chars += len(node.text)
            group.linked += node.linked
            if group.literal is not None and group.literal != zlib.crc32(
                node.text.encode()
            ):
                group.literal = None
            continue
        matched_groups, is_match = match(group, node)
        if is_match:
            group.seen += 1
            stack += [
                (child_group, child, digests)
                for child_group, child in zip(matched_groups, node.children)
            ][::-1]
        else:
            merge(group, build_wrapper(node, ancestor_digests))
