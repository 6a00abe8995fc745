"""Main text extraction from web pages, using a wrapper inferred for each host.

A wrapper separates the static template from its variable slots and records which part of the template holds the most
page-specific text across the site. This finds an article even when it is shorter than adjacent adverts or comments.
Tags and element names are only hints, and are overridden when the slot statistics are conclusive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from ledger_metrics.llm.markup import (
    BOILERPLATE_TAGS,
    EXCLUDED_NAMES,
    TEXT,
    Node,
    names_furniture,
    parse_page,
    split_label_words,
)
from ledger_metrics.llm.texts import text_slices, text_or_empty
from ledger_metrics.llm.wrappers import (
    CONTEXT_LEVELS,
    RUN_LABEL,
    TEMPLATE_REPEATS,
    WrapperNode,
    generalise_wrapper,
    dumps,
    loads,
    match,
    merge,
    build_wrapper,
)
from ledger_metrics.sources.files import materialize

ARTICLE_TAGS = frozenset(("article", "main"))
SUBHEADINGS = frozenset(("dt", "h2", "h3", "h4", "h5", "h6"))
PROSE_TAGS = frozenset(
    (TEXT, *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split())
)

# An element whose name contains one of these words is never selected as the article, even as a fallback.
NON_ARTICLE_NAMES = EXCLUDED_NAMES | {"comment", "comments", "disqus", "replies"}

_FAN_IN = 64
_HOSTS_PER_BATCH = 256

# Longer wrappers are not joined onto every page. Their pages are co-partitioned with them instead.
_MAX_JOINED_WRAPPER_CHARS = 50_000


def _host() -> Column:
    """Return the lowercased URL host. A page without a host is treated as its own site."""
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    return (
        when(host != "", host)
        .otherwise(concat(lit("/"), xxhash64("html")))
        .alias("host")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in text_slices(batches)
        for row in zip(*batch.to_pydict().values())
    )


def _wrapper_batch(wrappers: dict[str, WrapperNode]) -> pa.RecordBatch:
    return pa.record_batch(
        {"host": list(wrappers), "text": list(map(dumps, wrappers.values()))}
    )


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, WrapperNode] = {}
    for host, html in _rows(batches):
        if host not in wrappers and len(wrappers) == _HOSTS_PER_BATCH:
            yield _wrapper_batch(wrappers)
            wrappers = {}
        if not (node := parse_page(html)).children:
            continue
        if host not in wrappers:
            wrappers[host] = build_wrapper(node)
        else:
            generalise_wrapper(wrappers[host], node)
    if wrappers:
        yield _wrapper_batch(wrappers)


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, WrapperNode] = {}
    for host, rows in groupby(_rows(batches), itemgetter(0)):
        wrappers[host] = reduce(
            merge, (loads(wrapper_json) for _, wrapper_json in rows)
        )
        if len(wrappers) == _HOSTS_PER_BATCH:
            yield _wrapper_batch(wrappers)
            wrappers = {}
    if wrappers:
        yield _wrapper_batch(wrappers)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one JSON ``wrapper`` per ``host`` from all of that host's pages.

    Pages are not shuffled. Each task infers partial wrappers from its own partition, and these are merged in two
    stages. The first is salted so that a very large host is never handled by a single task. A wrapper retains
    all of its host's layouts.
    """
    schema = "host string, text string"
    wrappers = pages.select(_host(), text_or_empty("html").alias("text")).mapInArrow(
        _infer_partial_wrappers, schema
    )
    for partition_keys in (["host", pmod(xxhash64("text"), lit(_FAN_IN))], ["host"]):
        partitioned = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "text"
        )
        wrappers = partitioned.mapInArrow(_merge_partial_wrappers, schema)
    return wrappers.withColumnRenamed("text", "wrapper")


@dataclass(slots=True, eq=False)
class _ContentCandidate:
    """A candidate main text node. ``weight`` is the average amount of page-specific text in its wrapper node.

    ``recurs`` marks siblings that match the same repeated wrapper node and share its weight. ``introduces`` marks a
    heading that is a link or template text, which is kept only if the content after it is kept.
    """

    tag: str
    weight: float
    recurs: bool
    text: str
    parts: list[_ContentCandidate]
    introduces: bool
    has_headline: bool

    def walk(self) -> Iterator[_ContentCandidate]:
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.parts)


def _tag(node: WrapperNode) -> str:
    return node.label.partition(".")[0]


class SiteTemplate:
    """Locates the main text of a site's pages using its wrapper."""

    def __init__(self, wrapper: WrapperNode) -> None:
        self.wrapper = wrapper
        self._groups = list(wrapper.walk())
        self._articles = self._count_articles()
        self._in_article = set()
        for node in self._groups:
            if id(node) in self._in_article or _tag(node) == "article":
                self._in_article.update(map(id, node.children))
        self._around_article = self._find_article()
        self._chars = self._weigh()
        if not self._weigh(skipped=SUBHEADINGS | {"h1"})[id(wrapper)]:
            self._overrule_names()
        self.varies = self._chars[id(wrapper)] > 0

    def _count_articles(self) -> dict[int, int]:
        """Count the distinct articles each wrapper node appeared with, capped at ``TEMPLATE_REPEATS``.

        ``ancestor_counts`` holds the site-wide number of versions of each enclosing element. A node seen with only
        some of those versions is attributed to them, regardless of duplicates or more distant ancestors. An element
        without a slot contains no article and counts as 0.
        """
        has_slot = {}
        article_counts = {}
        queue = [(self.wrapper, (TEMPLATE_REPEATS,))]
        for node in reversed(self._groups):
            is_slot = node.literal is None and node.chars > node.linked
            has_slot[id(node)] = is_slot or any(
                has_slot[id(child)] for child in node.children
            )
        for node, ancestor_counts in queue:
            for child in node.children:
                subset_sizes = (
                    len(seen)
                    for seen, total in zip(child.versions[1:], ancestor_counts)
                    if len(seen) < total
                )
                article_counts[id(child)] = next(subset_sizes, TEMPLATE_REPEATS)
                n_versions = has_slot[id(child)] * (
                    len(child.versions[0]) if child.versions else TEMPLATE_REPEATS
                )
                queue.append(
                    (
                        child,
                        (
                            ancestor_counts
                            if child.label == RUN_LABEL
                            else (n_versions, *ancestor_counts[:CONTEXT_LEVELS])
                        ),
                    )
                )
        return article_counts

    def _is_template(self, node: WrapperNode | None) -> bool:
        return (
            node is not None
            and node.literal is not None
            and self._articles[id(node)] >= TEMPLATE_REPEATS
        )

    def _find_article(self) -> set[int]:
        """Return the ids of wrapper nodes that contain the ``main`` element or an ``h1`` that varies between pages."""
        container_ids = set()
        for node in reversed(self._groups):
            is_headline = _tag(node) == "h1" and not all(
                map(self._is_template, node.children)
            )
            if (
                is_headline
                or _tag(node) == "main"
                or not container_ids.isdisjoint(map(id, node.children))
            ):
                container_ids.add(id(node))
        return container_ids

    def _overrule_names(self) -> None:
        """Fall back to the subtree with most of the slot text when name filtering leaves no slots except headings."""
        container_ids, node = self._around_article, self.wrapper
        eligible_ids = {
            id(candidate)
            for candidate in self._groups
            if NON_ARTICLE_NAMES.isdisjoint(split_label_words(candidate.label))
        }
        self._around_article = container_ids | eligible_ids
        weights = self._weigh()
        while node:
            container_ids.add(id(node))
            node = next(
                (
                    child
                    for child in node.children
                    if 2 * weights[id(child)] > weights[id(self.wrapper)]
                ),
                None,
            )
        self._around_article = container_ids
        self._chars = self._weigh()

    def _is_furniture(
        self, label: str, node: WrapperNode | None, in_article: bool
    ) -> bool:
        """Return whether an element is boilerplate.

        When it encloses the article, a form or a name such as ``sidebar-left`` only describes the layout.
        """
        tag = label.partition(".")[0]
        contains_article = id(node) in self._around_article
        is_exempt = tag == "form" and contains_article or tag == "header" and in_article
        if tag in BOILERPLATE_TAGS and not is_exempt:
            return True
        return not contains_article and names_furniture(
            label.replace("header", "") if in_article else label
        )

    def _weigh(self, skipped: frozenset[str] = frozenset()) -> dict[int, float]:
        """Count the non-link characters in the slots under each wrapper node, down-weighting repeated records."""
        weights, excluded_ids = {}, set()
        for node in reversed(self._groups):
            child_weights = [
                weights[id(child)]
                for child in node.children
                if id(child) not in excluded_ids
            ]
            weight = sum(child_weights) + (
                0 if node.literal is not None else node.chars - node.linked
            )
            is_record = (
                node.repeated
                and len(child_weights) > 1
                and _tag(node) in ("article", "div", "li")
            )
            if _tag(node) in skipped or self._is_furniture(
                node.label, node, id(node) in self._in_article
            ):
                excluded_ids.add(id(node))
            weights[id(node)] = (
                0 if id(node) in excluded_ids else weight / 4 if is_record else weight
            )
        return weights

    def _parts(self, page: Node) -> list[_ContentCandidate]:
        """Return the page's content candidates, excluding boilerplate, template text and link lists.

        The page is matched against the wrapper top-down, then the candidates are built bottom-up.
        """
        queue = [(page, self.wrapper, False)]
        levels = []
        parts_by_node = {}
        for node, wrapper_node, in_article in queue:
            matches = (
                match(wrapper_node, node)[0]
                if wrapper_node
                else [None] * len(node.children)
            )
            levels.append((node, wrapper_node, in_article, matches))
            for child, wrapper_child in zip(node.children, matches):
                if child.children and not self._is_furniture(
                    child.label, wrapper_child, in_article
                ):
                    queue.append(
                        (child, wrapper_child, in_article or child.tag == "article")
                    )
        for node, *context in reversed(levels):
            parts_by_node[node] = self._level(node, *context, parts_by_node)
        return [part for part in parts_by_node[page] if not part.introduces]

    def _level(
        self,
        node: Node,
        wrapper_node: WrapperNode | None,
        in_article: bool,
        matches: list,
        parts_by_node: dict[Node, list[_ContentCandidate]],
    ) -> list[_ContentCandidate]:
        """Build the candidates for a node's children from their nested candidates in ``parts_by_node``."""
        parts = []
        match_counts = Counter(map(id, filter(None, matches)))
        has_following = len(matches) == 1
        for child, wrapper_child in zip(reversed(node.children), reversed(matches)):
            child_parts = parts_by_node.get(child, [])
            keep = bool(child_parts)
            is_intro = all(part.introduces for part in child_parts)
            if child.tag == TEXT:
                keep, is_intro = self._judge_text(
                    child, wrapper_child, node.tag, in_article
                )
            has_following = keep and (has_following or not is_intro)
            if not has_following:
                continue
            if wrapper_child and self.varies and self._articles[id(wrapper_child)] > 1:
                weight = (
                    self._chars[id(wrapper_child)]
                    / wrapper_node.seen
                    / match_counts[id(wrapper_child)]
                )
            else:
                weight = (
                    len(child.text)
                    - child.linked
                    + sum(part.weight for part in child_parts)
                )
            has_headline = child.tag == "h1" or any(
                part.has_headline for part in child_parts
            )
            parts.append(
                _ContentCandidate(
                    child.tag,
                    weight,
                    match_counts[id(wrapper_child)] > 1,
                    child.text,
                    child_parts,
                    is_intro,
                    has_headline,
                )
            )
        return parts[::-1]

    def _judge_text(
        self,
        node: Node,
        wrapper_node: WrapperNode | None,
        parent_tag: str,
        in_article: bool,
    ) -> tuple[bool, bool]:
        """Return whether a text node can be kept, and whether it only introduces the content after it."""
        is_link = node.linked > 0.8 * len(node.text) and (
            not wrapper_node or wrapper_node.linked > 0.5 * wrapper_node.chars
        )
        is_template = self.varies and self._is_template(wrapper_node)
        if (
            not (is_link or is_template)
            or parent_tag == "th"
            or parent_tag == "h1"
            and in_article
        ):
            return True, False
        return (
            parent_tag in SUBHEADINGS
            or parent_tag == "h1"
            and wrapper_node is not None
            and wrapper_node.literal is None,
            True,
        )

    def main_text(self, page: Node) -> str:
        """Extract the main text by following the highest-weight container down to the article or its paragraphs.

        If the result has no headline, the last one skipped during the descent is prepended.
        """
        parts, preceding = self._parts(page), []
        while containers := [part for part in parts if part.tag not in PROSE_TAGS]:
            heaviest = max(containers, key=lambda part: part.weight)
            teasers = {part for part in containers if _is_teaser(part, heaviest)}
            parts, containers = (
                [part for part in candidates if part not in teasers]
                for candidates in (parts, containers)
            )
            best = max(
                containers, key=lambda part: (part.tag in ARTICLE_TAGS, part.weight)
            )
            if best.tag not in ARTICLE_TAGS and not _is_dominant_container(best, parts):
                break
            preceding += parts[: parts.index(best)]
            parts = best.parts
            if best.tag == "article":
                break
        if not any(part.has_headline for part in parts):
            parts = _find_headlines(preceding)[-1:] + parts
        return " ".join(
            node.text for part in parts for node in part.walk() if node.text
        )


def _find_headlines(parts: list[_ContentCandidate]) -> list[_ContentCandidate]:
    return [
        node
        for part in parts
        if part.has_headline
        for node in part.walk()
        if node.tag == "h1"
    ]


def _is_teaser(part: _ContentCandidate, sibling: _ContentCandidate) -> bool:
    """Return whether an ``article`` element is outweighed by a sibling that has the headline or twice its weight."""
    if part.tag != "article" or part.has_headline > sibling.has_headline:
        return False
    body_weight = sibling.weight - sum(
        headline.weight for headline in _find_headlines([sibling])
    )
    return body_weight > part.weight * (
        1 if sibling.has_headline > part.has_headline else 2
    )


def _is_dominant_container(
    container: _ContentCandidate, parts: list[_ContentCandidate]
) -> bool:
    """Return whether ``container`` holds the whole article, with little sibling prose and no comparable sibling."""
    prose_weight = sum(
        part.weight for part in parts if part.tag in PROSE_TAGS and part.tag != "h1"
    )
    is_primary = (
        2 * container.weight > sum(part.weight for part in parts)
        or container.has_headline
    )
    return is_primary and not container.recurs and container.weight > 4 * prose_weight


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    template_cache: dict[str, SiteTemplate] = {}
    for batch in text_slices(batches):
        texts = []
        for html, wrapper in zip(
            batch["text"].to_pylist(), batch["wrapper"].to_pylist()
        ):
            node = parse_page(html)
            if wrapper is not None and wrapper not in template_cache:
                template_cache = (
                    template_cache if len(template_cache) < _HOSTS_PER_BATCH else {}
                )
                template_cache[wrapper] = SiteTemplate(loads(wrapper))
            texts.append(
                (
                    SiteTemplate(build_wrapper(node))
                    if wrapper is None
                    else template_cache[wrapper]
                ).main_text(node)
            )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def _extract_grouped_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract main text from rows grouped by host. Each group is a wrapper header row followed by the host's pages."""
    template = None
    for batch in text_slices(batches):
        texts = []
        for html, wrapper in zip(
            batch["text"].to_pylist(), batch["wrapper"].to_pylist()
        ):
            if wrapper is None:
                texts.append(template.main_text(parse_page(html)))
            else:
                template = SiteTemplate(loads(wrapper))
        pages = batch.filter(batch["wrapper"].is_null())
        yield pa.record_batch(
            {
                "page_id": pages["page_id"],
                "url": pages["url"],
                "text": pa.array(texts, pa.string()),
            }
        )


def _colocate_pages_with_wrappers(
    keyed_pages: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Partition the pages of the given hosts into salted buckets, each preceded by a copy of the host's wrapper."""
    header_rows = wrappers.withColumns(
        {"text": lit(""), "lane": explode(lit(list(range(_FAN_IN))))}
    )
    salt = pmod(xxhash64("page_id", "url", "text"), lit(_FAN_IN))
    salted_pages = keyed_pages.join(
        wrappers.select("host"), "host", "left_semi"
    ).withColumn("lane", salt)
    partitioned = salted_pages.unionByName(
        header_rows, allowMissingColumns=True
    ).repartition("host", "lane")
    return partitioned.sortWithinPartitions("host", col("wrapper").isNull())


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` per row, inferring wrappers from ``pages`` by default.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. A page with
    no host, or whose host has no wrapper, uses a wrapper built from that page alone. Null, empty and boilerplate-only
    pages produce an empty string. Malformed markup and pages of any length or depth are parsed in full.
    When containers tie, the first is selected if it is marked as an article; otherwise all are kept. Duplicate rows and
    null ids get no special handling, extra columns are ignored regardless of name, and empty input gives empty output.
    """
    wrappers = (
        materialize(infer_wrappers(pages))
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"), "url", _host(), text_or_empty("html").alias("text")
    )
    schema = "page_id long, url string, text string"
    is_large = length("wrapper") > _MAX_JOINED_WRAPPER_CHARS
    joined = keyed_pages.join(wrappers.filter(~is_large), "host", "left")
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        extracted = joined.mapInArrow(_extract_batches, schema)
    else:
        extracted_via_join = joined.join(
            large_wrappers.select("host"), "host", "left_anti"
        ).mapInArrow(_extract_batches, schema)
        extracted = extracted_via_join.unionByName(
            _colocate_pages_with_wrappers(keyed_pages, large_wrappers).mapInArrow(
                _extract_grouped_batches, schema
            )
        )
    return extracted.withColumn("n_chars", length("text").cast("long"))
