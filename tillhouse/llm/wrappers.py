"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's most common tree shape, the exemplar. Text that is constant at a node is
template text. Nodes whose text varies are slots, and the element containing most of the varying prose is the
content slot. Rotating ads and menus also vary, so links and elements marked up as boilerplate do not count as prose.

Pages are aligned independently and the rest is aggregation, so no task has to hold all of a host's pages.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.dom import TEXT_TAG, parse_html
from tillhouse.llm.frames import Workspace, materialize, or_empty
from tillhouse.llm.tasks import map_partitions, map_rows
from tillhouse.llm.tree_matching import (
    NodePath,
    TextBlock,
    Shape,
    align,
    as_shape,
    iter_nodes,
    build_outline,
)
from tillhouse.llm.urls import url_host
from tillhouse.operators.joins import salted_join

# Content slot thresholds: a child's share of its parent's prose, and an `article` element's share of the page's prose.
_DOMINANT_SHARE = 0.7
_ARTICLE_SHARE = 0.25

# Layout elements. Others, such as lists and block quotes, are part of the text itself.
_CONTAINERS = frozenset("article center div form main section table td tr".split())

_BLOCKS = "array<struct<address: string, text: long, chars: int>>"


class Wrapper(NamedTuple):
    exemplar: Shape
    content: NodePath
    template: frozenset[tuple[NodePath, int]]


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, constant_share: float = 0.8
) -> DataFrame:
    """Induce a wrapper for each host in `pages` (`url`, `html`), returning `host`, `page_ct` and `wrapper` (JSON).

    Text belongs to the template if it appears at the same node in at least `min_pages` and `constant_share` of the
    host's distinct pages. Pages with no host or no text are ignored.
    """
    cleaned = pages.select(
        *alias_columns(
            host=url_host(F.make_valid_utf8("url")),
            html=F.make_valid_utf8(or_empty("html")),
        )
    )
    schema = f"host string, page long, shape string, blocks {_BLOCKS}"
    with Workspace(pages.sparkSession) as workspace:
        outlines = map_partitions(
            cleaned.filter(F.col("host") != ""), _extract_outlines, schema
        ).groupBy("host", "page")
        aggregates = alias_columns(
            copies=F.count("*"), shape=F.first("shape"), blocks=F.first("blocks")
        )
        outlines = workspace.stage(outlines.agg(*aggregates))
        hosts = workspace.stage(_select_exemplars(outlines))
        joined = salted_join(
            outlines, hosts, ["host"], hosts.select("host", "distinct_ct"), "page"
        )
        joined = joined.select("host", "distinct_ct", "shape", "exemplar", "blocks")
        aligned = map_rows(
            joined,
            _align_to_exemplar,
            f"host string, distinct_ct long, blocks {_BLOCKS}",
        )
        min_count = F.greatest(
            F.lit(min_pages), F.col("distinct_ct") * constant_share
        ).alias("needed")
        slots = _aggregate_slot_stats(
            aligned.select("host", min_count, F.inline("blocks"))
        )
        wrapper = F.to_json(F.struct("exemplar", "slots")).alias("wrapper")
        return materialize(hosts.join(slots, "host").select("host", "page_ct", wrapper))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` (one block per line) for each of `pages` (`page_id`, `url`, `html`).

    If `wrappers` is omitted, they are induced from `pages`. A page that has no wrapper, or does not match it, is used
    as its own exemplar with an empty template. Null HTML, or a page with no article, produces empty text.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    cleaned = pages.select(
        "page_id",
        *alias_columns(
            url=F.make_valid_utf8("url"), html=F.make_valid_utf8(or_empty("html"))
        ),
    )
    cleaned = cleaned.withColumn("host", url_host("url"))
    joined = salted_join(
        cleaned, wrappers, ["host"], wrappers.select("host", "page_ct"), "page_id"
    )
    return map_rows(
        joined.select("page_id", "url", "html", "wrapper"),
        lambda page_id, url, html, wrapper: (page_id, url, main_text(html, wrapper)),
        "page_id long, url string, text string",
    )


def main_text(html: str, wrapper: str | None = None) -> str:
    """Extract the main text of a single page, using its host's wrapper if provided."""
    shape, blocks = build_outline(parse_html(html))
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.address] += block.prose_chars
    content_blocks = (
        _apply_wrapper(_parse_wrapper(wrapper), shape, blocks) if wrapper else None
    )
    if content_blocks is None:
        content_blocks = _apply_wrapper(
            Wrapper(shape, _find_content_slot(shape, prose_chars), frozenset()),
            shape,
            blocks,
        )
    return "\n".join(block.text for block in content_blocks or ())


def _apply_wrapper(
    wrapper: Wrapper, shape: Shape, blocks: list[TextBlock]
) -> list[TextBlock] | None:
    """Return the title and the blocks in the content slot, excluding template text, or None if the slot is empty."""
    alignment = align(shape, wrapper.exemplar)
    depth = len(wrapper.content)
    candidates = [
        block
        for block in blocks
        if not block.is_furniture and (block.prose_chars or block.tag != "li")
    ]
    content_paths = {
        path
        for path, exemplar_path in alignment.items()
        if exemplar_path[:depth] == wrapper.content
    }
    content_tags = {block.tag for block in candidates if block.address in content_paths}
    if not content_tags:
        return None
    missing_title_tags = {"h1"} - content_tags
    content_blocks = [
        block
        for block in candidates
        if block.address in content_paths or block.tag in missing_title_tags
    ]
    varying_blocks = [
        block
        for block in content_blocks
        if (alignment[block.address], _hash_text(block.text)) not in wrapper.template
    ]
    # If all of a host's pages contain the same article, it looks like template text, so fall back to the full content.
    return varying_blocks or content_blocks


def _find_content_slot(shape: Shape, prose_chars: Mapping[NodePath, int]) -> NodePath:
    """Find the `article` with the most prose if it meets `_ARTICLE_SHARE`, otherwise the deepest dominant container."""
    subtree_chars = Counter()
    for path, chars in prose_chars.items():
        for depth in range(len(path) + 1):
            subtree_chars[path[:depth]] += chars
    article_paths = [
        path for path, node in iter_nodes(shape) if _tag(node) == "article"
    ]
    best_article_path = max(article_paths, key=subtree_chars.__getitem__, default=None)
    if (
        best_article_path is not None
        and subtree_chars[best_article_path] >= _ARTICLE_SHARE * subtree_chars[()]
    ):
        return best_article_path
    path = ()
    while children := [((*path, index), child) for index, child in enumerate(shape[1])]:
        largest_path, largest_child = max(
            children, key=lambda pair: subtree_chars[pair[0]]
        )
        has_paragraphs = any(
            _tag(child) in ("p", TEXT_TAG) and subtree_chars[child_path]
            for child_path, child in children
        )
        is_dominant = (
            subtree_chars[largest_path] > _DOMINANT_SHARE * subtree_chars[path]
        )
        if has_paragraphs or not is_dominant or _tag(largest_child) not in _CONTAINERS:
            break
        path, shape = largest_path, largest_child
    return path


def _tag(shape: Shape) -> str:
    return shape[0].partition(".")[0]


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)


@lru_cache(maxsize=4096)
def _serialize_address(address: NodePath) -> str:
    return " ".join(map(str, address))


@lru_cache(maxsize=4096)
def _parse_address(address: str) -> NodePath:
    return tuple(map(int, address.split()))


@lru_cache(maxsize=256)
def _parse_shape(written: str) -> Shape:
    return as_shape(json.loads(written))


@lru_cache(maxsize=256)
def _parse_wrapper(wrapper: str) -> Wrapper:
    parsed = json.loads(wrapper)
    exemplar = _parse_shape(parsed["exemplar"])
    slots = {_parse_address(slot["address"]): slot for slot in parsed["slots"]}
    content_path = _find_content_slot(
        exemplar, {path: slot["varying_chars"] for path, slot in slots.items()}
    )
    template = frozenset(
        (path, text_hash)
        for path, slot in slots.items()
        for text_hash in slot["constants"]
    )
    return Wrapper(exemplar, content_path, template)


def _extract_outlines(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the outline of each page that has text, with block texts hashed and a hash of the outline as `page`."""
    for host, html in pages:
        shape, blocks = build_outline(parse_html(html))
        if hashed_blocks := [
            (
                _serialize_address(block.address),
                _hash_text(block.text),
                block.prose_chars,
            )
            for block in blocks
        ]:
            shape_json = json.dumps(shape, separators=(",", ":"))
            yield host, _hash_text(
                f"{shape_json}{hashed_blocks}"
            ), shape_json, hashed_blocks


def _select_exemplars(outlines: DataFrame) -> DataFrame:
    """Select each host's most common shape, preferring the largest on ties."""
    shape_counts = outlines.groupBy("host", "shape").agg(
        *alias_columns(page_ct=F.sum("copies"), distinct_ct=F.count("*"))
    )
    exemplar = F.max(F.struct("distinct_ct", F.length("shape"), "shape")).shape
    return shape_counts.groupBy("host").agg(
        *alias_columns(
            page_ct=F.sum("page_ct"),
            exemplar=exemplar,
            distinct_ct=F.sum("distinct_ct"),
        )
    )


def _align_to_exemplar(
    host: str, distinct_ct: int, shape: str, exemplar: str, blocks: list[dict]
) -> tuple:
    """Map a page's blocks to exemplar node paths, deduplicating by path and text hash."""
    alignment = align(_parse_shape(shape), _parse_shape(exemplar))
    aligned_blocks = {
        (
            _serialize_address(alignment[_parse_address(block["address"])]),
            block["text"],
        ): block["chars"]
        for block in blocks
    }
    return host, distinct_ct, [(*key, chars) for key, chars in aligned_blocks.items()]


def _aggregate_slot_stats(blocks: DataFrame) -> DataFrame:
    """Aggregate the constant text hashes and the varying prose length for each host and exemplar node.

    The collected lists are bounded by page size: a host has one exemplar, and a constant appears on most of its pages.
    """
    aggregates = alias_columns(
        is_constant=F.count("*") >= F.max("needed"), chars=F.sum("chars")
    )
    text_stats = blocks.groupBy("host", "address", "text").agg(*aggregates)
    constants = F.sort_array(
        F.collect_list(F.when(F.col("is_constant"), F.col("text")))
    )
    varying_chars = F.sum(F.when(F.col("is_constant"), 0).otherwise(F.col("chars")))
    slots = text_stats.groupBy("host", "address").agg(
        *alias_columns(constants=constants, varying_chars=varying_chars)
    )
    slot_array = F.sort_array(
        F.collect_list(F.struct("address", "constants", "varying_chars"))
    )
    return slots.groupBy("host").agg(slot_array.alias("slots"))
