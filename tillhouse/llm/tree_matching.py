"""Extract the shape of a page's DOM tree, and align two shapes using simple tree matching.

See Yang, "Identifying Syntactic Differences Between Two Programs" (1991), and Zhai and Liu, "Web Data
Extraction Based on Partial Tree Alignment" (2005).
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from tillhouse.llm.dom import TEXT_TAG, Node

# A node's label and the distinct shapes of its children. Deduplicating identical siblings keeps a page's shape
# small and independent of how many paragraphs or menu entries it has.
Shape = tuple[str, tuple["Shape", ...]]

# The path from a shape's root to one of its nodes, as a sequence of child indices.
NodePath = tuple[int, ...]


class TextBlock(NamedTuple):
    """A run of text, with its node path in the page's shape (`address`) and its parent element's `tag`."""

    address: NodePath
    tag: str
    text: str
    link_chars: int
    is_furniture: bool

    @property
    def prose_chars(self) -> int:
        return 0 if self.is_furniture else len(self.text) - self.link_chars


class _Folded(NamedTuple):
    node: Node
    shape: Shape
    children: list["_Folded"]
    chars: int
    has_title: bool


def build_outline(root: Node) -> tuple[Shape, list[TextBlock]]:
    """Return a page's shape and its text blocks in document order.

    Descendants inherit an element's boilerplate flag (`is_furniture`). The flag is ignored on a non-`header` element
    that contains the title and most of the page's text, since that element wraps the article.
    """
    page, blocks = _fold(root), []

    def collect_blocks(subtree: _Folded, path: NodePath, is_boilerplate: bool) -> None:
        wraps_article = (
            subtree.has_title
            and 2 * subtree.chars > page.chars
            and subtree.node.tag != "header"
        )
        is_boilerplate = is_boilerplate or (
            subtree.node.is_furniture and not wraps_article
        )
        index_by_shape = {shape: index for index, shape in enumerate(subtree.shape[1])}
        for child in subtree.children:
            child_path = (*path, index_by_shape[child.shape])
            if child.node.tag == TEXT_TAG:
                blocks.append(
                    TextBlock(
                        child_path,
                        subtree.node.tag,
                        child.node.text,
                        child.node.link_chars,
                        is_boilerplate,
                    )
                )
            else:
                collect_blocks(child, child_path, is_boilerplate)

    collect_blocks(page, (), False)
    return page.shape, blocks


def _fold(node: Node) -> _Folded:
    if node.tag == TEXT_TAG:
        return _Folded(node, (TEXT_TAG, ()), [], len(node.text), False)
    children = [subtree for subtree in map(_fold, node.children) if subtree.chars]
    shape = (node.label, tuple(dict.fromkeys([child.shape for child in children])))
    has_title = node.tag in ("h1", "main") or any(
        [child.has_title for child in children]
    )
    return _Folded(
        node, shape, children, sum([child.chars for child in children]), has_title
    )


def as_shape(nested: list) -> Shape:
    """Convert nested lists deserialized from JSON back to a shape."""
    return nested[0], tuple(map(as_shape, nested[1]))


def iter_nodes(shape: Shape, path: NodePath = ()) -> Iterator[tuple[NodePath, Shape]]:
    """Yield every node of a shape with its path, in pre-order."""
    yield path, shape
    for index, child in enumerate(shape[1]):
        yield from iter_nodes(child, (*path, index))


@lru_cache(maxsize=20_000)
def matching_size(first: Shape, second: Shape) -> int:
    """Return the size of the maximum node matching that preserves labels, parents and sibling order."""
    return (
        1 + _build_alignment_table(first[1], second[1])[-1][-1]
        if first[0] == second[0]
        else 0
    )


@lru_cache(maxsize=256)
def align(shape: Shape, exemplar: Shape) -> dict[NodePath, NodePath]:
    """Map each node path in `shape` to the corresponding node path in `exemplar`.

    An unmatched node is treated as a repeat of the most similar exemplar sibling with the same label. If there is
    none, it maps to the same node as its parent.
    """
    alignment = {}

    def align_subtree(
        source: Shape, target: Shape, source_path: NodePath, target_path: NodePath
    ) -> None:
        if source == target:
            alignment.update(
                (source_path + subpath, target_path + subpath)
                for subpath, _ in iter_nodes(source)
            )
            return
        alignment[source_path] = target_path
        matches = _align_siblings(source[1], target[1])
        for index, child in enumerate(source[1]):
            target_index = (
                matches[index] if index in matches else _most_similar(child, target[1])
            )
            if target_index is None:
                alignment.update(
                    (path, target_path)
                    for path, _ in iter_nodes(child, (*source_path, index))
                )
            else:
                align_subtree(
                    child,
                    target[1][target_index],
                    (*source_path, index),
                    (*target_path, target_index),
                )

    align_subtree(shape, exemplar, (), ())
    return alignment


def _most_similar(shape: Shape, candidates: tuple[Shape, ...]) -> int | None:
    scores = [matching_size(shape, candidate) for candidate in candidates]
    return scores.index(max(scores)) if any(scores) else None


def _build_alignment_table(
    first: tuple[Shape, ...], second: tuple[Shape, ...]
) -> list[list[int]]:
    table = [[0] * (len(second) + 1)]
    for source in first:
        prev_row, row = table[-1], [0]
        for column, target in enumerate(second):
            match_score = (
                prev_row[column] + matching_size(source, target)
                if source[0] == target[0]
                else 0
            )
            row.append(max(row[-1], prev_row[column + 1], match_score))
        table.append(row)
    return table


def _align_siblings(
    first: tuple[Shape, ...], second: tuple[Shape, ...]
) -> dict[int, int]:
    table = _build_alignment_table(first, second)
    matches = {}
    row, column = len(first), len(second)
    while row and column:
        if table[row][column] == table[row - 1][column]:
            row -= 1
        elif table[row][column] == table[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            matches[row] = column
    return matches
