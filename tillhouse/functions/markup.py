"""Regex-based HTML extraction. HTML entities are not decoded."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import all_matches

_TAG_TOKEN_PATTERN = r"""(?:[^>"'\s]++|\s|"[^"]*+"|'[^']*+')"""
_IGNORED_CONTENT_PATTERN = r"(?is)<!--.*?-->|<(script|style)[\s>].*?</\1\s*>"


def _attribute_prefix_pattern(attribute: str) -> str:
    assignment = rf"\s{attribute}\s*+=\s*+"
    return rf"(?:(?!{assignment}){_TAG_TOKEN_PATTERN})*+{assignment}"


def _opening_tag_pattern(tag: str, css_class: str | None) -> str:
    """Build a regex for an opening tag with `css_class`. '' requires an empty class; None skips the class check."""
    if css_class is None:
        class_lookahead = ""
    elif css_class == "":
        class_lookahead = rf"""(?={_attribute_prefix_pattern("class")}(?:""|''))"""
    else:
        name = f"(?-i:{css_class})"
        class_lookahead = rf"""(?={_attribute_prefix_pattern("class")}(?:["'](?:[^"']*\s)?{name}[\s"']|{name}[\s>]))"""
    return rf"<{tag}(?=[\s/>]){class_lookahead}{_TAG_TOKEN_PATTERN}*+>"


def extract_inner_html(html: Column, tag: str, css_class: str | None = None) -> Column:
    """Return the inner HTML of each `tag` element with `css_class`, in document order. The elements must not nest."""
    return all_matches(
        html, rf"(?is){_opening_tag_pattern(tag, css_class)}(.*?)</{tag}\s*>", 1
    )


def extract_attribute_values(html: Column, tag: str, attribute: str) -> Column:
    """Return the value of `attribute` for each `tag` element that has it, in document order."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return all_matches(
        html,
        rf"(?is)<{tag}(?=\s){_attribute_prefix_pattern(attribute)}{value_pattern}",
        1,
    )


def split_at_tags(html: Column, tag: str) -> Column:
    """Remove comments, scripts and styles, then split the HTML before every opening and closing `tag`."""
    return F.split(
        F.regexp_replace(html, _IGNORED_CONTENT_PATTERN, ""), rf"(?i)(?=</?{tag}[\s/>])"
    )


def depth_deltas(fragments: Column) -> Column:
    """Return the nesting depth change for each fragment from `split_at_tags`: -1 for a closing tag, otherwise 1."""
    return F.transform(
        fragments, lambda fragment: F.when(fragment.startswith("</"), -1).otherwise(1)
    )


def extract_nested_blocks(
    fragments: Column, deltas: Column, tag: str, css_class: str
) -> Column:
    """Return each `tag` element with `css_class` and its content, up to its closing tag or the end of the document."""
    pattern = rf"(?is)\A{_opening_tag_pattern(tag, css_class)}"
    starts = F.array_compact(
        F.transform(
            fragments,
            lambda fragment, index: F.when(fragment.rlike(pattern), index + 1),
        )
    )

    def make_state(depth: Column, length: Column) -> Column:
        return F.struct(depth.alias("depth"), length.alias("length"))

    def update_state(acc: Column, delta: Column) -> Column:
        return F.when(acc["depth"] == 0, acc).otherwise(
            make_state(acc["depth"] + delta, acc["length"] + 1)
        )

    def extract_block(start: Column) -> Column:
        state = F.aggregate(
            F.slice(deltas, start + 1, F.size(deltas)),
            make_state(F.lit(1), F.lit(1)),
            update_state,
        )
        return F.array_join(F.slice(fragments, start, state["length"]), "")

    return F.transform(starts, extract_block)
