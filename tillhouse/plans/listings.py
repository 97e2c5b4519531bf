"""Extract structured records from stored HTML listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.markup import (
    extract_attribute_values,
    extract_inner_html,
    split_at_tags,
    depth_deltas,
    extract_nested_blocks,
)
from tillhouse.functions.measures import alias_columns
from tillhouse.functions.text import WHITE_SPACE, strip

REQUIRED_FIELDS = ("link", "image", "title", "rating", "votes")
OPTIONAL_FIELDS = ("other_title", "tagline", "details")

# Captures the vote count from a span that says "N people rated this" in Chinese.
_VOTES_PATTERN = r"(?i)<span(?:\s[^>]*+)?>[^<]*?(?<![0-9])([0-9]++)人评价"


def extract_item_blocks(pages: DataFrame, css_class: str = "item") -> DataFrame:
    """Extract each `div` with `css_class` as a `block`, with its 1-based position on the page in `item_no`."""
    fragments = pages.select(
        "page_id", split_at_tags(F.col("html"), "div").alias("pieces")
    )
    fragments = fragments.withColumn("steps", depth_deltas(F.col("pieces")))
    blocks = extract_nested_blocks(F.col("pieces"), F.col("steps"), "div", css_class)
    exploded = fragments.select(
        "page_id", F.posexplode(blocks).alias("item_no", "block")
    )
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def extract_html_records(pages: DataFrame) -> DataFrame:
    """Extract one cleaned record per item block, listing any absent `REQUIRED_FIELDS` in `missing`.

    Absent optional fields default to a single space. Deduplicating pages first also distributes the regex
    matching, which costs far more than the shuffle, evenly across the cluster.
    """
    block = F.col("block")

    def first(values: Column) -> Column:
        return F.get(values, 0)

    titles = extract_inner_html(block, "span", "title")
    paragraph = F.regexp_replace(
        first(extract_inner_html(block, "p", "")),
        rf"(?i)<br(?=[\s/>])[^>]*+>{WHITE_SPACE}*+",
        "",
    )
    fields = alias_columns(
        link=first(extract_attribute_values(block, "a", "href")),
        image=first(F.reverse(extract_attribute_values(block, "img", "src"))),
        title=first(titles),
        other_title=F.when(
            F.size(titles) == 2, F.replace(F.get(titles, 1), F.lit("/"))
        ),
        rating=first(extract_inner_html(block, "span", "rating_num")),
        votes=F.nullif(F.regexp_extract(block, _VOTES_PATTERN, 1), F.lit("")),
        tagline=F.replace(first(extract_inner_html(block, "span", "inq")), F.lit("。")),
        details=strip(F.replace(paragraph, F.lit("/"))),
    )
    records = extract_item_blocks(pages.dropDuplicates(["page_id"])).select(
        "page_id", "item_no", *fields
    )
    missing_fields = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS))
    )
    return records.fillna(" ", list(OPTIONAL_FIELDS)).withColumn(
        "missing", missing_fields
    )
