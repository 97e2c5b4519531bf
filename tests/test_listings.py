"""Compare listing extraction with Python's HTML parser. The pages defined here are synthetic."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.support import FIRST_ARRIVAL, collect_sorted_rows, write_table
from tillhouse.batch.tables import listing_extract_job
from tillhouse.queries.ingest import listing_extract
from tillhouse.sinks.snapshots import read_replaced_table


@dataclass
class Element:
    tag: str
    attributes: dict
    inner: str = ""
    descendants: list = field(default_factory=list)

    def find(self, tag, css_class=None):
        tag_matches = (element for element in self.descendants if element.tag == tag)
        return [
            element
            for element in tag_matches
            if css_class in (None, *element.attributes.get("class", "").split())
        ]


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("page", {})
        self._open = [self.root]
        self.feed(html.replace("&", "&amp;"))
        self.close()

    def handle_data(self, text):
        for element in self._open:
            element.inner += text

    def handle_starttag(self, tag, attributes):
        self.handle_data(self.get_starttag_text())
        element = Element(tag, dict(attributes))
        for ancestor in self._open:
            ancestor.descendants.append(element)
        if tag in ("div", "span", "p"):
            self._open.append(element)

    def handle_endtag(self, tag):
        if self._open[-1].tag == tag:
            self._open.pop()
            self.handle_data(f"</{tag}>")


def parse_reference_records(pages) -> list[tuple]:
    records = set()
    for page_id, html in pages:
        for item_no, block in enumerate(
            Page(html or "").root.find("div", "item"), start=1
        ):
            links, images = block.find("a"), block.find("img")
            titles, ratings, taglines = (
                block.find("span", name) for name in ("title", "rating_num", "inq")
            )
            votes = [
                count
                for span in block.find("span")
                for count in re.findall(r"(\d+)人评价", span.inner)
            ]
            details = [
                element.inner
                for element in block.find("p")
                if element.attributes.get("class") == ""
            ]
            if links and images and titles and ratings and votes:
                record = (
                    links[0].attributes["href"],
                    images[-1].attributes["src"],
                    titles[0].inner,
                    titles[1].inner.replace("/", "") if len(titles) == 2 else " ",
                    ratings[0].inner,
                    votes[0],
                    taglines[0].inner.replace("。", "") if taglines else " ",
                    (
                        re.sub(r"<br[^>]*>\s*", "", details[0]).replace("/", "").strip()
                        if details
                        else " "
                    ),
                )
                records.add((page_id, item_no, *record))
    return sorted(records)


def test_extraction_from_stored_pages_matches_html_parser(spark, data_root):
    data_dir = data_root / "sf0.01"
    pages = pq.read_table(data_dir / "listing_pages.parquet").to_pydict()
    expected = parse_reference_records(zip(pages["page_id"], pages["html"]))
    assert expected
    assert collect_sorted_rows(listing_extract(spark, str(data_dir))) == expected


def test_parses_irregular_markup_and_rejects_incomplete_blocks(spark, tmp_path):
    required = """<a title="href='no' >" href="/1?a=1&amp;b=2"><img src='small'><img data-src="no" src=big></a>
        <div><span class="title">A &amp; B</span></div><span class="x rating_num">7.5</span><span>12人评价</span>"""
    optional = """<span class="title"> / Other</span><span class="inq">Fine。</span>
        <p class="">\n by C<br />\n 1966 / D </p>"""
    html = f"""
        <div class="item-menu">{required}</div><!-- <div class="item"> --><script>'<div class="item">'</script>
        <div class="item"><span class="title">incomplete</span></div>
        <DIV id=x class='new item'>{required}{optional}</DIV><span class="inq">outside</span>
        <div class="item">{required}"""
    pages = [(1, html), (1, html), (2, None), (3, "")]
    path = write_table(
        tmp_path / "pages.parquet",
        "listing_pages",
        [(n, "", FIRST_ARRIVAL, text) for n, text in pages],
    )

    common_fields = ("/1?a=1&amp;b=2", "big", "A &amp; B")
    expected = [
        (1, 2, *common_fields, "  Other", "7.5", "12", "Fine", "by C1966  D"),
        (1, 3, *common_fields, " ", "7.5", "12", " ", " "),
    ]
    assert (
        collect_sorted_rows(listing_extract_job(spark, path, str(tmp_path / "out")))
        == expected
        == parse_reference_records(pages)
    )
    rejected_df = read_replaced_table(spark, str(tmp_path / "out" / "rejected"))
    assert collect_sorted_rows(rejected_df, "item_no", "missing") == [
        (1, ["link", "image", "rating", "votes"])
    ]
