"""Allowing or blocking pages by a few host and path rules, and by a list of URLs of any length.

Only SQL functions are used. A Bloom filter of the list clears most pages where they are read. The
possible hits alone are shuffled into an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.frames import materialize, typed_literal
from tillhouse.llm.urls import canonical_url, url_host, url_path
from tillhouse.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Gives its `verdict` to the URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """For each of `pages` (`page_id`, `url`): `page_id`, `host`, `path`, `rule`, `verdict`, `url` and `listed`.

    The longest rule that fits decides; of equally long ones the longer host does, and then a block. Without
    one, a page is blocked if it is `listed`: its canonical URL is that of a `url` in `blocklist`. A URL that is
    null or has no `://` has an empty host and path, and is allowed. Such entries in the list are ignored.
    """
    entries = (
        blocklist.select(canonical_url("url").alias("canonical")).dropna().distinct()
    )
    entries = materialize(entries.withColumn("listed", F.lit(True)))
    parts = alias_columns(
        host=url_host("url"), path=url_path("url"), canonical=canonical_url("url")
    )
    bloom = BlockedBloomFilter.of(entries, "canonical", bits_per_url)
    probed = materialize(
        bloom.probe(pages.select("page_id", "url", *parts), "canonical", "suspect")
    )
    suspects = probed.filter("suspect")
    counts = suspects.groupBy("canonical").count()
    checked = salted_join(
        suspects, entries, ["canonical"], counts, "page_id", strategy="shuffle_hash"
    )
    judged = checked.unionByName(
        probed.filter(~F.col("suspect")), allowMissingColumns=True
    )
    listed = F.col("listed").isNotNull()
    verdict = F.coalesce("fit.verdict", F.when(listed, BLOCK).otherwise(ALLOW))
    return judged.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        *alias_columns(rule=F.col("fit.name"), verdict=verdict),
        "url",
        listed.alias("listed"),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule's verdict is {ALLOW} or {BLOCK}, not {sorted(unknown)}"
        )
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    table = typed_literal(
        [
            {
                "name": host + path,
                "verdict": verdict,
                "domain": f".{host.lower()}",
                "path": path,
            }
            for verdict, host, path in ranked
        ],
        "array<struct<name: string, verdict: string, domain: string, path: string>>",
    )
    dotted = F.concat(F.lit("."), "host")
    return F.get(
        F.filter(
            table,
            lambda rule: dotted.endswith(rule.domain)
            & F.col("path").startswith(rule.path),
        ),
        0,
    )
