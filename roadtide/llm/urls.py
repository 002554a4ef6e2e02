"""URL filtering with host and path rules and a block list backed by a blocked Bloom filter.

The filter is broadcast, so only candidate matches are shuffled. An exact hash join with the block
list then removes false positives. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

from roadtide.llm.bloom import BloomFilter
from roadtide.llm.frames import nest_columns, unnest_columns
from roadtide.runtime import materialize_counted

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    return translate(_extract_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_part(url, 2)


def canonicalize(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, `www.`, standard port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443))?\z", "")
    path = rtrim(extract_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


class BlockList:
    """Canonicalized URLs from the `url` column of `listed`, with a Bloom filter for lookups.

    `bloom_options` is passed to the filter and does not affect verdicts. Null, duplicate and
    hostless entries are ignored.
    """

    def __init__(self, listed: DataFrame, **bloom_options: int):
        canonical_urls = (
            listed.select(canonicalize("url").alias("canonical_url"))
            .dropna()
            .distinct()
        )
        self.urls, url_count = materialize_counted(canonical_urls)
        self.filter = BloomFilter(
            self.urls, "canonical_url", url_count, **bloom_options
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Add the Bloom filter flag `possible_hit` and the exact-match flag `listed`.

        Adaptive query execution handles join skew from hot URLs.
        """
        probed = self.filter.probe(df)
        blocked_urls = self.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
        candidates = probed.filter("possible_hit").join(
            blocked_urls, "canonical_url", "left"
        )
        misses = probed.filter("NOT possible_hit")
        return candidates.unionByName(misses, allowMissingColumns=True).fillna(
            {"listed": False}
        )


def add_verdicts(
    pages: DataFrame, rules: Sequence[Rule], block_list: BlockList
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` based on `url`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule
    matches, `rule` is null and the page is blocked if it is on the block list. A URL that is null
    or has no `://` has an empty host and path and is allowed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    parsed = nest_columns(
        pages,
        host=extract_host("url"),
        path=extract_path("url"),
        canonical_url=canonicalize("url"),
    )
    dotted_host = concat(lit("."), "host")
    rule_decisions = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name)
        )
    ]
    fallback = array(lit(None), when(col("listed"), BLOCK).otherwise(ALLOW))
    classified = block_list.match(parsed).withColumn(
        "decision", coalesce(*rule_decisions, fallback)
    )
    classified = classified.selectExpr(
        "*", "decision[0] AS rule", "decision[1] AS verdict"
    )
    return unnest_columns(
        classified, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )
