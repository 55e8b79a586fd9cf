"""Classify URLs by host and path rules and a blocklist of any size, using built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from strongroom.llm.bloom import BloomFilter
from strongroom.operators.frames import select_evaluated_once
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize

_URL_PARTS_PATTERN = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"
# Matches credentials, "www." and "m." prefixes, a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"r'^(.*@)?((www|m)\.(?=.*\.\w))?|\.?(:80|:443)?$'"
# Matches tracking parameters and empty query parameters.
_TRACKING_PARAM_PATTERN = r"r'^((utm_\w+|ref|fbclid|gclid)(=|$)|$)'"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = col("host")
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


def with_url_parts(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``keep_cols`` plus the ``host``, ``path`` and ``canonical`` form of column ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path runs from there to ``?``, ``#`` or the end. The canonical form also strips
    host aliases, trailing slashes and tracking parameters, and sorts the remaining parameters. All
    three are empty for a URL that is null or has no ``://``.
    """
    host, path, query = (
        f"regexp_extract(nvl(url, ''), {_URL_PARTS_PATTERN}, {n})" for n in (1, 2, 3)
    )
    part_exprs = [
        f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
        f"{path} AS path",
        f"filter(split({query}, '&'), pair -> NOT pair RLIKE {_TRACKING_PARAM_PATTERN}) AS pairs",
    ]
    base_url = f"concat(regexp_replace(host, {_HOST_STRIP_PATTERN}, ''), trim(TRAILING '/' FROM path))"
    canonical = (
        f"concat_ws('?', {base_url}, nullif(array_join(sort_array(pairs), '&'), ''))"
    )
    parsed = select_evaluated_once(
        df.select(*keep_cols, col("url").cast("string")), keep_cols, part_exprs
    )
    return select_evaluated_once(
        parsed, [*keep_cols, "host", "path"], [f"{canonical} AS canonical"]
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = (when(rule.fits(), lit([rule.name, rule.verdict])) for rule in ranked)
    return coalesce(*matches, lit(None).cast("array<string>"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Classify each ``(page_id, url)`` row as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest matching rule applies, with ties going to block rules. If none matches, a page is
    blocked when its canonical URL equals that of a ``url`` in ``blocklist``. A Bloom filter of the
    blocklist rules out most pages without a shuffle. Only the candidate matches are hash-joined
    with the blocklist to remove false positives.

    A URL that is null or has no ``://`` matches no rule, is never listed, and is allowed. Duplicate
    pages and null ids are preserved; blocklist entries are deduplicated. Other columns are ignored.
    Empty ``pages`` returns no rows, and an empty blocklist blocks nothing.
    """
    blocked_urls = (
        with_url_parts(blocklist).select("canonical").filter("canonical != ''")
    )
    blocked_urls = materialize(blocked_urls.distinct())
    bloom = BloomFilter.of(blocked_urls, "canonical", bits_per_url)
    probed = bloom.probe(with_url_parts(pages, ["page_id"]), "canonical")

    bloom_misses = probed.filter("NOT possible").withColumn("listed", lit(False))
    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    bloom_hits = join_dimension(probed.filter("possible"), lookup, "canonical").fillna(
        {"listed": False}
    )
    return (
        bloom_misses.unionByName(bloom_hits)
        .withColumn("best", _longest_matching_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "best[0] AS rule",
            "nvl(best[1], IF(listed, 'block', 'allow')) AS verdict",
            "listed",
        )
    )
