"""URL filtering with a small set of host and path rules and a block list of any size. Uses only column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.bloom import BlockedBloomFilter
from wardhouse.session import written

ALLOW, BLOCK = "allow", "block"

# Query parameters that only track the traffic source and do not identify the page.
_TRACKING_PARAM_REGEX = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group), F.lit("")
    )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z. Empty without ``://``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, default port, ``www.``, fragment, tracking parameters and repeated or
    trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_REGEX),
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


@dataclass(frozen=True)
class BlockList:
    """Distinct canonical URLs and a Bloom filter over them that uses two bytes per URL by default."""

    urls: DataFrame
    bloom: BlockedBloomFilter

    @classmethod
    def of(cls, df: DataFrame, bits_per_url: int = 16) -> BlockList:
        """Build a block list from a ``url`` column, dropping nulls, duplicates and entries without a host."""
        urls = written(
            df.select(canonicalize_url(F.col("url")).alias("canonical_url")).distinct()
        ).dropna()
        return cls(urls, BlockedBloomFilter.of(urls, "canonical_url", bits_per_url))

    def mark(self, df: DataFrame) -> DataFrame:
        """Set ``listed`` to whether each row's ``canonical_url`` is on the block list. Other columns are unchanged.

        Only Bloom filter hits are joined against the full list.
        """
        hit_col = "is_hit".ljust(max(map(len, df.columns)) + 1, "_")
        probed_df = self.bloom.probe(df.drop("listed"), "canonical_url", hit_col)
        block_list_df = self.urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
        hits_df = probed_df.where(F.col(hit_col)).join(
            block_list_df, "canonical_url", "left"
        )
        is_listed = F.coalesce("listed", F.lit(False))
        misses_df = probed_df.where(~F.col(hit_col)).withColumn("listed", F.lit(False))
        return misses_df.unionByName(hits_df.withColumn("listed", is_listed)).drop(
            hit_col
        )


def classify_urls(
    pages: DataFrame, block_list: BlockList, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, listed URLs
    are blocked and all others allowed. A null URL, or one without ``://``, has an empty host and path and
    is allowed. Rows are classified independently, including duplicates and rows with a null id. Empty input
    gives an empty result, and other columns are not read.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical_url"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_verdicts = (
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    )
    fallback_verdict = F.array(
        F.lit(None), F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    classified_df = block_list.mark(parsed_df).withColumn(
        "ruling", F.coalesce(*rule_verdicts, fallback_verdict)
    )
    return classified_df.selectExpr(
        "page_id",
        "host",
        "path",
        "ruling[0] AS rule",
        "ruling[1] AS verdict",
        "canonical_url",
        "listed",
    )
