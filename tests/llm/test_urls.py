from __future__ import annotations

import re
import shutil
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, counted, get_executed_plan, sample
from wardhouse.llm import bloom
from wardhouse.llm.bloom import BlockedBloomFilter
from wardhouse.llm.queries import url_verdicts
from wardhouse.llm.urls import (
    ALLOW,
    BLOCK,
    BlockList,
    UrlRule,
    canonicalize_url,
    classify_urls,
)
from wardhouse.session import written

RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "org", "/fr/"),
]


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.withColumns(
        {name: F.lit("clash") for name in (*CONFLICTING_COLUMNS, "host", "listed")}
    )


def canonical_by_parsing(url: str) -> tuple:
    parts = urlsplit(url)
    query_params = (
        param
        for param in parts.query.split("&")
        if param and not re.match(r"(utm_\w+|gclid|fbclid|ref)=", param)
    )
    path_segments = tuple(filter(None, parts.path.split("/")))
    port = None if parts.port in (80, 443) else parts.port
    return (
        parts.hostname.removeprefix("www.").removesuffix("."),
        port,
        path_segments,
        tuple(sorted(query_params)),
    )


def test_sample_verdicts_with_non_canonical_and_unmatched_blocklist_urls(
    spark, larger_sample_dir, tmp_path
):
    rows = sample(larger_sample_dir, "pages", "page_id", "url")
    blocklist_urls = [
        re.sub("^https?://([^/:]*)", r"FTP://me@\1.", url) + "#part"
        for _, url in rows[::3]
    ]
    blocklist_urls += [url.replace("://", "://absent.") for _, url in rows]
    pq.write_table(pa.table({"url": blocklist_urls}), tmp_path / "blocked_urls.parquet")
    shutil.copy(f"{larger_sample_dir}/pages.parquet", tmp_path)

    rules = {
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
        "net/": BLOCK,
    }
    blocked = set(map(canonical_by_parsing, blocklist_urls))
    expected = []
    for page_id, url in rows:
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        rule = next(
            (
                rule
                for rule in rules
                if re.match(rf"([^/]*\.)?{re.escape(rule)}", host + path)
            ),
            None,
        )
        blocklist_verdict = BLOCK if canonical_by_parsing(url) in blocked else ALLOW
        expected.append((page_id, host, path, rule, rules.get(rule, blocklist_verdict)))
    assert {(None, BLOCK), (None, ALLOW)} < {row[3:] for row in expected}
    assert counted(
        row[:5] for row in url_verdicts(spark, str(tmp_path)).collect()
    ) == counted(expected)


def test_mark_preserves_unrelated_input_columns(spark):
    columns = ["canonical_url", "possible", "is_hit", "listed"]
    df = spark.createDataFrame([("a.com", 1, 2, 3), ("b.com", 1, 2, 3)], columns)
    marked_df = BlockList.of(make_pages_df(spark, ["http://a.com"])).mark(df)
    assert counted(marked_df) == counted(
        [("a.com", 1, 2, True), ("b.com", 1, 2, False)]
    )


def test_canonicalize_url_normalizes_variants(spark):
    expected = {
        "HTTPS://someone@WWW.Example.com.:443//a//B/?z=1&utm_source=feed&&a=2#top": "example.com/a/B?a=2&z=1",
        "http://example.com:8080?ref=x": "example.com:8080",
        "http://awww.example.com/?referee=1": "awww.example.com?referee=1",
        "file:///etc": None,
        "example.com/a": None,
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, expected)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://É.example/a\nb://c#d": ("É.example", "/a\nb://c", None, ALLOW),
        "http://example.org/fr/listed": ("example.org", "/fr/listed", "org/fr/", ALLOW),
        "https://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            BLOCK,
        ),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_pages_df(
        spark,
        [
            "http://example.org/fr/listed",
            "http://example.org/listed",
            "http://example.org/listed/",
            None,
            "",
        ],
    )
    classified_df = classify_urls(
        make_pages_df(spark, expected).union(make_pages_df(spark, expected)),
        BlockList.of(blocklist_df),
        RULES,
    )
    assert counted(classified_df.drop("canonical_url", "listed")) == counted(
        [(key, *row) for key, row in enumerate(expected.values())] * 2
    )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives_whole_or_sliced(
    cramped, monkeypatch
):
    values_df = cramped.range(40_000).selectExpr(
        "id < 5000 AS member", "string(id) AS value"
    )
    bloom_filter = BlockedBloomFilter.of(values_df.where("member"), "value")
    hits = dict(
        bloom_filter.probe(values_df, "value", "hit")
        .where("hit")
        .groupBy("member")
        .count()
        .collect()
    )
    assert hits[True] == 5000 and 0 < hits[False] < 100

    def capture_plan_and_write(df):
        plans.append(get_executed_plan(df))
        return written(df)

    plans = []
    monkeypatch.setattr(bloom, "MOST_BROADCAST_ROWS", 60)
    monkeypatch.setattr(bloom, "written", capture_plan_and_write)
    assert (
        dict(
            bloom_filter.probe(values_df, "value", "hit")
            .where("hit")
            .groupBy("member")
            .count()
            .collect()
        )
        == hits
    )
    assert len(plans) == 3 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )


def test_exact_join_removes_false_positives_of_saturated_bloom_filter(spark):
    pages_df = make_pages_df(
        spark, [f"http://example.com/{key}" for key in range(3000)]
    )
    classified_df = classify_urls(
        pages_df, BlockList.of(pages_df.where("page_id < 1000"), bits_per_url=1)
    )
    assert counted(classified_df.select("page_id", "verdict")) == counted(
        (key, BLOCK if key < 1000 else ALLOW) for key in range(3000)
    )


def test_handles_empty_pages_and_empty_blocklist(spark):
    empty_df = make_pages_df(spark, [])
    single_page_df = make_pages_df(spark, ["http://example.com/" + "x" * 200_000])
    assert classify_urls(empty_df, BlockList.of(single_page_df), RULES).isEmpty()
    assert (
        classify_urls(single_page_df, BlockList.of(empty_df), RULES).first().verdict
        == ALLOW
    )
