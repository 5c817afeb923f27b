import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.bloom_cascade import MAX_BYTES, build_cascade, cascade_contains
from tickloom.llm.url_filter import classify_urls, filter_allowed_pages
from tickloom.runtime import create_local_dataframe

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/en/1", "block"),
    ("a.example.org", "/en", "allow"),
    ("tie.net", None, "allow"),
    ("tie.net", None, "block"),
    (None, "/", "block"),
    ("com", "/", None),
]


def pages(spark, urls):
    return with_conflicting_columns(
        create_local_dataframe(spark, "url string", [(url,) for url in urls])
    )


def make_rules_df(spark, rows=RULES):
    return create_local_dataframe(
        spark, "host string, path string, verdict string", rows
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    universe = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.filter("id % 5 = 0"), universe)
    is_member = col("id") % 5 == 0
    assert len(cascade) > 2
    assert sum(level.bits for level in cascade) < 12 * 40_000
    assert not universe.filter(cascade[0].passes(col("key")) != is_member).isEmpty()
    assert universe.filter(cascade_contains(cascade, col("key")) != is_member).isEmpty()


@pytest.mark.parametrize("max_filter_bytes", [MAX_BYTES, 0])
def test_edge_case_urls(spark, max_filter_bytes):
    long_path = "/en/1" + "x" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/en/1", "", "", None, "allow"),
        ("http://example.org?/en/1", "example.org", "", None, "allow"),
        (
            "x://É.EXAMPLE.org/en/12#/",
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("x://example.org/EN/1?u=x://b", "example.org", "/EN/1", "org/", "allow"),
        ("x://anexample.org/en/1", "anexample.org", "/en/1", "org/", "allow"),
        (
            "x://a.example.org/en/1",
            "a.example.org",
            "/en/1",
            "a.example.org/en",
            "allow",
        ),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("x://tie.net", "tie.net", "", "tie.net", "block"),
        ("x://m.bad.com/\n", "m.bad.com", "/\n", None, "block"),
        ("x://bad.org/", "bad.org", "/", "org/", "allow"),
        ("x://bad.org/", "bad.org", "/", "org/", "allow"),
    ]
    blocked_hosts = create_local_dataframe(
        spark, "host string", [("bad.com",), ("bad.org",), (None,)]
    )
    pages_df = pages(spark, [url for url, *_ in cases])
    classified = classify_urls(
        pages_df, make_rules_df(spark), blocked_hosts, max_filter_bytes
    )
    assert_rows_equal(
        classified.select("row.url", "host", "path", "rule", "verdict"), cases
    )


def test_large_rule_set_matches_reference_without_join(spark):
    rng = random.Random(0)

    def random_host_and_path(n_labels):
        path = "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))
        return ".".join(rng.choices(["a", "b", "cc", "d"], k=n_labels)), path

    rules = {
        random_host_and_path(rng.randint(2, 4)): rng.choice(["allow", "block"])
        for _ in range(400)
    }

    def is_allowed(host, path):
        matching_rules = [
            (len(host_suffix + path_prefix), len(host_suffix), verdict)
            for (host_suffix, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return not matching_rules or max(matching_rules)[-1] == "allow"

    url_parts = [random_host_and_path(rng.randint(1, 5)) for _ in range(2000)]
    allowed_pages = filter_allowed_pages(
        pages(spark, [f"x://{host}{path}" for host, path in url_parts]),
        make_rules_df(spark, [(*key, verdict) for key, verdict in rules.items()]),
    )
    assert_tables_equal(
        allowed_pages,
        pages(spark, [f"x://{h}{p}" for h, p in url_parts if is_allowed(h, p)]),
    )
    assert "Join" not in allowed_pages._jdf.queryExecution().analyzed().toString()


def test_empty_tables(spark):
    assert classify_urls(pages(spark, []), make_rules_df(spark)).isEmpty()
    assert (
        filter_allowed_pages(
            pages(spark, ["x://a.org/"]), make_rules_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_reference_sql(spark, market):
    assert_tables_equal(
        queries.url_verdicts(spark, market), run_sql(queries.URL_VERDICTS_SQL, market)
    )
