"""URL allowlist and blocklist filtering with a Bloom filter cascade.

Each URL expands to a few lookup keys, each a host suffix followed by a path prefix. The cascade's
universe is the set of lookup keys from all input pages, so it has no false positives for those
pages, and classifying them takes a single scan with no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tickloom.llm.bloom_cascade import MAX_BYTES, build_cascade, cascade_contains
from tickloom.llm.documents import lower_ascii, null_to_empty
from tickloom.operators.frames import join_group_aggregates
from tickloom.runtime import materialize

# Hostname keywords that indicate a gambling, adult, pill or spam site.
SUSPICIOUS_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Entry kinds. The higher value takes precedence between equally specific matches.
_BLOCKED_HOST, _ALLOW, _BLOCK = 0, 1, 2


def _parse_host_and_path() -> list[Column]:
    """Extract ``host`` and ``path`` columns from ``url``."""
    host, path = (
        regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def find_suspicious_hosts(
    pages: DataFrame, words: Sequence[str] = SUSPICIOUS_WORDS
) -> DataFrame:
    """Build a blocklist of distinct ``host`` values that contain any of ``words`` as a token."""
    hosts = pages.select(*_parse_host_and_path()).select("host")
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))
    ).distinct()


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Build each entry's lookup ``key`` and ``shape`` (kind, host label count, path length)."""
    kind = when(col("verdict") == "allow", _ALLOW).when(
        col("verdict") == "block", _BLOCK
    )
    entries = rules.select(
        "host", null_to_empty("path").alias("path"), kind.alias("kind")
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select("host", lit(""), lit(_BLOCKED_HOST))
        )
    shape = array("kind", size(split("host", r"\.")), length("path"))
    key = concat_ws("#", "kind", lower_ascii("host"), "path")
    valid_entries = entries.filter((col("host") != "") & col("kind").isNotNull())
    return valid_entries.select(key.alias("key"), shape.alias("shape"))


def _build_lookup_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup key for each entry shape, as structs that sort by precedence."""
    # The number of shapes is bounded by the longest entry's length, not by the number of entries.
    (shapes_json,) = entries.agg(to_json(collect_set("shape"))).first()
    shapes = from_json(lit(shapes_json), "array<array<int>>")

    def to_lookup(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[1])
        path = left("path", shape[2])
        return struct(
            (shape[0] != _BLOCKED_HOST).alias("is_rule"),
            (length(host) + shape[2]).alias("length"),
            length(host).alias("host_length"),
            shape[0].alias("kind"),
            concat(host, path).alias("entry"),
            concat_ws("#", shape[0], host, path).alias("key"),
        )

    return transform(
        F.filter(shapes, lambda shape: shape[2] <= length("path")), to_lookup
    )


def _join_best_match(urls: DataFrame, lookups: Column, entries: DataFrame) -> DataFrame:
    keys = urls.select("host", "path").distinct().withColumn("lookup", explode(lookups))
    matches = keys.join(entries, col("lookup.key") == entries["key"], "left_semi")
    best_matches = matches.groupBy("host", "path").agg(F.max("lookup").alias("best"))
    return join_group_aggregates(urls, best_matches, ["host", "path"], "left")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matched ``rule``, ``verdict`` and original ``row``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches its
    host and all subdomains when its path is a prefix of the page's path. The longest match takes
    precedence; ties go to the longer host, then to ``block``. If no rule matches, a page is blocked
    when its host or a parent domain is a ``host`` in ``blocked_hosts``, and allowed otherwise. If
    the Bloom filters would exceed ``max_filter_bytes``, an equivalent join is used instead.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. There is no URL
    length limit. Entries without a host or verdict are ignored, and a rule without a path matches
    all paths. Duplicate pages are preserved, and empty input produces an empty result.
    """
    entries = materialize(_build_rule_entries(rules, blocked_hosts))
    urls = pages.select(struct("*").alias("row"), *_parse_host_and_path())
    lookups = _build_lookup_keys(entries)
    cascade = build_cascade(entries, urls.select(inline(lookups)), max_filter_bytes)
    if cascade is None:
        classified = _join_best_match(urls, lookups, entries)
    else:
        matches = F.filter(
            lookups, lambda lookup: cascade_contains(cascade, lookup["key"])
        )
        classified = urls.withColumn("best", array_max(matches))
    return classified.select(
        "host",
        "path",
        when(col("best.is_rule"), col("best.entry")).alias("rule"),
        when(col("best.kind") != _ALLOW, "block").otherwise("allow").alias("verdict"),
        "row",
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Return the pages that :func:`classify_urls` allows, with all their original columns."""
    return (
        classify_urls(pages, rules, blocked_hosts)
        .filter("verdict = 'allow'")
        .select("row.*")
    )
