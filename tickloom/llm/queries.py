"""Predefined queries over a folder with ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each query applies one operator to a whole table with default parameters. Queries that can be
expressed in SQL have a DuckDB reference query, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.llm.credentials import BASE_SECRET_KINDS, SECRET_KINDS, scan_secrets
from tickloom.llm.decontamination import find_overlaps
from tickloom.llm.embeddings import link_embeddings
from tickloom.llm.jaccard import jaccard_join
from tickloom.llm.language import identify_documents, identify_pages
from tickloom.llm.packing import pack_documents
from tickloom.llm.repeated_lines import remove_repeated_runs
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.trigrams import fit_trigrams
from tickloom.llm.url_filter import (
    SUSPICIOUS_WORDS,
    classify_urls,
    find_suspicious_hosts,
)
from tickloom.llm.warc_reader import read_records
from tickloom.llm.warc_writer import write_warc
from tickloom.runtime import create_scratch_folder
from tickloom.sources.folder import escape_glob

URL_RULES = """(VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
) AS rules(host, path, verdict)"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, words[i:i + 9] AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(i)
    WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS i,
        unnest([words[j:j + n - 1] FOR j IN range(1, len(words) + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT len(phrase) AS n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM places JOIN windows USING (phrase), unnest(range(i, i + len(phrase))) AS hit(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    deduped_df = remove_repeated_runs(read_corpus_table(spark, folder, "documents"))
    n_runs = size("runs").cast("long").alias("n_runs")
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed", n_runs)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every page and document; rows have a ``page_id`` or a ``doc_id``.

    The text model is fitted on a sample of labeled documents. The labels are not otherwise used.
    """
    docs, pages = (read_corpus_table(spark, folder, t) for t in ("documents", "pages"))
    model = fit_trigrams(docs)
    doc_langs_df = identify_documents(docs, model).select("doc_key.doc_id", "*")
    combined_df = doc_langs_df.unionByName(
        identify_pages(pages, model), allowMissingColumns=True
    )
    return combined_df.select(
        "doc_id", "page_id", "lang", "confidence", "text_lang", "accepted"
    )


def _format_secret_spans(secrets: Column) -> Column:
    """Format secrets as comma-separated ``kind:start:end`` spans, sorted by start, then kind.

    For base kinds, the span covers the full match, including both name and value.
    """

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(BASE_SECRET_KINDS), secret["match_start"]).otherwise(
            secret["start"]
        )
        text = concat_ws(":", kind, start, secret["end"]).alias("text")
        return struct(start, array_position(lit(SECRET_KINDS), kind), text)

    spans = sort_array(transform(secrets, to_sortable_span))["text"]
    return array_join(spans, ",")


def _count_secrets(field: str, value: str) -> Column:
    matching = F.filter("secrets", lambda secret: secret[field] == value)
    return size(matching).cast("long").alias(f"n_{value}")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's secrets by kind and verdict, treating its source as its owner."""
    base_secrets = F.filter(
        "secrets", lambda secret: secret["kind"].isin(BASE_SECRET_KINDS)
    )
    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(_count_secrets("kind", kind) for kind in BASE_SECRET_KINDS),
        sha2(_format_secret_spans(base_secrets), 256).alias("base_sha256"),
        _format_secret_spans(col("secrets")).alias("spans"),
        *(
            _count_secrets("verdict", v)
            for v in ("live", "shared", "example", "placeholder")
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles."""
    clusters_df = jaccard_join(read_corpus_table(spark, folder, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster and flag the one to keep."""
    return link_embeddings(read_corpus_table(spark, folder, "embeddings"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files, read them back and summarize each document."""
    path = f"{create_scratch_folder(spark, 'query').path}/tokens"
    write_token_files(read_corpus_table(spark, folder, "documents"), path)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using ``URL_RULES``, falling back to a suspicious hostname check."""
    pages = read_corpus_table(spark, folder, "pages")
    classified_df = classify_urls(
        pages, spark.sql(f"SELECT * FROM {URL_RULES}"), find_suspicious_hosts(pages)
    )
    return classified_df.select("row.page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = rf"""
WITH addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(
        list_has_any(regexp_split_to_array(a.host, '[^a-z]+'), {list(SUSPICIOUS_WORDS)}),
        'block', 'allow')) AS verdict
FROM addresses a LEFT JOIN {URL_RULES}
    ON ends_with('.' || a.host, '.' || rules.host) AND starts_with(a.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def describe_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's document and sequence positions and a token id checksum."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def curve_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences in Hilbert order and summarize the pieces."""
    pieces = pack_documents(read_corpus_table(spark, folder, "documents"))
    return describe_pieces(pieces, "curve_key")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and summarize each record."""
    path = f"{create_scratch_folder(spark, 'query').path}/archives"
    write_warc(read_corpus_table(spark, folder, "pages"), path)
    return read_records(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
