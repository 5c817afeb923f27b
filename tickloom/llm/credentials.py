"""Secret scanning that uses owner counts to distinguish real credentials from examples.

An example key from documentation appears under many unrelated owners, while a leaked key is
specific to its owner. Candidates are therefore counted by distinct repositories and owners across
the corpus. The scan emits only their hashes and positions; no secret is shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.batches import split_text_batches
from tickloom.llm.documents import doc_key, to_keyed_rows, unpack_with_text
from tickloom.llm.spans import let, merged
from tickloom.operators.frames import join_group_aggregates
from tickloom.runtime import ScratchTables, materialize

EXAMPLE_OWNERS = 3

# Per kind: (preceding context pattern, secret prefix pattern, suffix character class,
# minimum suffix length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    "access": ("", "AKIA", "[A-Z0-9]", 14),
    "hex": ("", "[0-9a-f]{15}", "[0-9a-f]", 1),
    "vendor": (
        r"\b",
        "(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)",
        "[A-Za-z0-9_-]",
        16,
    ),
    "bearer": ("(?i:bearer) +", "", "[A-Za-z0-9+/_.=~-]", 20),
    "opaque": ("", "[A-Za-z0-9+_-]{31}", "[A-Za-z0-9+_-]", 1),
}
SECRET_KINDS = list(_SECRET_PATTERNS)
# These kinds are always reported. Other kinds are reported only when classified as live or shared.
BASE_SECRET_KINDS = SECRET_KINDS[:3]

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|placeholder|changeme|your[_-]|xxxx", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rank": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
    }
    | {"digest": pa.string(), "looks_live": pa.bool_()}
)


def _is_likely_real_secret(kind: str, secret: str) -> bool:
    """Check that a value has enough entropy and character classes and is not a placeholder."""
    probabilities = (count / len(secret) for count in Counter(secret).values())
    num_char_classes = sum(
        bool(re.search(char_class, secret))
        for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return (
        -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
        and num_char_classes >= {"opaque": 3, "access": 1}.get(kind, 2)
        and not _PLACEHOLDER_PATTERN.search(secret)
    )


def _candidates(texts: pa.Array) -> pa.Array:
    candidates_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for rank, (kind, (context, prefix, char_class, min_length)) in enumerate(
        _SECRET_PATTERNS.items()
    ):
        # Prefilter with Arrow, whose regex engine skips non-matching texts far faster than Python's.
        has_match = pc.match_substring_regex(
            texts, f"{context}{prefix}{char_class}{{{min_length}}}"
        )
        pattern = re.compile(f"{context}({prefix}({char_class}+))", re.ASCII)
        for row_index in np.flatnonzero(
            has_match.fill_null(False).to_numpy(zero_copy_only=False)
        ):
            for match in pattern.finditer(texts[row_index].as_py()):
                if len(match[2]) >= min_length:
                    digest = hashlib.sha256(match[1].encode()).hexdigest()
                    is_likely_real = _is_likely_real_secret(kind, match[1])
                    match_fields = (match.start(1), rank, match.end(1), match.start())
                    candidates_by_row[row_index].append(
                        (*match_fields, digest, is_likely_real)
                    )
    return pa.array(candidates_by_row, pa.list_(_CANDIDATE_TYPE))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 8 << 20):
        yield batch.drop_columns("text").append_column(
            "candidates", _candidates(batch["text"])
        )


def _count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each digest."""
    repositories_df = candidates_df.select("digest", "owner", "repository").distinct()
    return (
        repositories_df.groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def scan_secrets(
    docs_df: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Scan documents and return ``doc_key``, ``doc_id`` and ``secrets`` for every row.

    Secrets are ordered by start, then kind. Each has a ``kind``, the ``start`` and ``end`` of its
    value in code points, a ``match_start`` that includes the preceding context (such as
    ``token=``), the ``digest`` of its value, ``n_repositories``, ``n_owners`` and a ``verdict``:

    * ``example``: appears under at least ``min_example_owners`` owners.
    * ``placeholder``: does not look randomly generated.
    * ``live``: looks generated and appears under one owner, in any number of repositories.
    * ``shared``: looks generated and appears under multiple owners, below the example threshold.

    Base kinds are reported regardless of verdict; other kinds only when ``live`` or ``shared``.

    Null or empty texts have no secrets, and long texts are never truncated. All null owners count
    as one owner, and likewise for repositories. Duplicate rows count once and get the same result.
    Empty input produces empty output. Other columns are ignored.
    """
    keyed_df = docs_df.select(
        doc_key(),
        xxhash64(repository_col).alias("repository"),
        xxhash64(owner_col).alias("owner"),
        "text",
    )
    schema = (
        f"{keyed_df.drop('text').schema.toNullable().toDDL()}, candidates array<struct<"
        "start int, rank int, end int, match_start int, digest string, looks_live boolean>>"
    )
    verdict = (
        when(col("n_owners") >= min_example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    fields = [
        "start",
        "rank",
        "kind",
        "end",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
    ]
    sorted_secrets = sort_array(collect_set(struct(*fields, "match_start")))
    with ScratchTables() as scratch:
        scanned_df = scratch.store(keyed_df.mapInArrow(_scan, schema))
        candidates_df = scanned_df.select(
            "doc_key", "repository", "owner", inline("candidates")
        )
        secrets_df = (
            join_group_aggregates(
                candidates_df, _count_repositories_and_owners(candidates_df), ["digest"]
            )
            .withColumns({"kind": lit(SECRET_KINDS)[col("rank")], "verdict": verdict})
            .filter(
                col("kind").isin(BASE_SECRET_KINDS)
                | col("verdict").isin("live", "shared")
            )
            .groupBy("doc_key")
            .agg(
                transform(
                    sorted_secrets, lambda secret: secret.dropFields("rank")
                ).alias("secrets")
            )
        )
        report_df = join_group_aggregates(
            scanned_df.select("doc_key"), secrets_df, ["doc_key"], "left"
        )
        secrets_or_empty = coalesce("secrets", array()).alias("secrets")
        return materialize(
            report_df.select("doc_key", "doc_key.doc_id", secrets_or_empty)
        )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    unmasked_segments = zip_with(
        concat(array(lit(0)), spans["end"]),
        concat(spans["start"], array(length(text))),
        lambda start, end: substring(text, start + 1, end - start),
    )
    return array_join(unmasked_segments, mask)


def redact_secrets(
    docs_df: DataFrame, report_df: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Return all rows with the ``live`` and ``shared`` secrets from their scan report masked."""
    secrets_to_redact = F.filter(
        "secrets", lambda secret: secret.verdict.isin("live", "shared")
    )
    spans_df = report_df.select(
        "doc_key", let(secrets_to_redact, merged).alias("spans")
    ).filter(size("spans") > 0)
    joined_df = join_group_aggregates(
        to_keyed_rows(docs_df), spans_df.distinct(), ["doc_key"], "left"
    )
    masked_text = _mask_spans(col("row.text"), col("spans"), mask)
    text = when(col("spans").isNull(), col("row.text")).otherwise(masked_text)
    return unpack_with_text(joined_df.select("row", text.alias("text")))
