"""Exact Jaccard join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate documents with identical shingles into one set.
2. Prune sets that have too many unshared tokens to reach the threshold.
3. Sort the rest so that similar sets are adjacent, and split them into groups of bounded size.
   Each group stores its token union; together the unions form the token-group matrix.
4. Probe the matrix with the rarest tokens of each group's members to find candidate groups.
   Passages shared by many documents come last in frequency order, so they add no work.
5. For each candidate pair, a member's overlap with the other group's union is an upper bound on
   its similarity to any set in that group. Verify only the members that pass this filter, using
   one matrix product.

No step misses a link or enumerates document pairs. A large cluster of near duplicates is split
into several groups, which separate tasks compare block by block.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickloom.llm import token_groups
from tickloom.llm.batches import list_array, lengths_to_offsets, split_text_batches
from tickloom.llm.documents import doc_key, to_keyed_rows
from tickloom.llm.links import LINKS_SCHEMA, assign_components
from tickloom.llm.shingles import shingle_sets
from tickloom.operators.frames import join_group_aggregates
from tickloom.runtime import ScratchTables, broadcast_if_small, materialize, spread

SHINGLE_WORDS = 5
THRESHOLD = 0.75
GROUP_MEMBERS = 1024

_LANDMARKS = 8
_SLICE_BYTES = 2 << 20
_BATCH_TOKENS, _BATCH_COMPARISONS = 1 << 20, 256
_BUCKET_TOKENS, _MIN_BUCKETS = 1 << 20, 128

Batches = Iterable[pa.RecordBatch]


def _hash_shingle_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set as two columns. The first is the set's ``owner`` key."""
    digests = b"".join(xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets)
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _summarize_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for rows in split_text_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(rows["text"], width)
        yield pa.record_batch(
            {
                "doc_key": rows["doc_key"],
                "class_key": pa.StructArray.from_arrays(
                    _hash_shingle_sets(sets).T, ["owner", "rest"]
                ),
                "n_shingles": [len(tokens) for tokens in sets],
                "landmarks": list_array([tokens[:_LANDMARKS] for tokens in sets]),
            }
        )


def _summarize_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's shingle set digest, size and smallest tokens (``landmarks``)."""
    summaries = texts.mapInArrow(
        partial(_summarize_batches, width=width),
        "doc_key struct<doc_id long, text_hash long>, class_key struct<owner long, rest long>,"
        " n_shingles long, landmarks array<long>",
    )
    doc_id = col("doc_key.doc_id")
    is_comparable = doc_id.isNotNull() & (col("n_shingles") > 0)
    return (
        summaries.groupBy(doc_id, when(doc_id.isNull(), col("doc_key.text_hash")))
        .agg(F.min(struct(*summaries.columns)).alias("row"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "row.*")
        .withColumn("class_key", when(is_comparable, col("class_key")))
    )


def _find_unique_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each token's owner, or 0 if it has several."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    is_first = np.append(True, tokens[1:] != tokens[:-1])
    is_shared = ~is_first & np.append(False, owners[1:] != owners[:-1])
    unique_owners = owners[is_first]
    unique_owners[np.cumsum(is_first)[is_shared] - 1] = 0
    return tokens[is_first], unique_owners


def _partition_tokens(
    batches: Batches, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition each slice's distinct tokens into buckets, keeping only their low 32 bits.

    Tokens that collide within a bucket appear shared, which can only add candidate sets.
    """
    for rows in split_text_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(rows["text"], width)
        owners = np.repeat(
            _hash_shingle_sets(sets)[:, 0], [len(tokens) for tokens in sets]
        )
        if not len(owners):
            continue
        tokens, owners = _find_unique_owners(np.concatenate(sets), owners)
        bucket, counts = np.unique(((tokens >> 32) * buckets) >> 32, return_counts=True)
        offsets = lengths_to_offsets(counts).astype(np.int32)
        # Sort by owner within each bucket, since runs of one value compress well in the shuffle.
        order = np.lexsort((owners, np.repeat(bucket, counts)))
        yield pa.record_batch(
            {
                "bucket": bucket,
                "tokens": pa.ListArray.from_arrays(
                    offsets, tokens[order].astype(np.int32)
                ),
                "owners": pa.ListArray.from_arrays(offsets, owners[order]),
            }
        )


def _count_unshared_tokens(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per owner, the tokens in a bucket that occur in no other set.

    Every slice may emit the tokens of a common passage, so they are deduplicated incrementally.
    """
    buffer, n_pending = [], 0
    for batch in bucket:
        if n_pending > _BUCKET_TOKENS:
            buffer = [_find_unique_owners(*map(np.concatenate, zip(*buffer)))]
            n_pending = 0
        tokens, owners = (
            batch[name].flatten().to_numpy() for name in ("tokens", "owners")
        )
        buffer.append((tokens, owners))
        n_pending += len(tokens)
    _, owners = _find_unique_owners(*map(np.concatenate, zip(*buffer)))
    owner, unshared_counts = np.unique(owners[owners != 0], return_counts=True)
    yield pa.record_batch({"owner": owner, "private": unshared_counts})


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep the sets that share enough tokens with all others combined to reach the threshold."""
    n_tokens = sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    buckets = max(_MIN_BUCKETS, -(-n_tokens // _BUCKET_TOKENS))
    unshared_counts = (
        texts.select("text")
        .mapInArrow(
            partial(_partition_tokens, width=width, buckets=buckets),
            "bucket long, tokens array<int>, owners array<long>",
        )
        .groupBy("bucket")
        .applyInArrow(_count_unshared_tokens, "owner long, private long")
    )
    # If two sets collide on the owner key, discard the count: it is not valid for either.
    sets = sets.withColumn("owner", col("class_key.owner"))
    counts = (
        unshared_counts.unionByName(
            sets.select("owner", "node"), allowMissingColumns=True
        )
        .groupBy("owner")
        .agg(when(count("node") == 1, F.sum("private")).alias("private"))
    )
    n_shared = col("n_shingles") - zeroifnull("private")
    return sets.join(counts, "owner").filter(
        n_shared * threshold.denominator >= col("n_shingles") * threshold.numerator
    )


def _sort_landmarks_by_frequency(sets: DataFrame) -> DataFrame:
    """Order each set's landmarks by descending frequency so that near duplicates sort together."""
    landmarks = sets.select("doc_key", "copies", explode("landmarks").alias("token"))
    rarity = landmarks.groupBy("token").agg((-count("*")).alias("rarity"))
    sorted_tokens = sort_array(collect_list(struct("rarity", "token")))["token"]
    ranked = join_group_aggregates(landmarks, rarity, ["token"])
    return ranked.groupBy("doc_key", "copies").agg(sorted_tokens.alias("landmarks"))


def _build_group_batches(
    batches: Batches, width: int, max_members: int
) -> Iterator[pa.RecordBatch]:
    members = (
        token_groups.Member(*member)
        for rows in split_text_batches(batches, _SLICE_BYTES)
        for member in zip(
            rows["node"].to_pylist(),
            rows["copies"].to_pylist(),
            shingle_sets(rows["text"], width),
        )
    )
    groups, n_tokens = [], 0
    for group in token_groups.form_groups(members, max_members):
        groups.append(group)
        n_tokens += group.sizes.sum()
        if n_tokens >= _BATCH_TOKENS:
            yield token_groups.to_batch(groups)
            groups, n_tokens = [], 0
    if groups:
        yield token_groups.to_batch(groups)


def _build_token_groups(
    texts: DataFrame, sets: DataFrame, width: int, max_members: int
) -> DataFrame:
    return (
        texts.join(broadcast_if_small(sets), "doc_key")
        .select(col("doc_key.doc_id").alias("node"), "copies", "landmarks", "text")
        .distinct()
        .repartitionByRange("landmarks", "node")
        .sortWithinPartitions("landmarks", "node")
        .mapInArrow(
            partial(_build_group_batches, width=width, max_members=max_members),
            token_groups.GROUP_SCHEMA,
        )
        .select(col("nodes")[0].alias("group_id"), struct("*").alias("group"))
    )


def _choose_probes(batches: Batches, threshold: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probes = [
            token_groups.select_probe_tokens(
                token_groups.from_struct(group),
                *(field.to_numpy() for field in shared.values.flatten()),
                threshold,
            )
            for group, shared in zip(batch["group"], batch["shared"])
        ]
        for name, tokens in zip(("probes", "postings"), zip(*probes)):
            batch = batch.append_column(name, list_array(tokens))
        yield batch.drop_columns(["group", "shared"])


def _build_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each group's lookup tokens (``probes``) and indexed tokens (``postings``)."""
    matrix = groups.select("group_id", explode("group.tokens").alias("token"))
    group_counts = (
        matrix.groupBy("token").agg(count("*").alias("holders")).filter("holders > 1")
    )
    shared = (
        join_group_aggregates(matrix, group_counts, ["token"])
        .groupBy("group_id")
        .agg(collect_list(struct("token", "holders")).alias("shared"))
    )
    return (
        groups.join(shared, "group_id")
        .withColumn("smallest", array_min("group.sizes"))
        .withColumn("largest", array_max("group.sizes"))
        .mapInArrow(
            partial(_choose_probes, threshold=threshold),
            "group_id long, smallest long, largest long, probes array<long>, postings array<long>",
        )
    )


def _candidates(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of distinct group ids, with the smaller id as ``left``."""
    group_stats = struct("group_id", "smallest", "largest")
    probe_side = probes.select(group_stats.alias("a"), explode("probes").alias("token"))
    index_side = probes.select(
        group_stats.alias("b"), explode("postings").alias("token")
    )
    ids = col("a.group_id"), col("b.group_id")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        probe_side.join(index_side, "token")
        .filter("a.group_id != b.group_id AND a.largest >= b.smallest")
        .filter(col("b.largest") * denominator >= col("a.smallest") * numerator)
        .select(least(*ids).alias("left"), greatest(*ids).alias("right"))
        .distinct()
    )


def _compare_group_pairs(
    batches: Batches, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare the first ``group`` with the second, the third with the fourth, and so on."""
    groups = (
        token_groups.from_struct(group) for batch in batches for group in batch["group"]
    )
    link_batches = (
        token_groups.compare(*pair, threshold)
        for pair in zip(groups, groups, strict=True)
    )
    while chunk := list(islice(link_batches, _BATCH_COMPARISONS)):
        yield pa.concat_batches(chunk)


def _find_links(
    groups: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the links between candidate group pairs and within each multi-member group.

    Both groups of a pair come from a single join on ids, so each is shuffled to its task once.
    """
    sides = candidates.withColumn("group_id", explode(array("left", "right")))
    cross_pairs = (
        spread(groups.join(sides.hint("shuffle_hash"), "group_id"), "left", "right")
        .sortWithinPartitions("left", "right", "group_id")
        .select("group")
    )
    duplicated_group = explode(array("group", "group")).alias("group")
    self_pairs = groups.filter(size("group.nodes") > 1).select(duplicated_group)
    compare = partial(_compare_group_pairs, threshold=threshold)
    return cross_pairs.mapInArrow(compare, LINKS_SCHEMA).union(
        self_pairs.mapInArrow(compare, LINKS_SCHEMA)
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    group_members: int = GROUP_MEMBERS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``n_links`` (number of directly
    linked documents), ``component_id`` (the minimum id in its connected component), ``n_rows``
    and ``doc_key``.

    The threshold is inclusive. Text that is null or has no words is never linked, and text is
    never truncated. Rows are deduplicated by ``doc_id``, keeping the text with the smallest hash;
    ``n_rows`` is the original row count. Text with a null id is reported with no links or
    component. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(col("doc_id").cast("long"), "text").select(doc_key(), "text")
    with ScratchTables() as scratch:
        documents = scratch.store(_summarize_documents(texts, shingle_words))
        sets = scratch.store(
            documents.filter(col("class_key").isNotNull())
            .groupBy("class_key", "n_shingles", "landmarks")
            .agg(F.min("doc_key").alias("doc_key"), count("*").alias("copies"))
            .withColumn("node", col("doc_key.doc_id"))
        )
        candidate_sets = scratch.store(
            _filter_candidate_sets(texts, sets, shingle_words, ratio)
        )
        sorted_landmarks = scratch.store(_sort_landmarks_by_frequency(candidate_sets))
        groups = scratch.store(
            _build_token_groups(texts, sorted_landmarks, shingle_words, group_members)
        )
        candidates = _candidates(scratch.store(_build_probes(groups, ratio)), ratio)
        links = scratch.store(_find_links(groups, candidates, ratio))
        return materialize(
            assign_components(documents.drop("landmarks"), "doc_id", sets, links)
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row for the minimum ``doc_id`` in each component, plus all rows with a null id."""
    components = jaccard_join(docs, threshold, shingle_words).filter(
        col("doc_id").isNotNull()
    )
    is_canonical = col("doc_id") == col("component_id")
    has_duplicates = col("n_rows") > 1
    rows = to_keyed_rows(docs).withColumn("doc_id", col("doc_key.doc_id"))

    affected_ids = broadcast_if_small(
        components.filter(~is_canonical | has_duplicates).select("doc_id")
    )
    duplicate_keys = broadcast_if_small(
        components.filter(is_canonical & has_duplicates).select("doc_key")
    )
    deduplicated = rows.join(duplicate_keys, "doc_key", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )
