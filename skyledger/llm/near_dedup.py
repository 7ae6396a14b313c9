"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

1. Compute a signature for each text. Texts with identical weighted shingles collapse to one node.
2. Assign nodes that share a signature band to the same LSH bucket.
3. Within each bucket, link nodes with similar signatures to form candidate clusters.
4. Verify pairs in each candidate cluster by exact similarity. The connected components of the
   verified pairs are the final clusters.

Step 3 fetches only the signatures it compares and deduplicates buckets with identical members.
Only the texts needed in step 4 are shuffled, per candidate cluster rather than once per band.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import probminhash
from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.linking import link_groups
from skyledger.llm.probminhash import Shingles
from skyledger.llm.sieve import might_contain
from skyledger.llm.tasks import apply_text_udf, portions, to_struct_array, sanitize_text
from skyledger.llm.texts import RaggedArray, as_binary
from skyledger.operators.components import connected_components
from skyledger.operators.frames import union_all
from skyledger.session import materialize

# Each multiple of this text size counts as an extra block member, which bounds bytes per block.
_BYTES_PER_MEMBER = 16 * 1024

# Rounding can push a similarity that equals the threshold slightly below it.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their count-weighted shingles is at
    least `threshold`; without repeated shingles this equals the standard Jaccard similarity. For a
    pair at the threshold, each of the two signature filters has a false negative rate of at most
    `miss_rate`. `block_size` limits how much a task compares at once and doesn't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 4
    miss_rate: float = 1e-5
    block_size: int = 256

    @property
    def slots(self) -> int:
        """The signature length."""
        return self.bands * self.band_slots

    @property
    def least_bands(self) -> int:
        """Minimum number of bands a matching pair shares, subject to `miss_rate`."""
        return _binomial_lower_bound(
            self.bands, self.threshold**self.band_slots, self.miss_rate
        )

    @property
    def least_slots(self) -> int:
        """Minimum number of signature slots a matching pair agrees on, subject to `miss_rate`."""
        return _binomial_lower_bound(self.slots, self.threshold, self.miss_rate)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` with the `class_id` and `class_size` of its duplicate cluster.

    A cluster is a connected component of matching texts, identified by its smallest non-null id
    (null if all its ids are null). Texts shorter than one shingle match only if their words are
    equal. Null, empty and blank texts form one cluster. Duplicate rows count towards the size.
    """
    clustered = _cluster_documents(docs, similarity)
    clusters = clustered.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return clustered.join(materialize(clusters), "root").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the smallest id and preserving all columns.

    Most rows are in singleton clusters and pass through without being shuffled.
    """
    clustered = _cluster_documents(docs, similarity)
    sort_key = F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "row_key")
    clusters = clustered.groupBy("root").agg(
        F.min(sort_key)["row_key"].alias("row_key"), F.count("*").alias("size")
    )
    representatives = materialize(clusters.filter("size > 1"))
    duplicate_keys = materialize(
        clustered.join(representatives, "root", "left_semi").select("row_key")
    )

    keyed_docs = _with_row_key(docs)
    maybe_duplicate = might_contain(duplicate_keys, "row_key")
    candidates = materialize(keyed_docs.filter(maybe_duplicate))
    retained_dfs = [
        keyed_docs.filter(~maybe_duplicate),
        candidates.join(duplicate_keys, "row_key", "left_anti"),
        candidates.join(representatives, "row_key", "left_semi").dropDuplicates(
            ["row_key"]
        ),
    ]
    return union_all(retained_dfs).select("document.*")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Key each row by its id and text hash, since ids may not be unique."""
    row_key = F.concat_ws(":", "doc_id", F.xxhash64(sanitize_text()))
    return docs.select(F.struct("*").alias("document"), row_key.alias("row_key"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id` and `row_key` with the `root` node of its cluster."""
    text = sanitize_text("document.text").alias("text")
    texts = _with_row_key(docs).select("document.doc_id", "row_key", text)
    sketch = apply_text_udf(
        partial(_compute_sketches, similarity),
        "node bigint, signature binary",
        F.col("text"),
    )
    sketched = texts.withColumns({"bytes": F.octet_length("text"), "sketch": sketch})
    sketches = materialize(sketched.select("doc_id", "row_key", "bytes", "sketch.*"))
    nodes = materialize(
        sketches.select("node", F.col("signature").alias("payload")).distinct()
    )
    buckets = _assign_lsh_buckets(nodes, similarity)
    candidate_clusters = connected_components(
        link_groups(buckets, partial(_find_candidate_pairs, similarity))
    )
    members = _join_candidate_texts(candidate_clusters, sketches, texts, similarity)
    clusters = connected_components(
        link_groups(members, partial(_verify_candidate_pairs, similarity))
    )
    root = F.coalesce("root", "node").alias("root")
    return materialize(
        sketches.join(clusters, "node", "left").select("doc_id", "row_key", root)
    )


def _assign_lsh_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the LSH buckets each node must be compared in, along with its signature.

    A matching pair shares at least `least_bands` buckets, so each node can skip its
    `least_bands - 1` largest buckets and the pair still collides in its smallest shared one. This
    avoids the skew caused by texts that have only widespread boilerplate in common.
    """
    band_bytes = 2 * similarity.band_slots
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band")
    bucket_key = F.xxhash64(
        "band",
        F.substring("payload", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
    )
    entries = nodes.select("node", "payload", band).select(
        "node", bucket_key.alias("group")
    )
    bucket_sizes = materialize(
        entries.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = entries.filter(might_contain(bucket_sizes, "group")).join(
        bucket_sizes, "group"
    )

    size_window = Window.partitionBy("node").orderBy(F.desc("size"), "group")
    ranked = collisions.withColumn("rank", F.row_number().over(size_window))
    assignments = materialize(
        ranked.filter(F.col("rank") >= similarity.least_bands).drop("size")
    )
    members = assignments.select("group", "node", F.lit(1).alias("weight"))
    distinct_nodes = assignments.filter(F.col("rank") == similarity.least_bands)
    signatures = nodes.filter(might_contain(distinct_nodes, "node"))
    return materialize(
        _with_blocks(members, similarity, may_repeat=True).join(signatures, "node")
    )


def _join_candidate_texts(
    candidate_clusters: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Join each node in a candidate cluster to the text of one representative row."""
    representatives = sketches.groupBy("node").agg(
        F.min(F.struct("bytes", "row_key")).alias("example")
    )
    members = candidate_clusters.join(representatives, "node").select(
        F.col("root").alias("group"),
        "node",
        "example.row_key",
        (1 + F.col("example.bytes") / _BYTES_PER_MEMBER).alias("weight"),
    )
    members = materialize(members)
    prefiltered_texts = texts.filter(might_contain(members, "row_key"))
    payloads = prefiltered_texts.select("row_key", F.col("text").alias("payload"))
    return materialize(
        _with_blocks(members, similarity).join(payloads, "row_key").distinct()
    )


def _with_blocks(
    members: DataFrame, similarity: SimilarityConfig, may_repeat: bool = False
) -> DataFrame:
    """Add each group's `pivot` and `blocks` count to materialized `members`, dropping singletons.

    Similar texts collide in dozens of buckets, so `may_repeat` deduplicates groups with identical
    members. Like nodes, member sets are identified by a 64-bit hash.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.ceil(F.sum("weight") / similarity.block_size).alias("blocks"),
        F.bit_xor(F.xxhash64("node")).alias("digest"),
    )
    groups = groups.filter("size > 1")
    if may_repeat:
        groups = groups.groupBy("pivot", "blocks", "digest").agg(
            F.min("group").alias("group")
        )
    groups = materialize(groups.select("group", "pivot", "blocks"))
    return members.join(groups, "group").drop("weight")


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles = probminhash.shingle(texts, similarity.shingle_words)
    signatures = probminhash.compute_signatures(shingles, similarity.slots)
    signature_rows = RaggedArray(
        signatures.ravel(), np.arange(len(texts) + 1) * similarity.slots
    )
    return to_struct_array(
        node=shingles.digests(), signature=as_binary(signature_rows).cast(pa.binary())
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, payloads: pa.Array, tiles: np.ndarray
) -> np.ndarray:
    """Return pairs with similar signatures, vectorized over all tiles for each row offset."""
    signatures = np.frombuffer(b"".join(payloads.to_pylist()), np.uint16).reshape(
        len(payloads), -1
    )
    tile_ends = np.repeat(tiles[1:], np.diff(tiles))
    min_slots = similarity.least_slots
    rows = np.arange(len(signatures))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, np.diff(tiles).max()):
        rows = rows[rows + offset < tile_ends[rows]]
        matches = rows[
            (signatures[rows] == signatures[rows + offset]).sum(axis=1, dtype="u2")
            >= min_slots
        ]
        pairs.append(np.stack([matches, matches + offset]))
    return np.concatenate(pairs, axis=1)


def _verify_candidate_pairs(
    similarity: SimilarityConfig, texts: pa.Array, tiles: np.ndarray
) -> np.ndarray:
    """Return a spanning forest of verified matches per tile, skipping already connected pairs."""
    min_similarity = similarity.threshold - _FLOAT_TOLERANCE
    pairs = []
    for start, stop in pairwise(tiles):
        shingles = _shingle_all(texts[start:stop], similarity.shingle_words)
        is_candidate = np.triu(
            probminhash.compute_similarity_bounds(shingles) >= min_similarity, 1
        )
        component_ids = np.arange(stop - start)
        for left in np.flatnonzero(is_candidate.any(axis=1)):
            for right in np.flatnonzero(
                is_candidate[left] & (component_ids != component_ids[left])
            ):
                disconnected = component_ids[right] != component_ids[left]
                if (
                    disconnected
                    and probminhash.probability_jaccard(shingles, left, right)
                    >= min_similarity
                ):
                    component_ids[component_ids == component_ids[right]] = (
                        component_ids[left]
                    )
                    pairs.append((start + left, start + right))
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _shingle_all(texts: pa.Array, words: int) -> Shingles:
    batches = [
        probminhash.shingle(texts[batch_slice], words)
        for batch_slice in portions(texts)
    ]
    return Shingles(
        np.concatenate([batch.hashes for batch in batches]),
        np.concatenate([batch.weights for batch in batches]),
        lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        ),
    )


def _binomial_lower_bound(trials: int, success_prob: float, miss_rate: float) -> int:
    """Return the largest k with P(successes < k) <= `miss_rate`, clamped to at least 1."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return max(sum(cdf <= miss_rate for cdf in accumulate(pmf)), 1)
