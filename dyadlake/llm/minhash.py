"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

Classic MinHash needs one permutation per signature value. C-MinHash needs only two: the first maps
a set onto a ring of 2^32 positions, and the second ranks those positions. Signature value `k` is
the set's minimum rank after circularly shifting the second permutation by `k`. See Li and Li,
"C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).

Sets that match on an entire signature band share a bucket. Only these candidates are verified,
using their full shingle sets. The following steps avoid generating all pairs in a bucket:

1. Identical sets are deduplicated.
2. Each bucket member is compared with the bucket's hub (its most representative member), which
   resolves a cluster of near-duplicates with one comparison per member.
3. Oversized buckets that remain unresolved are split by their members' rarest shingles, without
   losing any matches. Texts that merely quote the same passage share none of those shingles.
4. Members of different components are compared in small random groups, which grow only while the
   components remain disconnected. A bitmap filter prunes pairs that fall just below the threshold.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.bit_filter import may_match
from dyadlake.llm.columns import make_text_udf
from dyadlake.llm.components import connected_components
from dyadlake.llm.hashing import mix64
from dyadlake.llm.jaccard import SimilarityConfig
from dyadlake.llm.rows import ROW_KEY_COLUMNS, join_results, row_key
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

# Shingles ranked per batch, sized so that the ranks fit in the CPU cache.
SLICE_SHINGLES = 256
# Maximum number of bucket members that one member is compared with in a single task.
BLOCK_MEMBERS = 1000
# Initial size of the comparison groups within a bucket, and their growth factor.
WIDENING = 32
BITMAP_WORDS = 16


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of `bands` x `rows` values from two permutations seeded by `seed`."""

    bands: int = 32
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        require_positive(bands=self.bands, rows=self.rows)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(2**30, 2**32, (2, 2), np.uint32)
            | 1
        )

    def permute(self, values: np.ndarray, permutation_index: int) -> np.ndarray:
        """Apply permutation 0 or 1 to 32-bit integers. Every step is invertible."""
        first_multiplier, second_multiplier = self._multipliers[permutation_index]
        permuted = values * first_multiplier
        permuted ^= permuted >> 16
        permuted *= second_multiplier
        return permuted

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of 64-bit shingle hashes."""
        positions = self.permute(mix64(shingles.view(np.uint64)).astype(np.uint32), 0)
        shifts = np.arange(1, self.bands * self.rows + 1, dtype=np.uint32)
        min_ranks = np.full(len(shifts), 2**32 - 1, np.uint32)
        for start in range(0, len(positions), SLICE_SHINGLES):
            ranks = self.permute(
                positions[start : start + SLICE_SHINGLES, None] - shifts, 1
            )
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of the set's signature."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row_values in self.signature(shingles).reshape(self.bands, self.rows).T:
            keys = mix64(keys) + row_values
        return keys.view(np.int64)

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - jaccard**self.rows) ** self.bands


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, minhash: CirculantMinHash
) -> DataFrame:
    """Return each non-blank row's key, `doc_id`, and shingle set `size`, `digest` and `buckets`."""

    def hash_text(data: bytes) -> tuple:
        shingles = similarity.shingles(data)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash.buckets(shingles),
        )

    signature = make_text_udf(
        hash_text, "size long, digest binary, buckets array<long>"
    )(F.col("text"))
    non_blank_docs = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = non_blank_docs.select(
        *row_key(), F.col("doc_id").cast("long"), signature.alias("signed")
    )
    return rows.select(*ROW_KEY_COLUMNS, "doc_id", "signed.*")


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Keep the first row for each `digest` and assign it a unique `node` ID."""
    first_row = F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id", "size", "buckets")).alias(
        "first"
    )
    deduplicated = signatures.groupBy("digest").agg(first_row)
    return deduplicated.select(
        F.monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket size as `crowd`."""
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    return store(members.join(store(bucket_sizes), "bucket"))


def _build_shingle_sets(
    docs: DataFrame, wanted: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node`, `shingles` and `bitmap` for the `wanted` sets, without shuffling other texts.

    Each shingle toggles one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of their sets' symmetric difference.
    """

    def shingle_text(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        shingles = similarity.shingles(data)
        bitmap = np.zeros(BITMAP_WORDS, np.int64)
        np.bitwise_xor.at(bitmap, (shingles >> 6) % BITMAP_WORDS, 1 << (shingles & 63))
        return shingles, bitmap

    texts = docs.select(*row_key(), "text").where(may_match(wanted, ROW_KEY_COLUMNS))
    texts = texts.join(wanted, ROW_KEY_COLUMNS).dropDuplicates(ROW_KEY_COLUMNS)
    shingled = make_text_udf(shingle_text, "shingles array<long>, bitmap array<long>")(
        F.col("text")
    )
    return texts.select("node", shingled.alias("found")).select("node", "found.*")


class _ComponentBuilder:
    """Builds connected components over the sets in `shingles` by comparing bucket members.

    Each member row has a `bucket`, a `node`, the set's `size`, and `share`, an upper bound on its
    overlap with any match that this bucket is responsible for finding.
    """

    def __init__(self, shingles: DataFrame, similarity: SimilarityConfig):
        self.shingles = shingles
        self.similarity = similarity
        empty = shingles.limit(0)
        self.roots = empty.selectExpr("node", "node AS root")
        self._compared = empty.selectExpr("node AS low", "node AS high")

    def rooted(self, nodes: DataFrame) -> DataFrame:
        """Add `root`, the ID of each node's current component."""
        return nodes.join(self.roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )

    def compare_with_hubs(self, members: DataFrame) -> DataFrame:
        """Compare members with their bucket's hub and return the members of unresolved buckets.

        The hub is the member whose buckets have the largest total size. See `_unsettled`.
        """
        hub_scores = store(members.groupBy("node").agg(F.sum("crowd").alias("company")))
        hub = F.max(F.struct("company", "node", "size", "share")).alias("hub")
        hubs = (
            members.join(hub_scores, "node")
            .groupBy("bucket")
            .agg(hub)
            .select("bucket", "hub.*")
        )
        self.compare(
            self._pairs(members.alias("a").join(store(hubs).alias("b"), "bucket"))
        )
        return self._unsettled(members.where("crowd > 2"))

    def compare_in_groups(self, unresolved: DataFrame, group_size: int) -> None:
        """Compare members across components, growing the groups until each covers its bucket.

        When matches are dense, small groups merge most components, leaving few for later rounds.
        """
        self.compare(self._across_components(unresolved, group_size))
        remaining = unresolved.where(F.col("crowd") > group_size).drop(
            "root", "main_root"
        )
        if not remaining.isEmpty():
            self.compare_in_groups(self._unsettled(remaining), group_size * WIDENING)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of buckets that span multiple components.

        Adds `root` and `main_root`, the component with the most members in the bucket.
        """
        with_roots = store(self.rooted(members))
        components = with_roots.groupBy("bucket", "root").count().groupBy("bucket")
        stats = components.agg(
            F.expr("max_by(root, count) main_root"), F.expr("count(*) n_roots")
        )
        return store(
            with_roots.join(store(stats.where("n_roots > 1").drop("n_roots")), "bucket")
        )

    def _across_components(self, members: DataFrame, group_size: int) -> DataFrame:
        """Return cross-component candidate pairs within each group that pass the bitmap filter."""
        n_blocks = f"(least(crowd, {group_size}) div {BLOCK_MEMBERS} + 1)"
        group = F.pmod(
            F.xxhash64("node", F.lit(group_size)), F.ceil(F.col("crowd") / group_size)
        )
        members = members.join(self.shingles.drop("shingles"), "node").withColumn(
            "group", group
        )
        salted = members.selectExpr("*", f"pmod(xxhash64(node), {n_blocks}) AS block")
        non_main = members.where("root != main_root")
        non_main = non_main.selectExpr(
            "*", f"explode(sequence(0, {n_blocks} - 1)) AS block"
        )
        joined = salted.alias("a").join(
            non_main.alias("b"), ["bucket", "group", "block"]
        )

        hamming_terms = (
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        size_sum = F.col("a.size") + F.col("b.size")
        is_candidate = self.similarity.reached(
            (size_sum - F.expr(" + ".join(hamming_terms))) / 2, size_sum
        )
        return self._pairs(
            joined.where("a.root = a.main_root OR a.root < b.root").where(is_candidate)
        )

    def _pairs(self, joined: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) whose sizes allow them to reach the threshold."""
        size_sum = F.col("a.size") + F.col("b.size")
        is_candidate = self.similarity.reached(F.least("a.share", "b.share"), size_sum)
        return joined.where(is_candidate & F.expr("a.node != b.node")).selectExpr(
            "a.node a", "b.node b"
        )

    def compare(self, pairs: DataFrame) -> None:
        """Verify new pairs on their full shingle sets and merge the components of matches."""
        grouped = pairs.groupBy(
            F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
        )
        new_pairs = grouped.agg(F.min("b").alias("b")).join(
            self._compared, ["low", "high"], "left_anti"
        )
        new_pairs = store(new_pairs.withColumn("a", F.expr("IF(b = low, high, low)")))
        if new_pairs.isEmpty():
            return
        self._compared = self._compared.union(new_pairs.select("low", "high"))
        sets = self.shingles.where(
            may_match(new_pairs.selectExpr("stack(2, a, b) AS node"), ["node"])
        )
        # Join hubs last: the rows are large by then, so Spark splits a hot hub's skewed partition.
        for side in "ab":
            new_pairs = new_pairs.join(
                sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}"), side
            )
        edges = new_pairs.where(self._are_similar(F.col("of_a"), F.col("of_b"))).select(
            "a", "b"
        )
        self.roots = connected_components(self.roots.union(edges))

    def _are_similar(self, ours: Column, theirs: Column) -> Column:
        size_sum = F.size(ours).cast("long") + F.size(theirs)
        return self.similarity.reached(
            F.size(F.array_intersect(ours, theirs)), size_sum
        )

    def by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Re-bucket `nodes` by rare shingles so that every matching pair still shares a bucket.

        This is prefix filtering. A pair is found through its rarest common shingle, so its overlap
        is bounded by the shingles from that one onward in frequency order. A set is assigned to a
        shingle's bucket only if that bound is high enough to match the bucket's smallest set.
        """
        sets = self.shingles.where(may_match(nodes, ["node"]))
        postings = sets.selectExpr("node", "bigint(size(shingles)) AS size", "shingles")
        postings = postings.selectExpr("node", "size", "explode(shingles) AS bucket")
        frequencies = store(postings.groupBy("bucket").count().where("count > 1"))
        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        ranked = postings.join(frequencies, "bucket").withColumn(
            "share", F.rank().over(frequency_window)
        )
        prefixes = store(
            ranked.where(F.col("share") >= self.similarity.least_overlap("size"))
        )
        min_sizes = store(
            prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
        )
        is_candidate = self.similarity.reached(
            F.col("share"), F.col("size") + F.col("smallest")
        )
        candidates = prefixes.join(min_sizes, "bucket").where(is_candidate)
        return _drop_singleton_buckets(
            store(candidates.select("bucket", "node", "size", "share"))
        )


def _with_component_roots(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig, max_bucket: int
) -> DataFrame:
    """Add the `root` of each set's connected component to `sets`."""
    banded = sets.selectExpr(
        "explode(buckets) AS bucket", "node", "size", "size AS share"
    )
    members = _drop_singleton_buckets(banded)
    candidates = store(
        sets.select("node", *ROW_KEY_COLUMNS).join(
            members.select("node").distinct(), "node"
        )
    )
    builder = _ComponentBuilder(
        store(_build_shingle_sets(docs, candidates, similarity)), similarity
    )

    unresolved = builder.compare_with_hubs(members)
    is_oversized = F.col("crowd") > max_bucket
    oversized = unresolved.where(is_oversized).select("node")
    unresolved = unresolved.where(~is_oversized)
    if not oversized.isEmpty():
        rebucketed = builder.by_rare_shingles(store(oversized.distinct()))
        unresolved = unresolved.unionByName(builder.compare_with_hubs(rebucketed))
    builder.compare_in_groups(unresolved, WIDENING)
    return builder.rooted(sets.drop("buckets"))


def find_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    minhash: CirculantMinHash = CirculantMinHash(),
    max_bucket: int = 8,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true
    for rows with that ID. Every match is verified exactly, and the threshold is inclusive. The
    false negative rate is `minhash.miss_chance`: by default 3 in ten million at a similarity of
    0.85, and 6 in 100,000 at 0.8. A bucket with more than `max_bucket` sets is treated as
    oversized, but none of its members or matches are dropped.

    Null and blank texts match nothing, so they are kept. Long texts are not truncated. Matching
    depends only on the text, so duplicate rows all get the same result. `component_id` is null
    only if every ID in the component is null.
    """
    require_positive(max_bucket=max_bucket)
    signatures = store(_compute_signatures(docs, similarity, minhash))
    sets = store(
        _with_component_roots(
            docs, store(_deduplicate_sets(signatures)), similarity, max_bucket
        )
    )
    component_ids = store(sets.groupBy("root").agg(F.min("doc_id").alias("least_id")))
    labeled_sets = store(
        sets.join(component_ids, "root").select("digest", "size", "least_id")
    )
    results = store(
        signatures.select(*ROW_KEY_COLUMNS, "digest")
        .distinct()
        .join(labeled_sets, "digest")
        .drop("digest")
    )

    doc_id = F.col("row.doc_id").cast("long")
    component_id = F.when(F.col("size") > 0, F.col("least_id")).otherwise(doc_id)
    new_columns = {
        "n_shingles": F.coalesce("size", F.lit(0)),
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }
    return join_results(docs, results, new_columns)
