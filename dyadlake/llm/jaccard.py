"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple token orderings.

When shingles are sorted by a global ordering, two sets that meet the similarity threshold must
share a shingle in their prefixes. This holds for any ordering, so a pair is verified only if its
prefixes overlap under all three: ascending frequency, which generates the candidates, and two hash
orderings. The method follows Rong et al., "Efficient and Scalable Processing of String Similarity
Join" (2013).

Three optimizations keep the cost linear. Identical sets are deduplicated before the join. Sets
whose prefix is mostly unique to them are pruned before all their shingles are materialized. Pairs
already known to be connected are never generated, so a large cluster of near-duplicates costs about
one comparison per member. Between two clusters just below the threshold, instances of the same
template are compared only once. `join_similar` returns every matching pair, so it does not use
these cluster-level optimizations.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyadlake.llm.bit_filter import may_match
from dyadlake.llm.columns import make_text_udf
from dyadlake.llm.components import connected_components
from dyadlake.llm.hashing import distinct, gram_hashes, mix64, word_hashes
from dyadlake.llm.rows import (
    ROW_KEY_COLUMNS,
    join_results,
    pack_columns,
    row_key,
    unpack_columns,
)
from dyadlake.llm.steps import store
from dyadlake.settings import require_positive

# The sketch prefix is extended by one shingle for every this many shingles in the set.
PREFIX_EXTENSION_INTERVAL = 25
# Maximum postings per token that a posting outside the hub's component is compared with per task.
BLOCK_POSTINGS = 1000
PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and the Jaccard similarity (`percent`) at which two texts match.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than
    `words` forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        require_positive(words=self.words, percent=self.percent)
        if self.percent > 100:
            raise ValueError(f"percent must not exceed 100, got {self.percent}")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        hashes = word_hashes(text.lower().split())
        if len(hashes) == 0:
            return hashes.view(np.int64)
        return distinct(
            gram_hashes(hashes, min(self.words, len(hashes))).view(np.int64)
        )

    def prefix_length(self, size: int) -> int:
        """Return one more than the number of a set's shingles that a matching set may lack."""
        return size * (100 - self.percent) // 100 + 1

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap, and thus minimum size, of any match for a set of `size`."""
        return F.expr(f"({size} * {self.percent} + 99) div 100")

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return overlap.cast("long") * (100 + self.percent) >= total_size * self.percent


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `doc_id`, unique `node`, and set `size`, `digest` and `prefix`."""

    def compute_sketch(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        length = (
            similarity.prefix_length(len(shingles))
            + len(shingles) // PREFIX_EXTENSION_INTERVAL
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), shingles[:length].copy()

    sketch = make_text_udf(
        compute_sketch, "size long, digest binary, prefix array<long>"
    )(F.col("text"))
    rows = docs.select(*row_key(), F.col("doc_id").cast("long"), sketch.alias("sketch"))
    return rows.select(
        *ROW_KEY_COLUMNS,
        "doc_id",
        F.monotonically_increasing_id().alias("node"),
        "sketch.*",
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets by `digest`, keeping the min `node`, `size` and first row's ids."""
    first_row = F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id", "size")).alias("first")
    sets = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), first_row)
    )
    return sets.select("digest", "node", "first.*")


def _apply_prefix_filter(
    sketches: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the row key and `node` of sets sharing enough of their hash-ordered prefix to match.

    Matching sets whose prefixes are each extended by `s` shingles share more than `s` of them.
    This needs only a count per shingle, and filters out coincidental phrases and shared footers.
    """
    prefixes = sketches.select("node", F.xxhash64("digest").alias("set"), "prefix")
    by_token = prefixes.select(
        "node", "set", F.explode("prefix").alias("token")
    ).groupBy("token")
    by_token = by_token.agg(
        F.min("node").alias("node"), F.expr("min(set) = max(set) AS is_private")
    )
    unique_counts = (
        by_token.where("is_private")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    size = F.col("size")
    min_overlap = similarity.least_overlap("size")
    length = F.least(
        size, size - min_overlap + 1 + F.floor(size / PREFIX_EXTENSION_INTERVAL)
    )
    min_shared = F.least(
        F.floor(min_overlap / PREFIX_EXTENSION_INTERVAL) + 1, min_overlap
    )
    candidates = sets.join(unique_counts, "node", "left").where(
        length - F.zeroifnull("n_private") >= min_shared
    )
    return candidates.select(*ROW_KEY_COLUMNS, "node")


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute `shingles`, two hash-ordered `prefixes` and a `parity` bitmap per candidate `node`.

    Each shingle flips one parity bit, so the Hamming distance between two bitmaps is a lower bound
    on the size of the sets' symmetric difference.
    """

    def compute_shingle_set(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        rehashed = np.sort(mix64(shingles.view(np.uint64))).view(np.int64)
        length = similarity.prefix_length(len(shingles))
        bucket_counts = np.bincount(
            shingles % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
        )
        parity = np.packbits(bucket_counts % 2).view(np.int64)
        return shingles, [shingles[:length], rehashed[:length].copy()], parity

    schema = "shingles array<long>, prefixes array<array<long>>, parity array<long>"
    shingle_set = make_text_udf(compute_shingle_set, schema)(F.col("text"))
    texts = docs.select(*row_key(), "text").where(
        may_match(candidates, ROW_KEY_COLUMNS)
    )
    texts = texts.join(candidates, ROW_KEY_COLUMNS).dropDuplicates(ROW_KEY_COLUMNS)
    return texts.select("node", shingle_set.alias("full")).select("node", "full.*")


def _explode_shingles(full: DataFrame) -> DataFrame:
    with_size = full.selectExpr("node", "bigint(size(shingles)) AS size", "shingles")
    return with_size.selectExpr("node", "size", "explode(shingles) AS token")


def _count_token_frequencies(
    full: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the `count` per shared `token`, and each `node` with enough shared tokens to match."""
    counts = (
        _explode_shingles(full)
        .groupBy("token")
        .agg(F.expr("min(node) node"), F.expr("count(*) count"))
    )
    unique_counts = counts.where("count = 1").groupBy("node").count()
    # Materialize both results as one table so that they reuse the same shuffle.
    combined = store(
        counts.where("count > 1").unionByName(unique_counts, allowMissingColumns=True)
    )
    sizes = full.selectExpr("node", "bigint(size(shingles)) AS size")
    sizes = sizes.join(combined.where("token IS NULL"), "node", "left")
    is_eligible = F.col("size") - F.zeroifnull("count") >= similarity.least_overlap(
        "size"
    )
    return combined.where("token IS NOT NULL").drop("node"), store(
        sizes.where(is_eligible).select("node")
    )


def _build_postings(full: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of rarest-first prefixes: `token`, `node`, `size`, `rest`, `tail`.

    Shingles unique to one set would sort first and match nothing, so they are omitted. An extra
    posting hashes all of a set's shared shingles, to group instances of the same template.
    `rest` is the length of the suffix starting at the token, and `tail` is a hash of that suffix.
    """
    shared_tokens, eligible_nodes = _count_token_frequencies(full, similarity)
    tokens = _explode_shingles(full.where(may_match(eligible_nodes, ["node"])))
    reverse_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("token")
    )
    suffix_window = reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    ranked = tokens.join(shared_tokens, "token").withColumns(
        {
            "rest": F.row_number().over(reverse_window),
            "is_first": F.lead("token").over(reverse_window).isNull(),
            "tail": F.bit_xor("token").over(suffix_window),
        }
    )
    token_expr = "explode(IF(is_first, array(token, ~tail), array(token))) AS token"
    prefixes = ranked.where(F.col("rest") >= similarity.least_overlap("size"))
    return prefixes.selectExpr(token_expr, "node", "size", "rest", "tail")


def _select_hubs(postings: DataFrame) -> DataFrame:
    """Select a hub for each token with multiple postings: the one with the highest `rest / size`.

    Also returns the token's minimum set size (`least_size`) and block count (`n_blocks`).
    """
    suffix_ratio = (F.col("rest") / F.col("size")).alias("merit")
    hub = F.max(
        F.struct(suffix_ratio, (-F.col("node")).alias("age"), "node", "size", "rest")
    )
    hubs = postings.groupBy("token").agg(
        hub.alias("hub"), F.count("*").alias("n"), F.min("size").alias("least_size")
    )
    n_blocks = F.ceil(F.col("n") / BLOCK_POSTINGS).alias("n_blocks")
    return (
        hubs.where("n > 1")
        .select("token", "hub.*", "least_size", n_blocks)
        .drop("merit", "age")
    )


def _candidate_pairs(joined: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return distinct candidate node pairs `a` < `b` from postings joined as `a` and `b`.

    From their first common token on, the overlap of two sets is bounded by the shorter suffix.
    """
    is_candidate = similarity.reached(
        F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size")
    )
    pairs = joined.where(F.expr("a.node != b.node") & is_candidate)
    return pairs.selectExpr(
        "least(a.node, b.node) a", "greatest(a.node, b.node) b"
    ).distinct()


def _apply_positional_filter(
    postings: DataFrame, tokens: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings of `tokens` whose suffix is long enough to match the token's smallest set."""
    is_candidate = similarity.reached(
        F.col("rest"), F.col("size") + F.col("least_size")
    )
    return postings.join(tokens, "token").where(is_candidate)


def _join_in_blocks(
    ours: DataFrame, theirs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join two postings tables on token, as `a` and `b`, salting skewed tokens into blocks.

    The smaller set in a matching pair has a suffix long enough to match a set of its own size, so
    two postings that both fail that check are never joined.
    """
    has_long_suffix = similarity.reached(F.col("rest"), 2 * F.col("size"))
    join_flags = F.when(has_long_suffix, F.lit([True, False])).otherwise(F.lit([True]))
    ours = ours.withColumn("ample", F.explode(join_flags))
    ours = ours.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    theirs = theirs.withColumns(
        {"ample": has_long_suffix, "block": F.expr("pmod(xxhash64(node), n_blocks)")}
    )
    return ours.alias("a").join(theirs.alias("b"), ["token", "block", "ample"])


def _join_with_parity_filter(
    ours: DataFrame, theirs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run `_join_in_blocks`, using parity bitmaps to prune most pairs just below the threshold."""
    hamming_distance = sum(
        F.expr(f"bit_count(a.parity[{i}] ^ b.parity[{i}])") for i in range(PARITY_WORDS)
    )
    total_size = F.col("a.size") + F.col("b.size")
    joined = _join_in_blocks(ours, theirs, similarity)
    return joined.where(
        similarity.reached((total_size - hamming_distance) / 2, total_size)
    )


def _representative_postings(postings: DataFrame) -> DataFrame:
    """Deduplicate postings by component, token and suffix, keeping the smallest set's posting.

    If that token is a pair's first common shingle, the representative has the same overlap with
    the other set and a union that is no larger, so it matches whenever a dropped posting would.
    """
    group_cols = [name for name in postings.columns if name not in ("size", "node")]
    representatives = postings.groupBy(group_cols).agg(
        F.min(F.struct("size", "node")).alias("smallest")
    )
    return representatives.select(*group_cols, "smallest.*").drop("tail")


def _join_across_components(
    postings: DataFrame,
    hubs: DataFrame,
    roots: DataFrame,
    full: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Join each posting outside its hub's component with postings outside its own component."""
    tokens = _with_roots(hubs, roots).selectExpr(
        "token", "root hub_root", "least_size", "n_blocks"
    )
    candidates = _representative_postings(
        _with_roots(_apply_positional_filter(postings, tokens, similarity), roots)
    )
    candidates = store(candidates.join(full.select("node", "parity"), "node"))
    non_hub_postings = candidates.where("root != hub_root")
    token_postings = candidates.where(may_match(non_hub_postings, ["token"]))
    return _join_with_parity_filter(non_hub_postings, token_postings, similarity).where(
        "a.root != b.root"
    )


def _verify(
    pairs: DataFrame, full: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, with their `jaccard` similarity.

    Full shingle sets are joined only for pairs whose prefixes overlap under every ordering.
    """

    def join_both_sides(rows: DataFrame, column: str) -> DataFrame:
        lookup = full.where(
            may_match(rows.selectExpr("explode(array(a, b)) AS node"), ["node"])
        )
        for side in ("b", "a"):
            rows = rows.join(
                lookup.selectExpr(f"node AS {side}", f"{column} AS of_{side}"), side
            )
        return rows

    prefixes_overlap = F.zip_with(
        "of_a", "of_b", lambda ours, theirs: F.arrays_overlap(ours, theirs)
    )
    filtered = store(
        join_both_sides(pairs, "prefixes")
        .where(F.array_min(prefixes_overlap))
        .select("a", "b")
    )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    matches = join_both_sides(filtered, "shingles").where(
        similarity.reached(overlap, total_size)
    )
    return matches.select("a", "b", (overlap / (total_size - overlap)).alias("jaccard"))


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_components(full: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `node` and component `root` of each set connected to a smaller node.

    The first pass compares each posting only with its token's hub. The second compares postings
    still outside the hub's component with every posting outside their own component.
    """
    postings = store(_build_postings(full, similarity))
    hubs = store(_select_hubs(postings))
    hub_pairs = store(
        _candidate_pairs(postings.alias("a").join(hubs.alias("b"), "token"), similarity)
    )
    roots = connected_components(_verify(hub_pairs, full, similarity).select("a", "b"))

    cross_pairs = _candidate_pairs(
        _join_across_components(postings, hubs, roots, full, similarity), similarity
    )
    unverified = store(cross_pairs.join(hub_pairs, ["a", "b"], "left_anti"))
    if unverified.isEmpty():
        return roots
    return connected_components(
        roots.union(_verify(unverified, full, similarity).select("a", "b"))
    )


def _find_similar_pairs(full: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every matching node pair `a` < `b`, with its `jaccard` similarity."""
    postings = store(_build_postings(full, similarity))
    tokens = store(_select_hubs(postings).select("token", "least_size", "n_blocks"))
    candidates = _apply_positional_filter(postings, tokens, similarity)
    candidates = store(candidates.join(full.select("node", "parity"), "node"))
    joined = _join_with_parity_filter(candidates, candidates, similarity).where(
        "a.node < b.node"
    )
    return store(_verify(store(_candidate_pairs(joined, similarity)), full, similarity))


def _prepare_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row sketches, the distinct sets, and the full shingle sets of candidates."""
    sketches = store(_build_sketches(docs, similarity))
    sets = store(_distinct_sets(sketches))
    candidates = store(_apply_prefix_filter(sketches, sets, similarity))
    return sketches, sets, store(_build_shingle_sets(docs, candidates, similarity))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the row `count`, `size` and component's `first` row for each row key with shingles."""
    sketches, sets, shingle_sets = _prepare_sets(docs, similarity)
    clustered = _with_roots(sets, _find_components(shingle_sets, similarity))
    first_rows = store(
        clustered.groupBy("root").agg(
            F.min(F.struct(*ROW_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    by_digest = clustered.select("digest", "root").join(first_rows, "root")
    members = sketches.groupBy(*ROW_KEY_COLUMNS, "size", "digest").count()
    return store(
        members.join(by_digest, "digest").select(
            *ROW_KEY_COLUMNS, "count", "size", "first"
        )
    )


class SimilarityJoinResult(NamedTuple):
    """Matching pairs of equivalence classes (identical shingle sets), and each row's class."""

    pairs: DataFrame
    members: DataFrame


def join_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Run the full similarity self-join.

    Rows with identical shingle sets form an equivalence class, identified by its minimum `doc_id`.
    `pairs` has one row of `class_a`, `class_b` and `jaccard` per matching pair of classes, with the
    smaller id first and nulls last. `members` is `docs` plus `class_id` and `n_links`, the number
    of other rows that a row matches, including its duplicates. A text that is null or has no words
    forms a singleton class with no matches. If different texts share an id, their classes may too.

    Duplicates are never expanded into pairs, but the cost grows with the number of matches between
    distinct texts. If only cluster membership is needed, `find_near_duplicates` is cheaper.
    """
    sketches, sets, shingle_sets = _prepare_sets(docs, similarity)
    class_sizes = sketches.groupBy("digest").agg(F.count("*").alias("copies"))
    classes = store(sets.select("digest", "node", "doc_id").join(class_sizes, "digest"))
    edges = _find_similar_pairs(shingle_sets, similarity)
    for side in ("a", "b"):
        endpoints = classes.selectExpr(
            f"node {side}", f"doc_id id_{side}", f"copies copies_{side}"
        )
        edges = store(edges.join(endpoints, side))
    class_b_expr = (
        "IF(id_a IS NULL OR id_b IS NULL, NULL, greatest(id_a, id_b)) AS class_b"
    )
    pairs = edges.selectExpr("least(id_a, id_b) AS class_a", class_b_expr, "jaccard")

    match_counts = edges.selectExpr(
        "stack(2, a, copies_b, b, copies_a) AS (node, partners)"
    )
    match_counts = match_counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    class_stats = store(classes.join(match_counts, "node", "left"))
    by_row = (
        sketches.select(*ROW_KEY_COLUMNS, "digest")
        .distinct()
        .join(class_stats, "digest")
    )
    row_doc_id = F.col("row.doc_id").cast("long")
    new_columns = {
        "class_id": F.when(F.col("copies") > 0, F.col("doc_id")).otherwise(row_doc_id),
        "n_links": F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners"),
    }
    return SimilarityJoinResult(pairs, join_results(docs, store(by_row), new_columns))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    A text that is null or has no words matches nothing, so its `component_id` is its own `doc_id`.
    The threshold is inclusive. Rows are matched on text alone, regardless of their ids, and
    `component_id` is null only if every `doc_id` in the component is null.
    """
    row_doc_id = F.col("row.doc_id").cast("long")
    new_columns = {
        "n_shingles": F.coalesce("size", F.lit(0)),
        "component_id": F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(
            row_doc_id
        ),
    }
    return join_results(docs, _cluster_documents(docs, similarity), new_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the one row with the minimum `doc_id` per component, plus all rows without words."""
    is_first = F.expr("first.key_id = key_id AND first.key_hash = key_hash")
    duplicate_keys = _cluster_documents(docs, similarity).where(
        ~is_first | (F.col("count") > 1)
    )
    rows = pack_columns(docs, *row_key())
    maybe_duplicate = may_match(duplicate_keys, ROW_KEY_COLUMNS)
    retained = (
        rows.where(maybe_duplicate)
        .join(duplicate_keys, ROW_KEY_COLUMNS, "left")
        .where(F.isnull("first") | is_first)
    )
    row_num = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(*ROW_KEY_COLUMNS)
    )
    deduplicated = retained.withColumn("copy", row_num).where(
        "first IS NULL OR copy = 1"
    )
    return unpack_columns(
        rows.where(~maybe_duplicate).select("row").union(deduplicated.select("row"))
    )
