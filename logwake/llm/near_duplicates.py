"""Near-duplicate detection using MinHash LSH, with candidates verified against their full shingle sets.

1. Documents with identical sets are collapsed into one *node*, so exact duplicates add no further cost.
2. Each bucket links its nodes to its smallest node, the *hub*. A hub and its edges from all buckets form a *star*.
   A node has at most one edge per band, regardless of bucket size.
3. One task receives a star's texts and verifies its edges. It also compares members that do not match the hub,
   so a star loses none of the links that an all-pairs comparison of its buckets would find.
4. A star too large for one task is split into blocks, each including the star's most central member. If several
   components remain, members outside the largest are compared with all other members, block by block.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logwake.llm.batches import with_batch_columns
from logwake.llm.decisions import (
    broadcast_if_small,
    semi_join,
    temp_column_name,
    anti_join,
)
from logwake.llm.expressions import row_key, sanitise_text
from logwake.llm.minhash import Banding, merge_cluster_labels, shingle_sets
from logwake.llm.ragged import RaggedArray
from logwake.operators.graphs import connected_components
from logwake.operators.joins import join_summary
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import materialised, scratch_folder

# Fixed overhead added to a node's shingle count to get its weight. It also bounds the short documents per block.
_NODE_WEIGHT = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ``miss_rate`` is the probability that a pair at the threshold shares no bucket; it drops sharply above it.
    ``block_shingles`` sets the size of the blocks that tasks hold in memory, and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        require_at_least(
            1, shingle_words=self.shingle_words, block_shingles=self.block_shingles
        )
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise OptionError(
                f"threshold and miss_rate must lie between 0 and 1, got {self}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of small integers, so that floating-point rounding cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    The first document of each component is kept. Null or empty texts have no shingles and match nothing. Rows with
    a null id sort last. Rows that share an id are separate documents if their texts differ, and otherwise get the
    same result. Other columns are ignored.
    """
    with scratch_folder(documents.sparkSession) as scratch:
        results = _NearDuplicateSearch(documents, similarity, scratch).verdicts()
        return materialised(
            results.select("key.doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups`` with all their columns, deduplicating repeated rows."""
    with scratch_folder(documents.sparkSession) as scratch:
        key_counts = (
            _NearDuplicateSearch(documents, similarity, scratch)
            .verdicts()
            .groupBy("key", "kept")
            .count()
        )
        affected_keys = materialised(
            key_counts.where(~F.col("kept") | (F.col("count") > 1))
        )
    key, key_col = row_key("text"), temp_column_name()
    unaffected = anti_join(documents, key, affected_keys)
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    return unaffected.union(
        semi_join(documents, key, duplicate_keys)
        .withColumn(key_col, key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """A near-duplicate search over one corpus. Reused DataFrames are materialised in the scratch folder."""

    documents: DataFrame
    similarity: SimilarityConfig
    scratch: str

    def verdicts(self) -> DataFrame:
        """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row."""
        sketches = self._stored(self._sketches())
        nodes = self._stored(
            sketches.where(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles")
            .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled = _with_component_label(nodes.drop("buckets"), self._components(nodes))
        canonical_keys = labelled.groupBy("label").agg(F.min("key").alias("first"))
        canonical_by_digest = join_summary(labelled, canonical_keys, ["label"]).select(
            "digest", "first"
        )

        canonical_key = F.coalesce("first", "key")
        return sketches.join(canonical_by_digest, "digest", "left").select(
            "key",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (F.col("key") == canonical_key).alias("kept"),
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialised(df, self.scratch)

    def _keyed_texts(self) -> DataFrame:
        return self.documents.select(
            row_key("text").alias("key"), sanitise_text().alias("text")
        )

    def _sketches(self) -> DataFrame:
        width = self.similarity.shingle_words
        banding = Banding.for_threshold(
            self.similarity.threshold, self.similarity.miss_rate
        )

        def compute_sketches(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, width)
            buckets = RaggedArray.of_rows(
                [banding.buckets(shingles) for shingles in sets]
            )
            return [
                pa.array(map(len, sets)),
                pa.array(map(xxh3_128_digest, sets)),
                buckets.to_lists(),
            ]

        schema = "n_shingles bigint, digest binary, buckets array<bigint>"
        return with_batch_columns(
            self._keyed_texts(), compute_sketches, schema, F.col("text")
        ).drop("text")

    def _components(self, nodes: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for each node with a verified edge."""
        members = self._stored(
            _build_candidate_stars(nodes).join(
                nodes.select("node", "key", "n_shingles"), "node"
            )
        )
        candidate_keys = broadcast_if_small(
            self._stored(members.select("key", "node").distinct())
        )
        candidates = (
            self._keyed_texts()
            .join(candidate_keys, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        # Use a sort-merge join: near-duplicates compress into deceptively small files, which Spark would broadcast.
        texts = self._stored(candidates).hint("merge")

        stars = members.groupBy("hub").agg(
            self._blocks_for(F.sum(_node_weight())).alias("blocks"),
            F.max(F.struct("company", "node")).alias("centre"),
        )
        is_centre = F.col("node") == F.col("centre.node")
        n_blocks = F.col("blocks")
        block_ids = F.when(is_centre, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
            F.array(_assign_block(n_blocks))
        )
        assignments = join_summary(members, stars, ["hub"]).withColumn(
            "block", F.explode(block_ids)
        )
        edges = self._confirmed(assignments.withColumn("label", F.col("node")), texts)
        components = connected_components(edges, self.scratch)

        oversized_stars = self._stored(stars.where(n_blocks > 1))
        if oversized_stars.isEmpty():
            return components
        return self._across_blocks(
            _with_component_label(
                members.join(oversized_stars, "hub", "left_semi"), components
            ),
            components,
            texts,
        )

    def _across_blocks(
        self, members: DataFrame, components: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Extend the components with edges between members assigned to different blocks of a star."""
        partitioned = self._sides(members)
        is_expensive = F.col("outer_blocks") > 2
        if not partitioned.where(is_expensive).isEmpty():
            remaining = partitioned.where(~is_expensive).unionByName(
                self._able_to_link(partitioned.where(is_expensive), texts)
            )
            partitioned = self._sides(remaining)
        if partitioned.isEmpty():
            return components

        # Outer blocks are numbered first and paired with every other block. Pairs of main blocks need no comparison.
        n_outer = F.col("outer_blocks")
        n_main = F.col("main_blocks")
        block = F.col("own_block")
        n_paired_blocks = F.when(F.col("is_main"), n_outer).otherwise(n_outer + n_main)
        assignments = (
            partitioned.withColumn(
                "own_block",
                F.when(F.col("is_main"), n_outer + _assign_block(n_main)).otherwise(
                    _assign_block(n_outer)
                ),
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
            .where(F.col("other") != block)
            .withColumn(
                "block",
                F.least(block, "other") * (n_outer + n_main)
                + F.greatest(block, "other"),
            )
        )
        edges = self._confirmed(assignments, texts).union(
            components.select("node", "component")
        )
        return connected_components(edges, self.scratch)

    def _sides(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component stars, with ``is_main`` (largest by weight) and main/outer block counts."""
        members = members.select("hub", "node", "n_shingles", "label")
        aggregations = F.sum(_node_weight()).alias("weight"), F.min("n_shingles").alias(
            "smallest"
        )
        component_stats = members.groupBy("hub", "label").agg(*aggregations)
        stars = component_stats.groupBy("hub").agg(
            F.min("smallest").alias("smallest"),
            F.max(F.struct("weight", "label"))["label"].alias("main_label"),
            self._blocks_for(F.max("weight")).alias("main_blocks"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
        )
        joined = join_summary(members, stars.where(F.col("outer_blocks") > 0), ["hub"])
        return self._stored(
            joined.withColumn("is_main", F.col("label") == F.col("main_label"))
        )

    def _able_to_link(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Filter to members that share enough shingles with other components to possibly reach the threshold.

        This prunes, in linear time, a large star of documents that only have a long passage in common.
        """
        width = self.similarity.shingle_words
        threshold = self.similarity.exact_threshold

        def compute_shingles(batch: pa.Array) -> list[pa.Array]:
            return [
                RaggedArray.of_rows(
                    [shingles.view("int64") for shingles in shingle_sets(batch, width)]
                ).to_lists()
            ]

        nodes = (
            members.select("node", "label", "n_shingles").distinct().join(texts, "node")
        )
        sets = self._stored(
            with_batch_columns(
                nodes, compute_shingles, "shingles array<bigint>", F.col("text")
            ).drop("text")
        )
        occurrences = sets.withColumn("shingle", F.explode("shingles"))
        shingle_flags = occurrences.groupBy("shingle").agg(
            (F.min("label") != F.max("label")).alias("is_shared")
        )
        shared_counts = (
            join_summary(occurrences, shingle_flags.where("is_shared"), ["shingle"])
            .groupBy("node")
            .count()
        )
        # Jaccard upper bound: at best, a match has all the shared shingles and is no larger than the smallest member.
        min_union_size = F.col("n_shingles") + F.greatest(
            F.col("smallest") - F.col("count"), F.lit(0)
        )
        can_match = (
            threshold.denominator * F.col("count")
            >= threshold.numerator * min_union_size
        )
        return self._stored(
            members.join(shared_counts, "node").where(can_match).drop("count")
        )

    def _confirmed(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified ``src`` to ``dst`` edges between the labels of linked nodes in each ``hub`` and ``block``."""
        width = self.similarity.shingle_words
        threshold = self.similarity.exact_threshold

        def verify_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("node")
            sets = [
                shingles
                for chunk in block["text"].chunks
                for shingles in shingle_sets(chunk, width)
            ]
            old_labels = block["label"].to_numpy()
            new_labels = merge_cluster_labels(sets, old_labels, threshold)
            return pa.table(
                {
                    "src": old_labels[old_labels != new_labels],
                    "dst": new_labels[old_labels != new_labels],
                }
            )

        block_texts = assignments.select("hub", "block", "node", "label").join(
            texts, "node"
        )
        return block_texts.groupBy("hub", "block").applyInArrow(
            verify_block, "src bigint, dst bigint"
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self.similarity.block_shingles)


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Return ``hub`` and ``node`` for each star member, including the hub. ``company`` sums the node's bucket sizes."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    collisions = join_summary(
        node_buckets, buckets.where(F.col("size") > 1), ["bucket"]
    )
    edges = collisions.groupBy("hub", "node").agg(F.sum("size").alias("company"))
    return edges.withColumn(
        "company", F.sum("company").over(Window.partitionBy("node"))
    )


def _with_component_label(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the node's component, or its own id if it has no edges."""
    return nodes.join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )


def _node_weight() -> Column:
    return F.col("n_shingles") + _NODE_WEIGHT


def _assign_block(n_blocks: Column) -> Column:
    """Hash a member to a block, salting by hub so that overlapping stars connect each other's blocks."""
    return F.pmod(F.xxhash64("hub", "node"), n_blocks)
