"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

1. Documents with identical shingle sets are deduplicated to one representative (``original``) with a copy count.
2. In each tree of the forest, a representative's label is a string of MinHash digits. The tree is the
   trie of those labels, stored in sorted order so that every node is a contiguous range of leaves.
3. Matching starts at full labels. Prefixes are shortened, one tree at a time, until a pair at the
   threshold shares a node with the target probability. More similar pairs have a higher recall.
4. Representatives that share nodes are grouped into *cells*, and cells that share a node are compared
   exactly, on their texts, in tiles of bounded size. A tile emits each representative's link count
   and just enough edges to preserve connectivity, so pairs are never materialised as rows.

In an oversized group, the representatives near the centre (the *core*) are provably linked to each
other and skip pairwise comparison. A large, dense cluster of near-duplicates thus takes linear time.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tierwise.llm import shingles
from tierwise.llm.components import find_component_roots
from tierwise.llm.frames import (
    nest_input_columns,
    skew_safe_join,
    deduplicate_by_doc_id,
    restore_input_columns,
)
from tierwise.llm.tasks import Batches, to_binary_array, from_binary_array, map_texts
from tierwise.operators.lookup import lookup
from tierwise.session import cut_lineage

# Texts sampled to estimate the centre of an oversized group. The centre affects performance, not correctness.
_CENTRE_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity criteria and LSH forest settings.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Minimum probability that a link is found.
        depth: Number of MinHash digits per label.
        tile_rows, tile_shingles: Approximate size limits for one side of a tile.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 44
    depth: int = 10
    tile_rows: int = 256
    tile_shingles: int = 2**19
    seed: int = 0

    def prefix_lengths(self) -> list[int]:
        """Return the number of digits that must match in each tree, as many as the target recall allows."""
        lengths = np.full(self.trees, self.depth)
        while 1 - np.prod(1 - self.threshold**lengths) < self.recall:
            if lengths.max() == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}."
                )
            lengths[lengths.argmax()] -= 1
        return lengths.tolist()


def jaccard_join(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id``, and ``n_links`` to other documents.

    ``class_id`` is the smallest id in the document's connected component. A text shorter than the shingle
    width is a single shingle, so it links only to texts with the same words, and empty texts link only
    to each other. Rows with a null id are dropped; duplicate ids keep the lexicographically greatest text.
    """
    texts = deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    )
    sketches = map_texts(
        texts,
        partial(_compute_sketches, forest),
        "doc_id long, fingerprint binary, size long, labels binary",
    )
    sketches = cut_lineage(sketches)
    fingerprint_groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    documents = cut_lineage(
        skew_safe_join(sketches, fingerprint_groups, "fingerprint").select(
            "doc_id", "original", "copies", "size"
        )
    )

    # Skip sets so small that one extra shingle puts them below the threshold: they only match exact duplicates.
    representatives = documents.filter(
        f"doc_id = original AND size / (size + 1) >= {forest.threshold!r}D"
    ).drop("original")
    nodes = _find_shared_nodes(
        _build_sorted_tries(
            sketches.join(representatives, "doc_id", "left_semi"), forest
        ),
        forest,
    )
    members = _with_cells(
        cut_lineage(
            texts.join(_assign_anchors(nodes).join(representatives, "doc_id"), "doc_id")
        ),
        forest,
    )
    links = cut_lineage(
        _verify_candidate_links(members, nodes, forest).unionByName(
            _count_core_links(members)
        )
    )

    link_counts = links.groupBy(col("doc_id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    roots = find_component_roots(
        links.selectExpr("doc_id AS node", "connected_to AS other")
    )
    linked = link_counts.join(
        roots.withColumnRenamed("node", "original"), "original", "left"
    )
    return skew_safe_join(documents, linked, "original", "left").selectExpr(
        "doc_id",
        "coalesce(root, original) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, unchanged, and all rows with a null id."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = (
        jaccard_join(docs, forest).filter("doc_id != class_id").select("doc_id")
    )
    return restore_input_columns(
        lookup(
            nest_input_columns(docs, doc_id=col("doc_id").cast("long")),
            duplicates,
            ["doc_id"],
            "left_anti",
        )
    )


def _compute_sketches(forest: LSHForestConfig, batches: Batches) -> Batches:
    num_digits = forest.trees * forest.depth
    for batch in batches:
        shingle_sets = shingles.shingle_sets(batch["text"], forest.width)
        signatures = shingles.minhash_signatures(shingle_sets, num_digits, forest.seed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "size": [len(hashes) for hashes in shingle_sets],
                "labels": to_binary_array(
                    signatures, num_digits * np.arange(len(shingle_sets) + 1)
                ),
            }
        )


def _build_sorted_tries(sketches: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return sorted leaves (tree, label, doc_id), with each leaf's longest common prefix length as ``matches``.

    Leaves are range-partitioned rather than partitioned by node, so even a heavily skewed node is split across tasks.
    """
    trees = explode(sequence(lit(0), lit(forest.trees - 1))).alias("tree")
    label = expr(
        f"substring(labels, tree * {forest.depth} + 1, {forest.depth}) AS label"
    )
    leaves = sketches.select("*", trees).select("tree", label, "doc_id")
    # Pack tree and label into one short key so that Spark's 8-byte sort prefix resolves most comparisons.
    sort_keys = concat(unhex(lpad(F.hex("tree"), 4, "0")), "label"), "doc_id"
    leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "tree int, label binary, doc_id long, matches long"
    return leaves.mapInArrow(partial(_compute_prefix_matches, forest.depth), schema)


def _compute_prefix_matches(depth: int, batches: Batches) -> Batches:
    """Append the length of each leaf's longest common prefix with any other leaf as ``matches``.

    Leaves are sorted, so only neighbours need comparing. At a batch boundary the neighbour is
    unavailable, so a full match is assumed.
    """
    for batch in batches:
        trees = batch["tree"].to_numpy()
        digits = from_binary_array(batch["label"])[0].reshape(-1, depth)
        lcp_lengths = np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(
            axis=1
        ) * (trees[1:] == trees[:-1])
        yield batch.append_column(
            "matches",
            pa.array(
                np.maximum(np.append(depth, lcp_lengths), np.append(lcp_lengths, depth))
            ),
        )


def _find_shared_nodes(tries: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return (node, doc_id, first_in_node) for nodes at each tree's prefix length with multiple representatives."""
    prefix_length = get(lit(forest.prefix_lengths()), "tree")
    node = xxhash64("tree", substring("label", lit(1), prefix_length)).alias("node")
    leaves = cut_lineage(
        tries.filter(col("matches") >= prefix_length).select(node, "doc_id")
    )
    nodes = leaves.groupBy("node").agg(
        F.min("doc_id").alias("first_in_node"), count("*").alias("leaves")
    )
    return cut_lineage(
        skew_safe_join(leaves, nodes.filter("leaves > 1").drop("leaves"), "node")
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Assign each representative an anchor (``home``): the smallest id within two hops through shared nodes.

    Two hops group even a loose cluster of near-duplicates without chaining unrelated documents into one huge group.
    """
    one_hop_anchors = nodes.groupBy("doc_id").agg(F.min("first_in_node").alias("home"))
    node_anchors = (
        nodes.join(one_hop_anchors, "doc_id")
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    return (
        skew_safe_join(nodes, node_anchors, "node")
        .groupBy("doc_id")
        .agg(F.min("home").alias("home"))
    )


def _num_parts(forest: LSHForestConfig) -> Column:
    """Return an aggregate for the number of parts to split a group into, so that each fits one side of a tile."""
    parts_by_shingles = (
        F.sum(least("size", lit(forest.tile_shingles))) / forest.tile_shingles
    )
    return ceil(greatest(count("*") / forest.tile_rows, parts_by_shingles)).alias(
        "parts"
    )


def _with_cells(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Add a ``cell`` struct: the anchor, whether the row is in the core of an oversized group, and the part count."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = shingles.majority_shingles(
            shingles.shingle_sets(sample["text"].combine_chunks(), forest.width)
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "parts": sample["parts"][:1],
                "centre": [centre.tobytes()],
            }
        )

    def find_core_members(part: pa.Table, centres: pa.Table) -> pa.Table:
        centre = np.frombuffer(centres["centre"][0].as_py(), np.uint64)
        shingle_sets = shingles.shingle_sets(
            part["text"].combine_chunks(), forest.width
        )
        is_core = [
            shingles.is_within_core(hashes, centre, forest.threshold)
            for hashes in shingle_sets
        ]
        return part.select(["doc_id"]).filter(pa.array(is_core, pa.bool_()))

    oversized = skew_safe_join(
        members,
        members.groupBy("home").agg(_num_parts(forest)).filter("parts > 1"),
        "home",
    )
    oversized = cut_lineage(
        oversized.select("doc_id", "text", "home", "parts", _part_id("parts"))
    )
    row_num = row_number().over(Window.partitionBy("home").orderBy(xxhash64("doc_id")))
    samples = oversized.withColumn("place", row_num).filter(
        col("place") <= _CENTRE_SAMPLE_SIZE
    )
    centres = samples.groupBy("home").applyInArrow(
        compute_centre, "home long, parts long, centre binary"
    )
    centres = centres.withColumn("part", expr("explode(sequence(0L, parts - 1))"))
    core = (
        oversized.groupBy("home", "part")
        .cogroup(centres.groupBy("home", "part"))
        .applyInArrow(find_core_members, "doc_id long")
    )
    flagged = members.join(
        core.withColumn("is_core", lit(True)), "doc_id", "left"
    ).fillna({"is_core": False})
    flagged = cut_lineage(flagged)
    flagged = skew_safe_join(
        flagged,
        flagged.groupBy("home", "is_core").agg(_num_parts(forest)),
        ["home", "is_core"],
    )
    return flagged.select(
        "doc_id", "copies", "text", struct("home", "is_core", "parts").alias("cell")
    )


def _part_id(num_parts_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_parts_col).alias("part")


def _verify_candidate_links(
    members: DataFrame, nodes: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Compare each representative with the cells it shares a node with, in tiles that each pair two cell parts.

    Each pair of representatives is compared in at most one tile, so link counts can be summed.
    """
    leaves = cut_lineage(nodes.join(members.select("doc_id", "cell"), "doc_id"))
    candidate_cells = skew_safe_join(
        leaves, leaves.selectExpr("node", "cell AS other_cell").distinct(), "node"
    )
    candidate_cells = (
        candidate_cells.filter("cell != other_cell OR NOT cell.is_core")
        .select("doc_id", "other_cell")
        .distinct()
    )
    candidate_parts = members.join(candidate_cells, "doc_id").withColumn(
        "part", expr("explode(sequence(0L, other_cell.parts - 1))")
    )

    own_part = struct("cell", _part_id("cell.parts"))
    other_part = struct(col("other_cell").alias("cell"), "part")
    tiles = candidate_parts.select(
        least(own_part, other_part).alias("first_side"),
        greatest(own_part, other_part).alias("second_side"),
        when(own_part < other_part, -1)
        .when(own_part > other_part, 1)
        .otherwise(0)
        .alias("side"),
        "doc_id",
        "copies",
        "text",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.select(["side", "doc_id", "copies", "text"]).sort_by("doc_id")
        sides, ids, copies = (
            tile[name].to_numpy() for name in ("side", "doc_id", "copies")
        )
        similarities = shingles.pairwise_jaccard(
            shingles.shingle_sets(tile["text"].combine_chunks(), forest.width)
        )
        is_link = (
            (similarities >= forest.threshold)
            & (sides[:, None] == -sides)
            & (ids[:, None] != ids)
        )
        links = pa.table(
            {
                "doc_id": ids,
                "links": is_link @ copies,
                "connected_to": ids[_label_components(is_link)],
            }
        )
        return links.filter(is_link.any(axis=1))

    return tiles.groupBy("first_side", "second_side").applyInArrow(
        verify_tile, "doc_id long, links long, connected_to long"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


def _count_core_links(members: DataFrame) -> DataFrame:
    core = members.filter("cell.is_core").select("cell", "doc_id", "copies")
    totals = core.groupBy("cell").agg(
        F.sum("copies").alias("documents"), F.min("doc_id").alias("connected_to")
    )
    return skew_safe_join(core, totals, "cell").selectExpr(
        "doc_id", "documents - copies AS links", "connected_to"
    )
