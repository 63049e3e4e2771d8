"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Sketch every text and collapse documents with identical shingle sets into one node.
2. Bucket nodes that match on a band of registers. A second and final pass over the corpus
   materializes the texts of these nodes.
3. Search buckets in tiles of bounded size. A likelihood test on the sketches filters out most
   pairs, and only the remaining nodes are joined to their texts to verify edges on the full sets.
4. Group the nodes into connected components.

The search runs twice. The first pass takes linear time and compares each node of a large bucket
against only one block, which is enough to connect a large cluster of near duplicates. The second
covers every pair in every bucket that is not yet in the same component, so no bucket is capped and
no candidate is dropped. Before the second pass, buckets that are still oversized (such as those of
templated pages) are pruned of members with too many unique shingles to match any other member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_arrow_batches, map_texts
from meterflow.llm.documents import (
    ROW_COLUMN,
    unpack_columns,
    document_key,
    pack_columns,
    sanitize_text,
)
from meterflow.llm.ragged import Ragged
from meterflow.llm.set_sketch import REGISTER_DTYPE, sketch_sets
from meterflow.llm.shingles import mix64, build_shingle_sets
from meterflow.llm.tile_search import TILE_KEYS, SimilarityConfig, TileSearch
from meterflow.operators.components import with_component
from meterflow.operators.joins import join_lookup
from meterflow.operators.ranking import top_n_per_group
from meterflow.session import materialize_to_parquet, get_task_count, working_tables

# Target number of nodes per block; blocks hold fewer when the shingle sets are large.
BLOCK_NODES = 256
BLOCK_SHINGLES = 2**20

CROWDED_BUCKET = 8
CROWDS_PER_NODE = 2


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each text is represented by its distinct word shingles, with A-Z lowercased. A text too short
    for a full shingle uses all its words as one. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and that document is kept. Null or blank texts have no shingles and
    no edges.

    Rows with the same id but different texts are separate documents, with ties broken by text
    hash. Duplicate rows get the same result. A null id represents a component only if all ids in
    the component are null. Other columns are dropped.
    """
    return _with_representatives(docs, similarity).select(
        F.col("key.doc_id").alias("doc_id"),
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component from ``find_near_duplicate_groups``.

    If the representative document has duplicate rows, only one of them is kept.
    """
    with working_tables(docs.sparkSession) as persist_result:
        duplicate_keys = persist_result(
            _with_representatives(docs, similarity)
            .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
            .count()
            .filter(~F.col("leads") | (F.col("count") > 1))
        )
    keyed = pack_columns(docs, key=document_key())
    flagged = join_lookup(
        keyed, duplicate_keys.drop("count"), ["key"], "left", counts=duplicate_keys
    )
    deduplicated = flagged.filter(F.isnull("leads")).select(ROW_COLUMN)
    if not duplicate_keys.filter("leads").isEmpty():
        representatives = (
            flagged.filter("leads")
            .groupBy("key")
            .agg(F.first(ROW_COLUMN).alias(ROW_COLUMN))
        )
        deduplicated = deduplicated.unionByName(representatives.select(ROW_COLUMN))
    return unpack_columns(deduplicated)


def sketch_text(
    text: Column | str, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Sketch a text's shingles as a struct of ``n_shingles``, 128-bit ``digest`` and ``registers``."""

    def sketch_shingles(texts: Ragged) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.shingle_words)
        digest_halves = [
            sets.sums(hashes, np.uint64) for hashes in (sets.values, mix64(sets.values))
        ]
        matrices = (
            np.column_stack(digest_halves),
            sketch_sets(sets, similarity.registers),
        )
        binaries = [
            Ragged(m.ravel(), np.arange(len(m) + 1) * m.shape[1]) for m in matrices
        ]
        fields = [sets.lengths, *(rows.to_binary() for rows in binaries)]
        return pa.StructArray.from_arrays(
            fields, names=["n_shingles", "digest", "registers"]
        )

    return_type = "struct<n_shingles: long, digest: binary, registers: binary>"
    return map_texts(text, return_type, sketch_shingles)


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``leader`` (its component's minimum key)."""
    sketches = docs.select(
        document_key().alias("key"), sketch_text("text", similarity).alias("of")
    )
    sketches = materialize_to_parquet(sketches.select("key", "of.*"))
    with working_tables(docs.sparkSession) as persist_result:
        representatives = persist_result(
            _find_representatives_by_digest(docs, sketches, similarity)
        )
    return join_lookup(
        sketches.drop("registers"), representatives, ["digest"], "left"
    ).select("key", "n_shingles", F.coalesce("leader", "key").alias("leader"))


def _find_representatives_by_digest(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map ``digest`` to ``leader`` for each shingle set with an edge or with multiple rows."""
    nodes = materialize_to_parquet(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("registers").alias("registers"),
            F.count("*").alias("rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize_to_parquet(_assign_buckets(nodes, similarity))
    texts = _materialize_node_texts(
        nodes.join(members.select("node").distinct(), "node"), docs, sketches
    )
    components = _find_connected_components(members, nodes, texts, similarity)

    # A singleton document is its own representative, so it needs no lookup entry.
    grouped = materialize_to_parquet(
        nodes.join(components, "node", "left")
        .filter((F.col("rows") > 1) | F.col("component").isNotNull())
        .select("digest", "key", F.coalesce("component", "node").alias("component"))
    )
    representatives = materialize_to_parquet(
        grouped.groupBy("component").agg(F.min("key").alias("leader"))
    )
    return join_lookup(grouped, representatives, ["component"]).select(
        "digest", "leader"
    )


def _materialize_node_texts(
    nodes: DataFrame, docs: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Materialize the ``text`` of each ``node``; other texts are dropped at the scan or join."""
    duplicate_counts = materialize_to_parquet(
        sketches.groupBy("key").count().filter(F.col("count") > 1)
    )
    keyed = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    node_keys = materialize_to_parquet(nodes.select("key", "node"))
    texts = join_lookup(keyed, node_keys, ["key"], counts=duplicate_counts).select(
        "node", "text"
    )
    return materialize_to_parquet(
        texts if duplicate_counts.isEmpty() else texts.dropDuplicates(["node"])
    )


def _find_connected_components(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares a bucket with another node."""
    search = TileSearch(similarity, first_band_only=False)
    edges = _find_spanning_edges(_tile_largest_buckets(members), nodes, texts, search)
    initial_components = materialize_to_parquet(
        with_component(texts.select("node"), edges, "node", "component")
    )

    members = materialize_to_parquet(members.join(initial_components, "node"))
    layouts = _plan_block_layouts(members)
    if not (
        oversized_buckets := layouts.filter(F.col("open") + F.col("settled") > 2)
    ).isEmpty():
        members = materialize_to_parquet(
            _prune_isolated_nodes(members, oversized_buckets, nodes, texts, similarity)
        )
        layouts = _plan_block_layouts(members)

    search = TileSearch(similarity, first_band_only=True)
    edges = _find_spanning_edges(
        _remaining_tiles(members, layouts), nodes, texts, search
    )
    final_components = with_component(initial_components, edges, "component", "final")
    return final_components.select("node", F.col("final").alias("component"))


def _assign_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and shared bucket; ``load`` is the node's fraction of a block."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band = F.col("band")
    load = F.greatest(F.lit(1 / BLOCK_NODES), F.col("n_shingles") / BLOCK_SHINGLES)
    banded = nodes.withColumn(
        "band", F.explode(F.lit(list(range(similarity.bands))))
    ).select(
        "node",
        "n_shingles",
        "band",
        F.xxhash64(
            band, F.substring("registers", band * band_bytes + 1, F.lit(band_bytes))
        ).alias("bucket"),
        F.least(load, F.lit(1.0)).alias("load"),
    )
    shared_buckets = materialize_to_parquet(
        banded.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return join_lookup(
        banded, shared_buckets.toDF("bucket", "size"), ["bucket"], counts=shared_buckets
    )


def _tile_largest_buckets(members: DataFrame) -> DataFrame:
    """Assign each node to one block in each of its largest buckets.

    Blocks from different buckets overlap randomly, so edges within blocks connect a whole cluster.
    """
    large_buckets = members.filter(F.col("size") >= CROWDED_BUCKET)
    top_buckets = top_n_per_group(
        large_buckets, ["node"], [F.desc("size"), "bucket"], CROWDS_PER_NODE
    )
    top_buckets = materialize_to_parquet(
        top_buckets.withColumn("component", F.col("node"))
    )
    block_counts = materialize_to_parquet(
        top_buckets.groupBy("bucket").agg(F.ceil(F.sum("load")).alias("blocks"))
    )
    block_members = join_lookup(top_buckets, block_counts, ["bucket"]).withColumn(
        "block", _hash_to_block("blocks")
    )
    return _assign_tiles(block_members, F.col("block"))


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Plan the block layout of each bucket that spans more than one component.

    A bucket that fits in one block is not split. Otherwise, its largest component gets the
    trailing ``settled`` blocks, which need no comparison with each other; the rest are ``open``.
    """
    total_load = F.sum("load")
    max_load = F.max("load")
    min_shingles = F.min("n_shingles")
    return materialize_to_parquet(
        members.groupBy("bucket", "component")
        .agg(total_load.alias("load"), min_shingles.alias("n_shingles"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.when(total_load > 1, F.max_by("component", "load")).alias(
                "settled_component"
            ),
            F.when(total_load > 1, F.ceil(max_load)).otherwise(0).alias("settled"),
            F.greatest(F.ceil(total_load - max_load), F.lit(1)).alias("open"),
            min_shingles.alias("smallest_set"),
        )
        .filter(F.col("components") > 1)
    )


def _prune_isolated_nodes(
    members: DataFrame,
    oversized_buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Remove members of ``oversized_buckets`` that provably have no edge in their bucket.

    A shingle unique to one node across these buckets cannot appear in any intersection. A member
    is pruned if its other shingles cannot reach the similarity threshold even against the
    bucket's smallest set.
    """

    def list_shingles(text_batch: Ragged) -> pa.Array:
        sets = build_shingle_sets(text_batch, similarity.shingle_words)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    flagged = join_lookup(
        members, oversized_buckets.select("bucket", "smallest_set"), ["bucket"], "left"
    )
    nodes_to_check = (
        flagged.filter(F.isnotnull("smallest_set")).select("node").distinct()
    )
    shingle = F.explode(map_texts("text", "array<long>", list_shingles)).alias(
        "shingle"
    )
    unique_shingle_counts = (
        texts.join(nodes_to_check, "node")
        .select("node", shingle)
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    set_size = F.col("n_shingles")
    max_overlap = set_size - F.zeroifnull("n_private")
    can_match = similarity.is_reached(
        max_overlap, set_size, F.greatest("smallest_set", max_overlap)
    )
    with_counts = flagged.join(unique_shingle_counts, "node", "left")
    return with_counts.filter(F.isnull("smallest_set") | can_match).select(
        *members.columns
    )


def _remaining_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of a bucket's members in different components."""
    in_largest_component = F.col("component") == F.col("settled_component")
    block = F.when(
        in_largest_component, F.col("open") + _hash_to_block("settled")
    ).otherwise(_hash_to_block("open"))
    n_paired_blocks = F.col("open") + F.when(in_largest_component, 0).otherwise(
        F.col("settled")
    )
    block_members = join_lookup(members, layouts, ["bucket"]).withColumn("block", block)
    replicated = block_members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return _assign_tiles(replicated, F.col("partner"))


def _hash_to_block(count: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), F.col(count))


def _assign_tiles(block_members: DataFrame, paired_block: Column) -> DataFrame:
    low = F.least("block", paired_block)
    high = F.greatest("block", paired_block)
    block_columns = (low.alias("low_block"), high.alias("high_block"), "block")
    return block_members.select("node", "component", "band", "bucket", *block_columns)


def _find_spanning_edges(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, search: TileSearch
) -> DataFrame:
    """Return a spanning set of verified edges between the components of the tiles' members."""
    sketches = tiles.join(nodes.select("node", "n_shingles", "registers"), "node")
    candidates = materialize_to_parquet(
        map_arrow_batches(_partition_by_tile(sketches), search.screen, sketches.schema)
    )
    candidates_with_text = _partition_by_tile(candidates.join(texts, "node"))
    return map_arrow_batches(candidates_with_text, search.verify, "id long, other long")


def _partition_by_tile(members: DataFrame) -> DataFrame:
    partitioned = members.repartition(get_task_count(members.sparkSession), *TILE_KEYS)
    return partitioned.sortWithinPartitions(*TILE_KEYS, "block")
