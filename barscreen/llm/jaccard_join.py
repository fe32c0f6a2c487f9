"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Prune sets with too many singleton shingles to match any other set, so that chance overlaps do
   not generate candidates (:mod:`barscreen.llm.jaccard_probes`).
3. Apply length and prefix filtering: matching sets are similar in size and share one of their
   rarest shingles. Within a size band, sets that share such a shingle take their smallest id as
   ``leader``. Sets with the same band and leader form a *candidate group*, keyed by ``_CIRCLE``.
4. Process each candidate group as one tile or, if it is large, a grid of bounded-size tiles. In
   each tile, popcounts of the bitmap signatures give an upper bound on each overlap, and only pairs
   that can still match have their sorted arrays intersected (:mod:`barscreen.llm.jaccard_tiles`).

Shingles, and in step 2 whole sets, are compared as 64-bit hashes. Nothing is sampled or capped.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barscreen.llm.arrays import to_list_array, lengths_to_offsets
from barscreen.llm.jaccard_probes import (
    count_singleton_shingles,
    rarest_shingles,
    set_hashes,
)
from barscreen.llm.jaccard_tiles import (
    Similarity,
    TextTile,
    Tile,
    compute_bitmap_signatures,
)
from barscreen.llm.rarity import Rarity
from barscreen.llm.tasks import (
    BLOCK_SIZE,
    apply_in_blocks,
    unique_column_name,
    checkpoint_and_free_shuffles,
    share,
    shuffle_partitions,
    iter_sorted_groups,
    utf8,
)
from barscreen.llm.words import shingle_sets
from barscreen.operators.components import connected_components

TILE_SIDE = 256
_SHINGLES_PER_SIDE = 500_000
_HUBS = 4
# Signatures are much smaller than texts, so one task can filter this many blocks at once.
_SCREENED_BLOCKS = 16
# Each filtering pass replicates at most roughly this multiple of the whole corpus's signatures.
_COPIES_PER_WAVE = 4
_PROFILE = (
    "size long, band long, digest binary, bitmap binary, prefix array<long>, for_larger long, "
    "owner long, most_lonely long"
)
_PLACEMENT = "band long, leader long, doc long, blocks long, block long, hub boolean"
_CIRCLE = ["band", "leader"]
_TILE = [*_CIRCLE, "row", "column"]


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component.

    ASCII letters are case-folded, and a text shorter than the shingle width yields one shingle.
    Null texts and texts without words have no shingles and match nothing. Each text must fit in
    a task's memory. Rows that share an id are treated as one document with the matches of all its
    texts; a row with a null id has no matches and a null component. Empty input returns no rows,
    and other columns are ignored.

    Documents already known to be connected are not compared, so the cost of a cluster of
    near-duplicates is linear in its size.
    """
    texts = docs.select(col(doc_id).cast("long").alias("doc"), utf8(text).alias("text"))
    sets, members = _find_candidates(texts, similarity, tile_side)
    intra_block = checkpoint_and_free_shuffles(
        _with_component_roots(_diagonal_tiles(members), similarity)
    )
    edges = sets.select("doc", "original").union(intra_block.select("doc", "root"))
    multi_block = intra_block.where(col("text").isNotNull())
    if not multi_block.isEmpty():
        cross_block = _with_component_roots(
            _grid(_assign_unconnected_blocks(multi_block)), similarity
        )
        edges = edges.union(cross_block.select("doc", "root"))
    components = connected_components(edges.toDF("node", "parent").dropna()).toDF(
        "doc", "least"
    )
    return sets.join(components, "doc", "left").select(
        col("doc").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("least", "doc").alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
    tile_side: int = TILE_SIDE,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs are ``left_id < right_id, n_shared, n_union``, with each set identified by its smallest
    document id. The mapping is ``doc_id, original_id``, where ``original_id`` is null for a
    document without shingles. Edge cases are handled as in :func:`jaccard_components`.
    """
    texts = docs.select(col(doc_id).cast("long").alias("doc"), utf8(text).alias("text"))
    sets, members = _find_candidates(texts, similarity, tile_side)

    def find_pairs(rows: list[dict]) -> Iterator[dict]:
        tile = _build_text_tile(rows, similarity)
        for i, j, overlap in tile.links(np.array([row["doc"] for row in rows])):
            left, right = sorted((rows[i]["doc"], rows[j]["doc"]))
            union = tile.sizes[i] + tile.sizes[j] - overlap
            yield {
                "left_id": left,
                "right_id": right,
                "n_shared": overlap,
                "n_union": union,
            }

    tiles = _grid(members.withColumn("stray_blocks", col("blocks")))
    pairs = _per_tile(
        tiles, find_pairs, "left_id long, right_id long, n_shared long, n_union long"
    )
    return pairs.distinct(), sets.select("doc", "original").toDF(
        "doc_id", "original_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id.

    Rows that share an id are deduplicated by keeping the one whose text sorts first. Only those
    rows go through the window, and each task emits just one row per id.
    """
    key_col = unique_column_name(docs, "listed")
    rank_col = unique_column_name(docs, "turn")
    duplicates = checkpoint_and_free_shuffles(
        jaccard_components(docs, similarity, doc_id, text)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
        .where("component_id < doc_id OR count > 1")
    )
    join_key = col("doc_id").alias(key_col)
    same_id = col(doc_id) == col(key_col)
    unique_docs = docs.join(duplicates.select(join_key), same_id, "left_anti")
    repeated_ids = duplicates.where("component_id = doc_id").select(join_key)
    if repeated_ids.isEmpty():
        return unique_docs
    window = Window.partitionBy(doc_id).orderBy(asc_nulls_last(text))
    ranked = docs.join(repeated_ids, same_id, "semi").withColumn(
        rank_col, row_number().over(window)
    )
    return unique_docs.union(ranked.where(col(rank_col) == 1).drop(rank_col))


def _find_candidates(
    texts: DataFrame, similarity: Similarity, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``size`` and ``original``, and the candidates to verify with ``text``."""
    profiles = checkpoint_and_free_shuffles(_compute_doc_profiles(texts, similarity))
    digests = profiles.select("doc", "digest").dropna()
    min_ids = digests.groupBy("digest").agg(F.min("doc").alias("original"))
    sets = profiles.select("doc", "size", "bitmap", "digest").join(
        checkpoint_and_free_shuffles(min_ids), "digest", "left"
    )
    sets = checkpoint_and_free_shuffles(sets.drop("digest"))
    originals = (
        sets.where(col("doc") == col("original")).drop("original").dropna().distinct()
    )
    sizes = originals.select("doc", "size").distinct()
    members = checkpoint_and_free_shuffles(
        _circles(profiles.dropna()).join(sizes, "doc")
    )

    doc_hash = xxhash64("doc")
    num_blocks = greatest(count("*") / tile_side, F.sum("size") / _SHINGLES_PER_SIDE)
    # Hubs are the members that share the most shingles with others, e.g. the source of many copies.
    centrality = shiftleft("ties", 32) + shiftrightunsigned(doc_hash, 32)
    slot_filters = (pmod(doc_hash, _HUBS) == slot for slot in range(_HUBS))
    hubs = [max_by("doc", when(in_slot, centrality)) for in_slot in slot_filters]
    layouts = members.groupBy(*_CIRCLE).agg(
        count("*").alias("sets"),
        ceil(num_blocks).alias("blocks"),
        array(*hubs).alias("hubs"),
    )
    block = pmod(shiftright(doc_hash, 8), "blocks")
    is_hub = coalesce(array_contains("hubs", col("doc")), lit(False))
    assigned = (
        members.join(checkpoint_and_free_shuffles(layouts.where("sets > 1")), _CIRCLE)
        .withColumns({"block": block, "hub": is_hub})
        .drop("sets", "hubs", "ties")
    )

    replicated_size, corpus_size = (
        df.agg(F.sum("size")).first()[0] or 1 for df in (members, sets)
    )
    num_passes = replicated_size // (_COPIES_PER_WAVE * corpus_size) + 1
    is_small = col("blocks") <= _SCREENED_BLOCKS
    candidates = assigned.where(~is_small).drop("size")
    for pass_index in range(num_passes):
        batch = assigned.where(
            is_small & (pmod(xxhash64(*_CIRCLE), num_passes) == pass_index)
        )
        with_signatures = batch.join(originals, ["doc", "size"])
        candidates = candidates.unionByName(
            checkpoint_and_free_shuffles(
                _filter_by_signature(with_signatures, similarity)
            )
        )
    return sets.drop("bitmap"), candidates.distinct().join(texts, "doc")


def _filter_by_signature(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter each whole candidate group by bitmap signature, before the texts are joined in."""

    def filter_group(rows: list[dict]) -> Iterator[dict]:
        sizes = np.array([row["size"] for row in rows])
        tile = Tile(similarity, sizes, [row["bitmap"] for row in rows])
        return (rows[index] for index in tile.contenders(rows[0]["band"]))

    return _per_tile(
        members.withColumns({"row": lit(0), "column": lit(0)}), filter_group, _PLACEMENT
    )


def _compute_doc_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's size, band and digest, plus its signature and prefix if it can match."""
    rarity = Rarity.measure(
        texts, lambda block: shingle_sets(block, similarity.width)[1], 4 * BLOCK_SIZE
    )
    rarity_bc = share(texts.sparkSession, rarity)

    def profile_block(block: pa.Array) -> pa.Array:
        offsets, shingles = shingle_sets(block, similarity.width)
        sizes, digests = np.diff(offsets), []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            digests.append(
                xxhash.xxh3_128_digest(shingles[start:stop]) if stop > start else None
            )
        prefix_lengths = similarity.prefix(sizes)
        prefix_hashes = rarest_shingles(
            offsets, shingles, rarity_bc.value, prefix_lengths
        )
        fields = {
            "size": sizes,
            "band": similarity.band(sizes),
            "digest": pa.array(digests, pa.binary()),
            "bitmap": compute_bitmap_signatures(offsets, shingles),
            "prefix": to_list_array(lengths_to_offsets(prefix_lengths), prefix_hashes),
            "for_larger": similarity.prefix_for_larger(sizes),
            "owner": set_hashes(offsets, shingles),
            "most_lonely": similarity.most_lonely(sizes),
        }
        return pa.record_batch(fields).to_struct_array()

    singleton_counts = checkpoint_and_free_shuffles(
        count_singleton_shingles(texts, similarity, rarity_bc)
    )
    can_match = coalesce("lonely", lit(0)) <= col("most_lonely")
    return (
        texts.withColumn(
            "profile", apply_in_blocks(profile_block, _PROFILE, col("text"))
        )
        .select("doc", "profile.*")
        .join(singleton_counts, "owner", "left")
        .withColumns(
            {name: when(can_match, col(name)) for name in ("bitmap", "prefix")}
        )
        .drop("owner", "lonely", "most_lonely")
    )


def _circles(profiles: DataFrame) -> DataFrame:
    """Assign documents to candidate groups, as ``band, leader, doc`` rows.

    Every matching pair shares at least one group. ``ties`` counts the prefix shingles that placed
    a document in a group, summed over all its groups.
    """
    own_band = struct("band", lit(True).alias("at_home"), "prefix")
    next_band = struct(
        (col("band") + 1).alias("band"),
        lit(False).alias("at_home"),
        F.slice("prefix", 1, col("for_larger").cast("int")).alias("prefix"),
    )
    postings = profiles.select("doc", inline(array(own_band, next_band))).select(
        "doc", "band", "at_home", explode("prefix").alias("shingle")
    )
    can_match = (F.min("doc") < F.max("doc")) & bool_or("at_home")
    shared_shingles = (
        postings.groupBy("shingle", "band")
        .agg(F.min("doc").alias("leader"), can_match.alias("could_link"))
        .where("could_link")
        .drop("could_link")
    )
    by_member = postings.join(
        checkpoint_and_free_shuffles(shared_shingles), ["shingle", "band"]
    ).groupBy(*_CIRCLE, "doc")
    shared_count = F.sum("count").over(Window.partitionBy("doc")).alias("ties")
    return by_member.count().select(*_CIRCLE, "doc", shared_count)


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's hubs to each to connect near-duplicates."""
    hub_blocks = when(col("hub"), sequence(lit(0), col("blocks") - 1))
    tiles = members.withColumn("row", explode(hub_blocks.otherwise(array("block"))))
    return tiles.withColumns({"column": col("row"), "stray_blocks": col("blocks")})


def _assign_unconnected_blocks(members: DataFrame) -> DataFrame:
    """Move members outside their group's largest component to the first ``stray_blocks`` blocks."""
    components = members.groupBy(*_CIRCLE, "root").agg(
        count("*").alias("sets"), F.max("blocks").alias("blocks")
    )
    unconnected_fraction = 1 - F.max("sets") / F.sum("sets")
    largest_components = components.groupBy(*_CIRCLE).agg(
        max_by("root", struct("sets", "root")).alias("core"),
        ceil(unconnected_fraction * F.max("blocks")).alias("stray_blocks"),
    )
    block = when(col("root") == col("core"), col("block") + col("stray_blocks"))
    return members.join(
        checkpoint_and_free_shuffles(largest_components.where("stray_blocks > 0")),
        _CIRCLE,
    ).withColumns(
        {
            "block": block.otherwise(pmod(xxhash64("doc"), "stray_blocks")),
            "blocks": col("blocks") + col("stray_blocks"),
        }
    )


def _grid(members: DataFrame) -> DataFrame:
    """Build a tile for each block pair in a group involving one of its first ``stray_blocks``."""
    is_unconnected = col("block") < col("stray_blocks")
    num_tiles = when(is_unconnected, col("blocks")).otherwise(col("stray_blocks"))
    return members.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    ).withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )


def _with_component_roots(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Add the ``root`` of each member's connected component within its tile.

    ``text`` is retained only for multi-block groups, and only in the member's own diagonal tile.
    """

    def assign_roots(rows: list[dict]) -> Iterator[dict]:
        rows.sort(key=lambda row: (not row["hub"], row["doc"]))
        is_connected = np.array([row["block"] >= row["stray_blocks"] for row in rows])
        for row, root in zip(
            rows, _build_text_tile(rows, similarity).roots(is_connected)
        ):
            keep_text = (
                row["blocks"] > 1 and row["row"] == row["column"] == row["block"]
            )
            yield {
                **row,
                "root": rows[root]["doc"],
                "text": row["text"] if keep_text else None,
            }

    return _per_tile(tiles, assign_roots, f"{_PLACEMENT}, root long, text binary")


def _build_text_tile(rows: list[dict], similarity: Similarity) -> TextTile:
    on_diagonal = rows[0]["row"] == rows[0]["column"]
    sides = (
        np.arange(len(rows))
        if on_diagonal
        else np.array([row["block"] for row in rows])
    )
    return TextTile(similarity, [row["text"] for row in rows], sides)


def _per_tile(
    tiles: DataFrame, function: Callable[[list[dict]], Iterable[dict]], returns: str
) -> DataFrame:
    """Repartition by tile key and apply ``function`` to the rows of each tile."""
    schema = to_arrow_schema(StructType.fromDDL(returns))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for rows in iter_sorted_groups(batches, _TILE)
            for row in function(list(rows))
        )
        while chunk := list(islice(results, 128)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *_TILE)
    return partitioned.sortWithinPartitions(*_TILE).mapInArrow(
        process_partition, returns
    )
