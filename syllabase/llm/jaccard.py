"""Exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, A·Aᵀ contains all pairwise overlaps. Rows are
grouped into blocks, and each task computes tiles (the product of two blocks), accumulating overlap
counts and pruning pairs that cannot reach the minimum overlap for their sizes.

Prefix filtering skips almost all tiles. With columns ordered rarest first, two similar rows must
share several prefix columns, early enough that the required overlap is still reachable (Bayardo et
al., "Scaling Up All Pairs Similarity Search", 2007). Each row's blocking key, `home`, is its most
frequent prefix column, and the blocks for each key form the diagonal tiles. Other tiles contain only
rows with a candidate match on the opposite side. Row pairs are never shuffled, and the cost of a
group of duplicates is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from syllabase.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    iter_group_chunks,
)
from syllabase.llm.corpus import (
    KEY_COLUMNS,
    NULL_ID_SENTINEL,
    join_results,
    select_key_and_text,
    pack_rows,
    filter_duplicate_keys,
    text_or_empty,
    unpack_rows,
    deduplicate_by_key,
)
from syllabase.llm.incidence import Shingler, label_components
from syllabase.llm.shipping import share
from syllabase.operators.graph import find_connected_components
from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize, materialize_all, stored_result

# Target block size in shingles, including a fixed overhead of `_ROW_WEIGHT` per row.
BLOCK_WEIGHT = 1 << 17

_ROW_WEIGHT = 256
# Similar rows share at least this many prefix columns; unrelated rows rarely do.
_MIN_PREFIX_OVERLAP = 6
# If a blocking key occurs in more than `_FEW_HOLDERS` rows, a few random probe rows are replicated
# to all of its blocks to connect them.
_FEW_HOLDERS, _PROBES = 32, 7
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def assign_similarity_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Each document is represented by its distinct shingles of `words` words after ASCII lowercasing;
    a shorter text forms a single shingle. Two documents are connected if their Jaccard similarity
    is at least `percent`. Null texts and texts without words never match. Duplicate rows get the
    same result, and `component_id` is null if every id in the group is null.
    """
    rows = join_results(pack_rows(docs), _find_components(docs, words, percent))
    return unpack_rows(
        rows, "n_shingles", component_id=nullif(col("first.id"), lit(NULL_ID_SENTINEL))
    )


def deduplicate_by_similarity(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row, the one with the smallest key, per `assign_similarity_groups` group."""
    representatives = _find_components(docs, words, percent).filter(
        col("first") == struct(*KEY_COLUMNS)
    )
    return unpack_rows(
        deduplicate_by_key(pack_rows(docs)).join(
            representatives, list(KEY_COLUMNS), "left_semi"
        )
    )


def with_representatives(docs: DataFrame) -> DataFrame:
    """Add `representative_id`, the smallest id among documents with identical text."""
    rows = pack_rows(docs).withColumn("digest", sha2(text_or_empty("doc.text"), 256))
    representatives = rows.groupBy("digest").agg(
        F.min("doc.doc_id").alias("representative_id")
    )
    return unpack_rows(
        lookup_join(rows, representatives, "digest"), "representative_id"
    )


@stored_result
def similar_pairs(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return `left_id`, `right_id` and `similarity` for every similar pair of distinct texts.

    Each text is identified by the id that `with_representatives` assigns to its exact duplicates.
    The number of pairs is quadratic in the number of near-duplicates, so prefer
    `assign_similarity_groups` when groups are sufficient.
    """
    by_text = docs.groupBy(text_or_empty().alias("text"))
    matrix = _Matrix.of(
        materialize(by_text.agg(F.min("doc_id").alias("doc_id"))), words, percent
    )
    singleton_exprs = [
        "node",
        "home",
        "home AS cluster",
        "node AS component",
        "true AS split",
    ]
    pairs = matrix.multiply(matrix.open_tiles(matrix.homes.selectExpr(singleton_exprs)))
    for side in ("left", "right"):
        doc_id = nullif(col("id"), lit(NULL_ID_SENTINEL)).alias(f"{side}_id")
        pairs = lookup_join(
            pairs, matrix.rows.select(col("node").alias(side), doc_id), side, "inner"
        )
    sorted_ids = array_sort(array("left_id", "right_id"))
    return pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )


@stored_result
def _find_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Find components from the diagonal tiles, which connect most, then merge on cross-component edges."""
    matrix = _Matrix.of(docs, words, percent)
    spanning_edges = materialize(
        matrix.multiply(matrix.diagonal_tiles(), spanning=True)
    )
    components = materialize(
        find_connected_components(spanning_edges, "node", "root", "component")
    )
    tiles = matrix.open_tiles(_assign_clusters(matrix.homes, components))
    cross_edges = materialize(matrix.multiply(tiles, spanning=True))
    if not cross_edges.isEmpty():
        components = materialize(
            find_connected_components(
                cross_edges.union(components), "node", "root", "component"
            )
        )

    members = materialize(
        matrix.rows.select("node", *KEY_COLUMNS).join(components, "node")
    )
    representatives = members.groupBy("component").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    representatives = lookup_join(members, representatives, "component").select(
        "node", "first"
    )
    return matrix.rows.join(representatives, "node", "left").select(
        *KEY_COLUMNS,
        col("size").alias("n_shingles"),
        coalesce("first", struct(*KEY_COLUMNS)).alias("first"),
    )


def _assign_clusters(blocking_keys: DataFrame, components: DataFrame) -> DataFrame:
    """Within each blocking key, assign one cluster per multi-block component and one to all other rows."""
    rows = blocking_keys.join(components, "node", "left")
    rows = rows.withColumn("component", coalesce("component", "node"))
    block_counts = (
        rows.filter("blocks > 1")
        .groupBy("home", "component")
        .agg(_num_blocks().alias("fills"))
    )
    large_component = when(col("fills") > 1, col("component"))
    return lookup_join(rows, block_counts, ["home", "component"]).select(
        "node",
        "home",
        "component",
        xxhash64("home", large_component).alias("cluster"),
        (col("blocks") > 1).alias("split"),
    )


@dataclass(frozen=True)
class _Matrix:
    """Materialized prefix index of the incidence matrix. Each tile rebuilds full rows from the texts.

    `rows` holds each row's `node` id, key and `size`. `entries` holds the prefix columns shared by
    multiple rows; an entry's `reach` is the maximum size of a similar row that can have this column
    among its first shared ones. `homes` (the blocking keys) and `texts` cover only rows with enough
    such entries, since no other row can have a match.
    """

    shingler: Broadcast
    percent: int
    rows: DataFrame
    entries: DataFrame
    homes: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, words: int, percent: int) -> "_Matrix":
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )
        texts = select_key_and_text(docs)
        shingler = share(docs.sparkSession, Shingler.fit(texts, words))
        rows = texts.mapInArrow(
            partial(_extract_prefixes, shingler=shingler, percent=percent),
            "id long, variant long, size long, leading array<long>",
        )
        rows = materialize(
            rows.distinct().withColumn("node", monotonically_increasing_id())
        )

        entries = rows.select(
            "node", "size", posexplode("leading").alias("at", "column")
        )
        entries = filter_duplicate_keys(entries, "column", holders=count("*"))
        max_overlap = f"least(size - at + {_MIN_PREFIX_OVERLAP - 1}, size)"
        max_match_size = expr(f"{max_overlap} * {100 + percent} DIV {percent} - size")
        entries = materialize(entries.withColumn("reach", max_match_size))

        blocking_key = min_by("column", struct(-col("holders"), "column")).alias("home")
        blocking_keys = entries.groupBy("node", "size").agg(
            blocking_key, count("*").alias("count")
        )
        blocking_keys = materialize(
            blocking_keys.filter(_has_min_prefix_overlap(percent))
        )
        candidate_keys = rows.select("node", *KEY_COLUMNS).join(
            blocking_keys, "node", "left_semi"
        )
        distinct_docs = deduplicate_by_key(pack_rows(docs.select("doc_id", "text")))
        blocking_keys, texts = materialize_all(
            lookup_join(
                blocking_keys,
                blocking_keys.groupBy("home").agg(_num_blocks().alias("blocks")),
                "home",
            ),
            candidate_keys.join(distinct_docs, list(KEY_COLUMNS)).select(
                "node", text_or_empty("doc.text").alias("text")
            ),
        )
        return cls(shingler, percent, rows, entries, blocking_keys, texts)

    def diagonal_tiles(self) -> DataFrame:
        """Return tiles that pair each block with itself, including its blocking key's probe rows."""
        members = self.homes.select(
            "node", "home", _block_id(col("blocks")).alias("block")
        )
        frequent_entries = self.entries.filter(col("holders") > _FEW_HOLDERS)
        # The row with the fewest rarer columns is the most typical, so use it as a probe too.
        random_probes = [
            min_by("node", xxhash64("node", lit(seed))) for seed in range(_PROBES)
        ]
        probe_nodes = array(min_by("node", "at"), *random_probes).alias("nodes")
        probes = frequent_entries.groupBy(col("column").alias("home")).agg(probe_nodes)
        probes = probes.join(
            self.homes.select("home", "blocks").dropDuplicates(["home"]), "home"
        )
        probes = probes.withColumn("block", explode(_all_block_ids(col("blocks"))))
        assignments = members.union(probes.select(explode("nodes"), "home", "block"))
        tile_id = xxhash64("home", "block").alias("tile")
        return assignments.select(tile_id, lit(_BOTH).alias("side"), "node").distinct()

    def open_tiles(self, clusters: DataFrame) -> DataFrame:
        """Return the tiles that cover every similar pair of rows in different components.

        Each entry is joined to a one-row summary of each cluster that contains its column. Pairs
        within a blocking key that is not `split` are skipped, as its diagonal tile covered them.
        """
        entries = self.entries.join(materialize(clusters), "node")
        summaries = entries.groupBy("column", "home", "cluster").agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "component"
            ),
        )
        is_candidate = expr(
            """own.column = other.column AND own.size <= other.reach AND other.size <= own.reach
            AND NOT own.component <=> other.component AND (own.home != other.home OR own.split)"""
        )
        own_cluster = col("own.cluster")
        other_cluster = col("other.cluster")
        side = (
            when(own_cluster < other_cluster, _LEFT)
            .when(own_cluster > other_cluster, _RIGHT)
            .otherwise(_BOTH)
        )
        candidates = lookup_join(
            entries.alias("own"), summaries.alias("other"), is_candidate, "inner"
        ).select(
            least(own_cluster, other_cluster).alias("low"),
            greatest(own_cluster, other_cluster).alias("high"),
            side.alias("side"),
            "own.node",
            "own.size",
        )
        candidates = materialize(
            candidates.groupBy(candidates.columns)
            .count()
            .filter(_has_min_prefix_overlap(self.percent))
        )

        side = col("side")
        n_left_blocks = col("across")
        n_right_blocks = col("down")
        grid_sizes = candidates.groupBy("low", "high").agg(
            _num_blocks(side != _RIGHT).alias("across"),
            _num_blocks(side != _LEFT).alias("down"),
        )
        rows = lookup_join(
            candidates, grid_sizes.dropna(), ["low", "high"], "inner"
        ).withColumns(
            {
                "block": _block_id(
                    when(side == _RIGHT, n_right_blocks).otherwise(n_left_blocks)
                ),
                "facing": explode(
                    _all_block_ids(
                        when(side == _RIGHT, n_left_blocks).otherwise(n_right_blocks)
                    )
                ),
            }
        )
        block = col("block")
        other_block = col("facing")
        side_by_block = (
            when(block < other_block, _LEFT)
            .when(block > other_block, _RIGHT)
            .otherwise(_BOTH)
        )
        side = when(side == _BOTH, side_by_block).otherwise(side)
        block_pair = when(side == _RIGHT, array(other_block, block)).otherwise(
            array(block, other_block)
        )
        tile_id = xxhash64("low", "high", block_pair)
        return rows.select(tile_id.alias("tile"), side.alias("side"), "node")

    def multiply(self, tiles: DataFrame, spanning: bool = False) -> DataFrame:
        """Return the tiles' similar pairs or, if `spanning`, only `node`-`root` spanning forest edges."""
        multiply_partition = partial(
            _multiply_tiles,
            shingler=self.shingler,
            percent=self.percent,
            spanning=spanning,
        )
        schema = (
            "node long, root long"
            if spanning
            else "left long, right long, similarity double"
        )
        tiles_with_text = lookup_join(tiles, self.texts, "node", "inner").repartition(
            "tile"
        )
        return tiles_with_text.sortWithinPartitions("tile", "node").mapInArrow(
            multiply_partition, schema
        )


def _extract_prefixes(
    batches: Iterator[pa.RecordBatch], shingler: Broadcast, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's size and prefix: `_MIN_PREFIX_OVERLAP` more columns than a match can lack."""
    for chunk in iter_chunks(batches):
        block = shingler.value.rows(chunk["text"])
        prefix_lengths = np.minimum(
            block.sizes * (100 - percent) // 100 + _MIN_PREFIX_OVERLAP, block.sizes
        )
        prefixes = to_list_array(
            block.columns[
                concat_ranges(sizes_to_offsets(block.sizes)[:-1], prefix_lengths)
            ],
            prefix_lengths,
        )
        keys = {name: chunk[name] for name in KEY_COLUMNS}
        yield pa.record_batch({**keys, "size": block.sizes, "leading": prefixes})


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], shingler: Broadcast, percent: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_group_chunks(batches, "tile"):
        matrix = shingler.value.rows(chunk["text"])
        nodes = chunk["node"].to_numpy()
        sides = chunk["side"].to_numpy()
        pairs = []
        for offset, tile in matrix.blocks(find_run_offsets(chunk["tile"].to_numpy())):
            tile_sides = sides[offset : offset + len(tile.sizes)]
            operand_rows = np.flatnonzero(tile_sides != _RIGHT), np.flatnonzero(
                tile_sides != _LEFT
            )
            left, right, overlap = tile.links(*operand_rows, percent)
            is_canonical_pair = (
                (left < right)
                | (tile_sides[left] != _BOTH)
                | (tile_sides[right] != _BOTH)
            )
            pairs.append(
                np.array([offset + left, offset + right, overlap])[:, is_canonical_pair]
            )
        left, right, overlap = np.concatenate(pairs, axis=1)
        if spanning:
            roots = label_components(len(nodes), left, right)
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"node": nodes[has_match], "root": nodes[roots[has_match]]}
            )
        else:
            similarity = overlap / (matrix.sizes[left] + matrix.sizes[right] - overlap)
            yield pa.record_batch(
                {"left": nodes[left], "right": nodes[right], "similarity": similarity}
            )


def _has_min_prefix_overlap(percent: int) -> Column:
    """Return whether `count` shared prefix columns are enough for a row of this `size` to match."""
    return (col("count") >= _MIN_PREFIX_OVERLAP) | (
        100 * col("count") >= percent * col("size")
    )


def _num_blocks(condition: Column | bool = True) -> Column:
    """Return the number of blocks needed for a group's rows that meet `condition`, or null if none do."""
    return ceil(F.sum(when(lit(condition), col("size") + _ROW_WEIGHT)) / BLOCK_WEIGHT)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), n_blocks - 1)
