"""Group near-duplicate documents by their word shingle sets, using LSH banding over SetSketch registers.

Candidate pairs are never materialized. Documents that share a band go to the bucket (`cell`) of the lowest id in that
band, so a text is shuffled once per such id rather than once per band. A task links the documents in a bucket, skipping
pairs that are already connected. A bucket too large for one task is split into blocks that each include its lowest-id
document. Only *unmatched* members, those outside the bucket's largest component, are then compared across blocks.
Pages that merely share a template would all be unmatched, so they are re-bucketed by their rarest shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm import setsketch
from coursemill.llm.arrays import distinct, find_run_boundaries
from coursemill.llm.batches import (
    Columns,
    build_list_column,
    map_chunks,
    map_partition_chunks,
    align_chunks_by_key,
)
from coursemill.llm.corpus import broadcast_if_small, select_texts
from coursemill.llm.words import WHITE_SPACE, Words
from coursemill.operators.components import connected_components
from coursemill.operators.joins import lookup
from coursemill.operators.skew import get_max_group_rows, repartition_by_keys
from coursemill.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_in_scope,
)

_LINKS_SCHEMA = "one long, other long"
# Fixed per-document overhead, in shingles, so that a block cannot hold too many short documents.
_DOCUMENT_WEIGHT = 500
# Each block of unmatched members shuffles another copy of the bucket's texts.
_MAX_UNMATCHED_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    With the default bands, the chance that a pair shares no band is one in two million at exactly 80% similarity and
    one in seven billion at 85%. `block_shingles` limits how much a task compares at once without affecting the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    registers_per_band: int = 6
    block_shingles: int = 400_000


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its distinct shingle count (`n_shingles`) and lowest connected id (`component_id`).

    Words are split on whitespace and ASCII letters are lowercased. Hashes only generate candidates: each is verified
    on the exact shingle sets, regardless of text length. A text with too few words is a single shingle. Null or blank
    texts have no shingles and are never linked. Rows with a null `doc_id` are dropped, duplicate ids keep the maximum
    text, and other columns are ignored. Empty input returns no rows.
    """
    return materialize_in_scope(
        documents.sparkSession,
        partial(_build_duplicate_groups, select_texts(documents), similarity),
        "groups",
    )


def _build_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    signatures = materialize(
        map_chunks(texts, partial(_compute_signatures, similarity), schema),
        "signatures",
    )

    # Deduplicate texts with identical words, using the lowest id as their representative.
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    duplicate_digests = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    ).filter("count > 1")
    duplicates = lookup(signatures, duplicate_digests, "digest", "inner").filter(
        "doc_id <> first_id"
    )
    duplicates = broadcast_if_small(
        duplicates.select("doc_id", "first_id"), "equal-sets"
    )
    buckets = _build_lsh_buckets(
        signatures.filter("n_shingles > 0").join(duplicates, "doc_id", "left_anti")
    )
    roots = _find_component_roots(texts, buckets, similarity)

    doc_nodes = signatures.join(duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("first_id", "doc_id")
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    return lookup(doc_nodes, roots, "node").select("doc_id", "n_shingles", component_id)


def _find_component_roots(
    texts: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    by_rare_shingles: bool = False,
) -> DataFrame:
    members, metrics = materialize_and_measure(
        _assign_blocks(buckets, "block", similarity), "cells", blocks=F.max("blocks")
    )
    representatives = members.select(
        "cell", "block", F.col("cell").alias("doc_id")
    ).distinct()
    blocks = members.select("cell", "block", "doc_id").union(representatives)
    tiles = blocks.selectExpr(
        "xxhash64(cell, block) tile", "doc_id", "doc_id component", "true is_probe"
    )
    roots = _find_components(_links(texts, tiles, similarity))
    if (metrics["blocks"] or 1) == 1:
        return roots

    labeled_members = lookup(
        members.filter("blocks > 1"), roots.toDF("doc_id", "root"), "doc_id"
    )
    labeled_members = materialize(
        labeled_members.withColumn("component", F.coalesce("root", "doc_id")),
        "large-cells",
    )
    unmatched, metrics = materialize_and_measure(
        _find_unmatched_members(labeled_members, similarity),
        "strays",
        blocks=F.max("stray_blocks"),
    )
    if (metrics["blocks"] or 1) > _MAX_UNMATCHED_BLOCKS and not by_rare_shingles:
        needs_rebucketing = F.col("stray_blocks") > _MAX_UNMATCHED_BLOCKS
        to_rebucket = lookup(
            labeled_members,
            unmatched.filter(needs_rebucketing).select("cell").distinct(),
            "cell",
            "left_semi",
        )
        prefix_buckets = _build_prefix_filter_buckets(
            texts, to_rebucket.select("doc_id", "n_shingles").distinct(), similarity
        )
        roots = roots.union(
            _find_component_roots(
                texts, prefix_buckets, similarity, by_rare_shingles=True
            )
        )
        unmatched = unmatched.filter(~needs_rebucketing)
    return _find_components(
        _links(
            texts, _build_unmatched_tiles(labeled_members, unmatched), similarity
        ).union(roots)
    )


def _build_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Assign each `doc_id`, with its `n_shingles`, to the bucket of each band's lowest id, excluding its own id."""
    entries = signatures.select("doc_id", F.explode("bands").alias("band"))
    bands = entries.groupBy("band").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("count")
    )
    members = lookup(entries, bands.filter("count > 1"), "band", "inner").filter(
        "doc_id <> cell"
    )
    return (
        members.select("cell", "doc_id")
        .distinct()
        .join(signatures.select("doc_id", "n_shingles"), "doc_id")
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, doc_sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket `doc_sizes` so that every similar pair shares a bucket, using the prefix filter of Xiao et al. (2008).

    With shingles sorted rarest first, similar sets must share one within a short prefix of both sets, and within an
    even shorter prefix of the smaller set. Template shingles sort last, so they generate no candidates.
    """

    def extract_shingles(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in portions:
            hashes, offsets = Words(batch["text"], WHITE_SPACE).shingles(
                similarity.shingle_words
            )
            doc_shingles = [
                distinct(doc_hashes)
                for doc_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": batch["n_shingles"],
                "shingles": doc_shingles,
            }

    selected_texts = texts.join(
        broadcast_if_small(doc_sizes, "loose-documents"), "doc_id"
    )
    entries = materialize(
        map_partition_chunks(
            selected_texts,
            extract_shingles,
            "doc_id long, n_shingles long, shingles array<long>",
        ),
        "shingles",
    )
    entries = entries.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_shingles = lookup(
        entries,
        entries.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )

    frequency_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    suffix_length = F.col("left")
    size = F.col("n_shingles")
    percent = similarity.percent
    prefixes = shared_shingles.withColumn("left", frequency_rank.cast("long")).filter(
        100 * suffix_length >= percent * size
    )
    prefixes = materialize(prefixes, "rare-shingles")
    in_short_prefix = F.bool_or(
        (100 + percent) * suffix_length >= 2 * percent * size
    ).alias("suits_smaller")
    buckets = (
        prefixes.groupBy("shingle")
        .agg(F.min("doc_id").alias("cell"), in_short_prefix)
        .filter("suits_smaller")
    )
    members = lookup(prefixes, buckets, "shingle", "inner").filter("doc_id <> cell")
    return members.select("cell", "doc_id", "n_shingles").distinct()


def _assign_blocks(
    members: DataFrame, name: str, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's block index as column `name`, and its bucket's block count as `{name}s`."""
    weight = F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)
    n_blocks = F.least(F.ceil(weight / similarity.block_shingles), F.count("*"))
    with_block_counts = lookup(
        members, members.groupBy("cell").agg(n_blocks.alias(f"{name}s")), "cell"
    )
    return with_block_counts.withColumn(
        name, F.pmod(F.xxhash64("cell", "doc_id"), F.col(f"{name}s"))
    )


def _find_unmatched_members(
    labeled_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    component_sizes = labeled_members.groupBy("cell", "component").count()
    largest_components = component_sizes.groupBy("cell").agg(
        F.max_by("component", F.struct("count", "component")).alias("component")
    )
    unmatched = materialize(
        lookup(labeled_members, largest_components, ["cell", "component"], "left_anti"),
        "outside-largest-group",
    )
    return _assign_blocks(unmatched, "stray_block", similarity)


def _build_unmatched_tiles(
    labeled_members: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Build one tile per (unmatched block, member block) pair within each bucket."""

    def explode_range(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_column) - 1))

    probes = unmatched.withColumn("block", explode_range("blocks")).withColumn(
        "is_probe", F.lit(True)
    )
    targets = lookup(
        labeled_members,
        unmatched.select("cell", "stray_blocks").distinct(),
        "cell",
        "inner",
    )
    targets = targets.withColumn(
        "stray_block", explode_range("stray_blocks")
    ).withColumn("is_probe", F.lit(False))
    tile = F.xxhash64("cell", "block", "stray_block").alias("tile")
    return probes.unionByName(targets).select(tile, "doc_id", "component", "is_probe")


def _links(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with_texts = lookup(texts, broadcast_if_small(tiles, "tiles"), "doc_id", "inner")
    by_tile = repartition_by_keys(with_texts, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )
    return map_partition_chunks(
        by_tile, partial(_link_tiles, similarity), _LINKS_SCHEMA
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components, first reducing bounded chunks of links to star graphs to avoid most global passes."""
    links, metrics = materialize_and_measure(links, "links", count=F.count("*"))
    coalesced = links.coalesce(
        metrics["count"] // get_max_group_rows(links.sparkSession) + 1
    )
    return connected_components(
        map_chunks(coalesced, _reduce_to_stars, _LINKS_SCHEMA, max_bytes=64 << 20)
    )


class _ShingleSets:
    """Shingle sets for a batch of texts, with their sorted `elements`, `sizes`, `sketches` and `bands`."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig) -> None:
        self.words = Words(texts, WHITE_SPACE)
        hashes, offsets = self.words.shingles(similarity.shingle_words)
        shingle_ids = self.words.shingle_numbers(similarity.shingle_words)
        self.elements = [
            distinct(doc_shingles)
            for doc_shingles in np.split(shingle_ids, offsets[1:-1])
        ]
        self.sizes = np.array([len(elements) for elements in self.elements])
        self.sketches = setsketch.build_sketches(
            hashes, np.diff(offsets), similarity.bands * similarity.registers_per_band
        )
        self.bands = setsketch.compute_band_keys(self.sketches, similarity.bands)
        self._percent = similarity.percent

    def candidates(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the `other_rows` that share a band with `row` and may meet the threshold, highest estimate first."""
        other_rows = other_rows[(self.bands[other_rows] == self.bands[row]).any(axis=1)]
        if not len(other_rows):
            return other_rows
        estimates, is_candidate = setsketch.estimate_jaccard(
            self.sketches[row],
            self.sizes[row],
            self.sketches[other_rows],
            self.sizes[other_rows],
            self._percent / 100,
        )
        return other_rows[is_candidate][
            np.argsort(-estimates[is_candidate], kind="stable")
        ]

    def are_linked(self, row: int, other: int) -> bool:
        overlap = len(
            np.intersect1d(self.elements[row], self.elements[other], assume_unique=True)
        )
        return 100 * overlap >= self._percent * (
            self.sizes[row] + self.sizes[other] - overlap
        )


def _compute_signatures(
    similarity: SimilarityConfig, portion: pa.RecordBatch
) -> Columns:
    shingle_sets = _ShingleSets(portion["text"], similarity)
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": shingle_sets.words.digests(),
        "bands": build_list_column(
            shingle_sets.bands.ravel(), np.arange(len(portion) + 1) * similarity.bands
        ),
    }


def _link_tiles(
    similarity: SimilarityConfig, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a spanning forest connecting each probe to all matches in its tile, with fewer links than the tile has rows."""
    for batch in align_chunks_by_key(portions, "tile"):
        shingle_sets = _ShingleSets(batch["text"], similarity)
        bounds = find_run_boundaries(batch["tile"].to_numpy())
        components = np.array(batch["component"])
        is_probe = np.array(batch["is_probe"])
        links = []
        for start, end in zip(bounds, bounds[1:]):
            rows = np.arange(start, end)
            tile_components = components[start:end]
            for row in rows[is_probe[rows]]:
                unchecked_rows = rows[
                    (tile_components != components[row])
                    & ((rows > row) | ~is_probe[start:end])
                ]
                for other in shingle_sets.candidates(row, unchecked_rows):
                    if components[other] != components[row] and shingle_sets.are_linked(
                        row, other
                    ):
                        tile_components[tile_components == components[other]] = (
                            components[row]
                        )
                        links.append((row, other))
        one, other = batch["doc_id"].to_numpy()[
            np.array(links, np.int64).reshape(-1, 2).T
        ]
        yield {"one": one, "other": other}


def _reduce_to_stars(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        np.stack([links["one"], links["other"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return {"one": nodes, "other": nodes[roots]}
