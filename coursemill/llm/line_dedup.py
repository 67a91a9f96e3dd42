"""Remove exact and near-duplicate lines from a corpus by edit distance, using only Spark SQL.

Based on Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each line is split
into `max_edits + 1` segments, so a similar line must contain one of them unchanged at a nearby offset.
Each line is indexed by its segments, and probes the segments of lines of equal or slightly shorter length.

Lines that share a segment are similar only if their remainders are. Hot keys are therefore refined instead of compared
pairwise: the shared segment is removed, and the remainders are split and matched recursively. One link is enough to
remove a line, so variants of boilerplate such as a footer are first compared with only the earliest variant.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.corpus import (
    broadcast_if_small,
    broadcast_if_within_limit,
    select_texts,
)
from coursemill.llm.edit_distance import MAX_THRESHOLD, banded_distance
from coursemill.operators.joins import lookup
from coursemill.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_in_scope,
)

_LINE_KEY = ["doc_id", "line_no"]
# Up to this many lines per segment, comparing all pairs is cheaper than an extra pruning pass.
_SMALL_CROWD = 50


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Line similarity thresholds: one edit per `chars_per_edit` characters of the shorter line, up to `max_edits`.

    Segments shared by more than `max_lines_per_segment` lines are refined, which does not affect the result.
    """

    max_edits: int = 2
    chars_per_edit: int = 10
    max_lines_per_segment: int = 1_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits < self.chars_per_edit
            or self.max_edits > MAX_THRESHOLD
        ):
            raise ValueError(
                f"max_edits must be between 0 and {MAX_THRESHOLD}, and less than chars_per_edit"
            )

    def probes(self) -> list[tuple[int, int, int]]:
        """Return (extra length of the probing line, segment index, shift) tuples, with the line's own segments first.

        At least one segment has no more edits than segments before it, and likewise after it, which bounds the shift.
        """
        indices = range(self.max_edits + 1)
        probes = [
            (length_diff, n_before, shift)
            for length_diff in indices
            for n_before, n_after in zip(indices, reversed(indices))
            for shift in range(
                max(-n_before, length_diff - n_after),
                min(n_before, length_diff + n_after) + 1,
            )
        ]
        return sorted(probes, key=lambda probe: (probe[0], probe[2]) != (0, 0))


def deduplicate_lines(
    documents: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with its deduplicated `text`, original `n_lines` and counts of removed lines.

    A line is removed if an identical line (`n_exact`), or otherwise a similar one (`n_near`), occurs earlier in its
    document or in one with a lower id, even if that line is also removed. `removed_lines` lists 0-based line numbers.

    Lines are split on line feeds and compared in full, ignoring leading and trailing spaces, tabs and carriage
    returns. Blank lines are kept, and null text is one blank line. Rows with a null `doc_id` are dropped, duplicate
    ids keep the maximum text, and other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts(documents)
    removed = materialize_in_scope(
        texts.sparkSession,
        partial(_find_removed_lines, texts, similarity),
        "removed-lines",
    )
    (n_values,) = removed.agg(F.sum(F.size("removed") + 5)).first()
    annotated = texts.join(
        broadcast_if_within_limit(removed, n_values), "doc_id", "left"
    ).select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("removed", F.array()).alias("removed_lines"),
        F.coalesce("exact", F.lit(0)).alias("n_exact"),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    return annotated.select(
        "doc_id",
        F.array_join(
            F.transform(retained_line_nos, lambda number: F.col("lines")[number]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        "n_exact",
        (F.size("removed_lines") - F.col("n_exact")).alias("n_near"),
        "removed_lines",
    )


def find_line_links(
    documents: DataFrame, similarity: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return matching line pairs as `doc_id`, `line_no`, `earlier_doc_id`, `earlier_line_no` and `edits`.

    This is the similarity join behind `deduplicate_lines`. Exact duplicates link only to their first occurrence.
    First occurrences link to all earlier similar ones.
    """
    exact_duplicates, links = _find_duplicates_and_links(
        select_texts(documents), similarity, one_suffices=False
    )
    return exact_duplicates.withColumn("edits", F.lit(0)).unionByName(links.distinct())


def _find_removed_lines(
    texts: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    exact_duplicates, links = _find_duplicates_and_links(
        texts, similarity, one_suffices=True
    )
    duplicates = exact_duplicates.selectExpr(*_LINE_KEY, "true is_exact").union(
        links.selectExpr(*_LINE_KEY, "false").distinct()
    )
    return duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("removed"),
        F.count_if("is_exact").alias("exact"),
    )


def _find_duplicates_and_links(
    texts: DataFrame, similarity: LineSimilarityConfig, one_suffices: bool
) -> tuple[DataFrame, DataFrame]:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).withColumn(
        "length", F.length("line")
    )
    lines = lines.withColumns({"rest": F.col("line"), "family": F.lit(0).cast("long")})

    # Most lines have no match, so filter them out by hash to avoid shuffling their text.
    keys = F.array(*[probe["key"] for probe in _build_probes(similarity)])
    line_hashes = lines.select(
        *_LINE_KEY,
        F.when(
            F.col("length") > 0, F.unhex(F.substring(F.sha2("line", 256), 1, 32))
        ).alias("digest"),
        F.when(F.col("length") >= similarity.chars_per_edit, keys).alias("keys"),
    )
    line_hashes = materialize(line_hashes, "line-hashes").filter(
        F.col("digest").isNotNull()
    )
    exact_duplicates = broadcast_if_small(
        _find_exact_duplicates(line_hashes), "copied-lines"
    )
    shared_keys = _find_shared_keys(
        line_hashes.join(exact_duplicates, _LINE_KEY, "left_anti"), similarity
    )

    candidates = lines.join(
        broadcast_if_small(shared_keys, "shared-segments", F.size("shared_keys") + 4),
        _LINE_KEY,
    )
    entries = _explode_probes(materialize(candidates, "similar-lines"), similarity)
    entries = entries.filter(F.array_contains("shared_keys", F.col("key"))).drop(
        "shared_keys"
    )
    return exact_duplicates, _links(entries, similarity, one_suffices)


def _find_exact_duplicates(line_hashes: DataFrame) -> DataFrame:
    first_occurrences = line_hashes.groupBy("digest").agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("count")
    )
    duplicates = lookup(
        line_hashes, first_occurrences.filter("count > 1"), "digest", "inner"
    ).filter(F.struct(*_LINE_KEY) != F.col("first"))
    return duplicates.selectExpr(
        *_LINE_KEY, "first.doc_id earlier_doc_id", "first.line_no earlier_line_no"
    )


def _find_shared_keys(
    line_hashes: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return the lines on either side of a segment match, each with its matching join keys in `shared_keys`."""
    segments = line_hashes.select(
        *_LINE_KEY, F.explode(F.slice("keys", 1, similarity.max_edits + 1)).alias("key")
    )
    index = segments.groupBy("key").agg(
        F.count("*").alias("count"),
        *[F.first(name).alias(f"any_{name}") for name in _LINE_KEY],
    )
    probes = line_hashes.select(*_LINE_KEY, F.explode("keys").alias("key"))
    matches = lookup(probes, index, "key", "inner").filter(
        "count > 1 OR doc_id <> any_doc_id OR line_no <> any_line_no"
    )
    matched_lines = matches.selectExpr(
        "key", "stack(2, doc_id, line_no, any_doc_id, any_line_no) AS (doc_id, line_no)"
    )
    return (
        matched_lines.distinct()
        .groupBy(*_LINE_KEY)
        .agg(F.collect_list("key").alias("shared_keys"))
    )


def _build_probes(similarity: LineSimilarityConfig) -> list[Column]:
    """Build one struct per probe from the `rest` and `length` columns, with its join `key` and character range."""
    probes = []
    for length_diff, segment_index, shift in similarity.probes():
        indexed_length = F.col("length") - length_diff
        start, size = _segment_bounds(
            indexed_length, segment_index, similarity.max_edits + 1
        )
        key = F.xxhash64(
            "family",
            indexed_length,
            F.lit(segment_index),
            F.substr("rest", start + shift, size),
        )
        fields = {
            "key": key,
            "start": start + shift,
            "size": size,
            "surplus": length_diff,
            "is_own": length_diff == shift == 0,
        }
        probes.append(
            F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])
        )
    return probes


def _segment_bounds(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Return the 1-based start and the size of segment `number` out of `pieces` nearly equal segments."""
    start, end = (
        (length.cast("long") * boundary / pieces).cast("int")
        for boundary in (number, number + 1)
    )
    return start + 1, end - start


def _explode_probes(
    remainders: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    return remainders.select("*", F.inline(F.array(*_build_probes(similarity)))).drop(
        "family"
    )


def _links(
    entries: DataFrame, similarity: LineSimilarityConfig, one_suffices: bool
) -> DataFrame:
    """Iteratively split hot keys by re-indexing the remainders of their lines, then verify the candidate pairs.

    If `one_suffices`, each line needs only one link to an earlier line, so lines with a hot key are first compared
    with that key's earliest line. Matches are marked as linked and need not be compared with each other.
    """
    entries = entries.withColumn("is_linked", F.lit(False))
    ready_entries = []
    links = []
    while True:
        if one_suffices and (hot_keys := _find_hot_keys(entries, _SMALL_CROWD)):
            hot_entries = lookup(entries, hot_keys, "key", "left_semi")
            links.append(
                materialize(
                    _link_to_earliest(hot_entries, similarity), "links-to-earliest"
                )
            )
            linked_lines = (
                links[-1].select(*_LINE_KEY, F.lit(True).alias("has_link")).distinct()
            )
            entries = lookup(entries, linked_lines, _LINE_KEY).withColumn(
                "is_linked", F.coalesce("has_link", "is_linked")
            )
            entries = materialize(entries.drop("has_link"), "marked-segments")
        splittable = entries.filter(
            f"is_own AND NOT is_linked AND length - size > {similarity.max_edits}"
        )
        if not (
            keys_to_refine := _find_hot_keys(
                splittable, similarity.max_lines_per_segment
            )
        ):
            break
        ready_entries.append(lookup(entries, keys_to_refine, "key", "left_anti"))
        entries = _refine_segments(
            lookup(entries, keys_to_refine, "key", "left_semi"), similarity
        )
    return reduce(
        DataFrame.union,
        links,
        _verified(reduce(DataFrame.unionByName, ready_entries, entries), similarity),
    )


def _find_hot_keys(entries: DataFrame, limit: int) -> DataFrame | None:
    """Return the keys with more than `limit` entries, or None if there are none."""
    keys = entries.groupBy("key").count().filter(F.col("count") > limit).select("key")
    keys, metrics = materialize_and_measure(
        keys, "crowded-segments", count=F.count("*")
    )
    return keys if metrics["count"] else None


def _refine_segments(entries: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    remainders = entries.selectExpr(
        *_LINE_KEY,
        "line",
        "is_linked",
        "key family",
        "overlay(rest, '', start, size) rest",
        "length - size length",
        "surplus earlier_surplus",
        "is_own was_own",
    )
    entries = _explode_probes(remainders.distinct(), similarity).filter(
        "surplus = earlier_surplus"
    )
    entries = entries.withColumn("is_own", F.col("is_own") & F.col("was_own")).drop(
        "earlier_surplus", "was_own"
    )
    return materialize(entries, "refined-segments")


def _link_to_earliest(
    entries: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Compare each entry with only the earliest line that shares its key, and return the matches as links."""
    lines = entries.select("key", F.struct(*_LINE_KEY, "line").alias("one"))
    pairs = (
        lookup(lines, lines.groupBy("key").agg(F.min("one").alias("other")), "key")
        .drop("key")
        .distinct()
    )
    by_length = [
        F.struct(F.length(f"{side}.line").alias("length"), f"{side}.line")
        for side in ("one", "other")
    ]
    line_columns = {
        "shorter": F.least(*by_length)["line"],
        "longer": F.greatest(*by_length)["line"],
    }
    pairs = materialize(
        pairs.filter("one <> other").withColumns(line_columns), "pairs-with-earliest"
    )
    return _pairs_to_links(
        pairs.withColumn("length", F.length("shorter")).filter(_is_similar(similarity)),
        similarity,
    )


def _verified(entries: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return verified links, skipping pairs where both entries have `is_linked` set.

    Verification is part of the join condition, so rejected candidates are never emitted as rows.
    """
    line_key_expr = f"struct({', '.join(_LINE_KEY)})"
    index_side = entries.filter("is_own").selectExpr(
        "key segment",
        "is_linked",
        f"{line_key_expr} one",
        "line shorter",
        "length(line) length",
    )
    link_state_expr = (
        "explode(if(is_linked, array(false), array(false, true))) wants_linked"
    )
    probe_side = entries.selectExpr(
        "key", link_state_expr, "surplus", f"{line_key_expr} other", "line longer"
    )
    is_match = F.when(F.expr("surplus > 0 OR one < other"), _is_similar(similarity))
    return _pairs_to_links(
        probe_side.join(
            index_side, F.expr("key = segment AND wants_linked = is_linked") & is_match
        ),
        similarity,
    )


def _is_similar(similarity: LineSimilarityConfig) -> Column:
    """Check whether `shorter`, of `length` characters, is within the edit threshold of `longer`; null means no match."""
    shorter = F.col("shorter")
    longer = F.col("longer")
    max_edits = similarity.max_edits
    allowed_edits = F.least(
        F.floor(F.col("length") / similarity.chars_per_edit), F.lit(max_edits)
    )
    # An edit affects only one segment, so counting mismatches rejects most candidates far more cheaply than edit distance.
    mismatches = F.lit(0)
    n_segments = 4 * (max_edits + 1)
    for start, size in (
        _segment_bounds(F.col("length"), index, n_segments)
        for index in range(n_segments)
    ):
        search_window = F.substr(
            longer, F.greatest(start - max_edits, F.lit(1)), size + 2 * max_edits
        )
        mismatches += (~F.contains(search_window, F.substr(shorter, start, size))).cast(
            "int"
        )
    return F.when(
        mismatches <= allowed_edits,
        banded_distance(shorter, longer, max_edits) <= allowed_edits,
    )


def _pairs_to_links(pairs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    later = F.greatest("one", "other")
    earlier = F.least("one", "other")
    return pairs.select(
        *[later[name].alias(name) for name in _LINE_KEY],
        *[earlier[name].alias(f"earlier_{name}") for name in _LINE_KEY],
        banded_distance(F.col("shorter"), F.col("longer"), similarity.max_edits).alias(
            "edits"
        ),
    )
