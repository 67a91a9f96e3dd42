"""A Merkle manifest of a corpus: one root that commits to every document, and an inclusion proof for each.

Documents are grouped, by language by default, and each group has a tree with leaves in ascending `doc_id` order. Their
roots, the *subroots*, form the leaves of a top-level tree, sorted bytewise by group with nulls first.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.merkle import (
    TreeShape,
    build_trees,
    digest,
    compute_root_from_proof,
    with_proofs,
)
from coursemill.operators.joins import lookup
from coursemill.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class Manifest:
    """A manifest with one row per document in `leaves`, and each partition's upper proof levels in `partitions`.

    Full proofs are many times larger, so they are assembled on demand.
    """

    leaves: DataFrame
    partitions: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        return self.partitions.agg(F.max("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each `doc_id` with its `leaf`, `subroot`, `root` and leaf-to-root inclusion `proof`."""
        return with_proofs(self.leaves, self.partitions, self.shape).select(
            *_PROOF_COLUMNS
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Return `proofs` with the root recomputed from each document (`folded_root`) and a `verified` flag.

        Missing documents have a null `folded_root`, and documents absent from the manifest have only their id.
        Both fail verification. An id with multiple rows is verified only if all of them match the manifest.
        """
        input_leaves = _leaves(documents, self.fields).groupBy("doc_id")
        input_leaves = input_leaves.agg(
            F.min("leaf").alias("lowest"), F.max("leaf").alias("highest")
        )
        leaf_to_verify = F.when(
            F.col("lowest") == F.col("leaf"), F.col("highest")
        ).otherwise(F.col("lowest"))
        joined = self.leaves.join(input_leaves, "doc_id", "full_outer").select(
            *self.leaves.columns, leaf_to_verify.alias("offered")
        )
        joined = materialize(joined, "offered-leaves")

        manifest_rows = with_proofs(
            joined.filter("leaf IS NOT NULL"), self.partitions, self.shape
        )
        manifest_rows = manifest_rows.select(
            *_PROOF_COLUMNS,
            compute_root_from_proof(F.col("offered"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        results = manifest_rows.unionByName(
            joined.filter("leaf IS NULL").select("doc_id"), allowMissingColumns=True
        )
        return results.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. Metadata is written last, so a partial write cannot be read."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.partitions.write.parquet(f"{folder}/partitions")
        metadata = json.dumps({"fields": list(self.fields), **asdict(self.shape)})
        self.leaves.sparkSession.range(0, 1, 1, 1).select(F.lit(metadata)).write.text(
            f"{folder}/description"
        )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over the `fields` of all documents. Texts are read once and never shuffled.

    Null and empty values hash differently in every field, and null is a valid group. Texts are hashed in full, and
    identical texts are distinguished by id. Rows with a null `doc_id` are dropped, duplicate ids keep the maximum
    leaf, and other columns are ignored. Empty input produces an empty manifest.
    """
    # Wrap the group in a struct to make the join key null-safe.
    leaves = _leaves(
        documents, fields, F.struct(F.col(group_by).alias("group")).alias("tree")
    )
    leaves = (
        leaves.groupBy("doc_id")
        .agg(F.max(F.struct("leaf", "tree")).alias("row"))
        .select("doc_id", "row.*")
    )
    indexed_leaves, partitions = build_trees(leaves, ["doc_id"], shape)

    subroots = partitions.filter("partition = 0").selectExpr(
        "0 AS tree", "tree AS subtree", "root AS leaf"
    )
    top_proofs = with_proofs(*build_trees(subroots, ["subtree"], shape), shape)
    top_proofs = top_proofs.selectExpr(
        "subtree AS tree", "leaf AS subroot", "root", "proof AS top_proof"
    )
    partitions = lookup(partitions.drop("root"), top_proofs, "tree", "inner")
    partitions = partitions.withColumn("proof", F.concat("proof", "top_proof")).drop(
        "top_proof"
    )
    return Manifest(indexed_leaves, partitions, fields, shape)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a manifest written by `Manifest.write`."""
    metadata = json.loads(spark.read.text(f"{folder}/description").first()[0])
    leaves, partitions = (
        spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "partitions")
    )
    return Manifest(leaves, partitions, metadata.pop("fields"), TreeShape(**metadata))


def proof_digest(proof: Column) -> Column:
    """Return the digest of all siblings in a proof, level by level and from left to right."""
    return digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        )
    )


def _leaves(
    documents: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Hash each document's fields in order, encoding null as `-` and other values as `<UTF-8 byte length>:<value>`."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    leaf = digest(F.concat(*map(encode_field, fields))).alias("leaf")
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), leaf, *extra_columns
    )
