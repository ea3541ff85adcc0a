"""Build a Merkle manifest of a dataset, with an inclusion proof for every document.

Each source's documents, in `doc_id` order, are the leaves of a tree in which every `fanout`
consecutive nodes are hashed into their parent. The sources' subroots form the root in the same way.
All hashes are SHA-256 in lowercase hex, and parents hash their children's concatenated hex digests.

Each aligned range of leaves forms a partition with its own subtree. Partitions then exchange roots
in a butterfly all-reduce: round r groups those whose indices differ only in digit r. A group holds
all children of one ancestor, so it can compute that ancestor's hash and each member's siblings
independently. After the last round, every partition has the root and its upper proof. No top-down
pass is needed, and no task gathers more than `fanout` partitions of a source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.arrays import bind
from statmill.llm.corpus import document_id
from statmill.operators.joins import broadcast_if_small, lookup_join
from statmill.operators.ordering import with_global_row_number
from statmill.storage.scratch import Materializer, materialize, scratch_steps

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level: the concatenated sibling hashes before and after the node.
_PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    prefixes = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":")) for text in texts
    ]
    parts = (
        part
        for prefix, text in zip(prefixes, texts)
        for part in (F.nvl(prefix, F.lit("-")), text)
    )
    return _hash(F.concat_ws("", *parts))


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = 16,
    partition_levels: int = 2,
) -> DataFrame:
    """Materialize a manifest with one row per partition of `fanout ** partition_levels` documents.

    Each row has the partition's `doc_ids`, the `levels` of its subtree from the leaves up, the
    `proof` from that subtree to the `root`, and its source's `subroot`. Partition size does not
    affect any hash.

    Null sources and IDs sort first, and sources are ordered by their UTF-8 bytes. Rows with
    duplicate IDs each get a leaf, ordered by hash. Null and empty fields hash differently, texts of
    any length are hashed before any shuffle, and other columns are ignored. Empty input returns no
    rows.
    """
    if fanout < 2 or partition_levels < 0:
        raise ValueError(
            "A tree needs a fanout of at least 2, and no negative number of levels"
        )
    # Wrap the source in a struct, which is never null, to get a null-safe join and grouping key.
    tree_key = F.struct(F.col("source").cast("string").alias("source")).alias("tree")
    leaves = documents.select(
        tree_key, document_id().alias("doc_id"), leaf_hash(fields).alias("leaf")
    )
    with scratch_steps(documents.sparkSession) as store:
        partitions = store(
            _build_partition_subtrees(store(leaves), fanout, partition_levels, store)
        )
        partition_roots = partitions.withColumn("node", F.element_at("levels", -1)[0])
        partition_proofs = store(_butterfly_all_reduce(partition_roots, fanout, store))

        subroots = partition_proofs.filter("number = 0").select("tree", "node")
        sources = with_global_row_number(subroots, ["tree.source"], "number")
        sources = sources.withColumn("number", F.col("number") - 1)
        subroot_proofs = _butterfly_all_reduce(
            store(sources.withColumn("tree", F.lit(0))), fanout, store
        )
        subroot_proofs = subroot_proofs.select(
            "number", F.col("node").alias("root"), F.col("proof").alias("above")
        )
        source_proofs = store(
            sources.join(subroot_proofs, "number").select("tree", "root", "above")
        )

        proofs = lookup_join(partition_proofs, source_proofs, ["tree"])
        return materialize(
            partitions.join(proofs, ["tree", "number"]).select(
                "tree.source",
                F.col("number").alias("partition"),
                F.lit(fanout).alias("fanout"),
                "doc_ids",
                "levels",
                F.concat("proof", "above").alias("proof"),
                F.col("node").alias("subroot"),
                "root",
            )
        )


def inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """Return doc_id, source, leaf, subroot, root and full `proof` per leaf, without a shuffle."""
    leaves = manifest.select("*", F.posexplode("doc_ids").alias("slot", "doc_id"))
    return leaves.select("doc_id", "source", *_entry())


def verify_documents(
    documents: DataFrame, manifest: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Verify each row against a manifest using only its own inclusion proof.

    Returns each row's doc_id; its leaf, subroot, root and proof from the manifest; the
    `folded_root` recomputed from its current contents; and whether that equals the root
    (`verified`). A row is matched to the first leaf with the same hash, falling back to the first
    with the same ID. For unmatched rows, all columns except doc_id and `verified` are null.
    Duplicate rows are preserved, and only hashes are shuffled.
    """
    partition_key = F.struct("source", "partition").alias("home")
    leaves = manifest.select(
        partition_key,
        F.posexplode(F.arrays_zip("doc_ids", F.col("levels")[0].alias("leaf"))),
    ).select(F.struct("home", F.col("pos").alias("slot")).alias("place"), "col.*")
    by_leaf = leaves.groupBy(F.col("leaf").alias("claim")).agg(
        F.min("place").alias("equal")
    )
    by_id = leaves.groupBy(F.col("doc_ids").alias("doc_id")).agg(
        F.min("place").alias("named")
    )

    doc_hashes = documents.select(
        document_id().alias("doc_id"), leaf_hash(fields).alias("claim")
    )
    doc_hashes = doc_hashes.groupBy("doc_id", "claim").agg(F.count("*").alias("copies"))
    locations = doc_hashes.join(by_leaf, "claim", "left").join(by_id, "doc_id", "left")
    locations = locations.withColumn("place", F.coalesce("equal", "named"))
    # Use a sort-merge join to distribute verification by partition, even for a small manifest.
    entries = locations.select("doc_id", "claim", "copies", "place.*").join(
        manifest.drop("doc_ids").withColumn("home", partition_key).hint("merge"),
        "home",
        "left",
    )
    computed_roots = entries.select("doc_id", "claim", "copies", *_entry()).withColumn(
        "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
    )
    exploded = computed_roots.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return exploded.drop("claim", "copies", "copy").withColumn("verified", verified)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _hash(F.concat(step["before"], node, step["after"])),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all of a proof's siblings, level by level and from left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return _hash(F.array_join(steps, ""))


def _build_partition_subtrees(
    leaves: DataFrame, fanout: int, n_levels: int, store: Materializer
) -> DataFrame:
    """Split each source's ordered leaves into aligned partitions and build a subtree for each."""
    ordered = with_global_row_number(leaves, ["tree.source", "doc_id", "leaf"])
    source_ranges = ordered.groupBy("tree").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    partition_idx = F.expr(f"(position - first) div {fanout**n_levels}").alias("number")
    members = F.sort_array(F.collect_list(F.struct("position", "doc_id", "leaf")))
    partitions = ordered.join(broadcast_if_small(store(source_ranges)), "tree").groupBy(
        "tree", "n", partition_idx
    )

    def add_level(levels: Column, span: Column) -> Column:
        # Add a level while the whole source has multiple nodes, even if this partition has one.
        extended = F.array_append(
            levels, _parent_hashes(F.element_at(levels, -1), fanout)
        )
        return F.when(F.col("n") > span, extended).otherwise(levels)

    spans = F.lit([fanout**level for level in range(n_levels)]).cast("array<bigint>")
    initial_levels = F.array(F.col("members.leaf")).cast("array<array<string>>")
    return partitions.agg(members.alias("members")).select(
        "tree",
        "number",
        F.col("members.doc_id").alias("doc_ids"),
        F.aggregate(spans, initial_levels, add_level).alias("levels"),
    )


def _butterfly_all_reduce(
    members: DataFrame, fanout: int, store: Materializer
) -> DataFrame:
    """Return each member with its tree's root as `node` and its inclusion `proof`.

    Input rows are (tree, zero-based number, node). A tree's last subtree may have too few members
    to supply one to every group in a later round, so groups are padded with placeholder rows that
    carry the ancestor hash and a null proof.
    """
    sizes = store(members.groupBy("tree").agg(F.count("*").alias("size")))
    max_size = sizes.agg(F.max("size")).first()[0] or 0
    initial = members.select(
        "tree", "number", "node", F.array().cast(_PROOF_TYPE).alias("proof")
    )
    members = initial.join(broadcast_if_small(sizes), "tree")
    stride = 1
    while stride < max_size:
        members = _run_exchange_round(members, stride, fanout)
        stride *= fanout
    return members.filter(F.isnotnull("proof")).drop("size")


def _run_exchange_round(members: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly round among members `stride` apart. Fully reduced trees are unchanged."""
    base_idx = F.expr(f"number - number div {stride} % {fanout} * {stride}").alias(
        "lead"
    )
    group_members = F.sort_array(
        F.collect_list(F.struct("number", "node", "proof"))
    ).alias("seated")
    groups = members.groupBy("tree", "size", base_idx).agg(group_members)
    nodes = F.col("seated.node")
    slot = F.col("seat")
    needs_reduce = F.col("size") > stride
    ancestor = F.when(needs_reduce, _hash(F.array_join(nodes, ""))).otherwise(nodes[0])
    n_slots = F.when(F.col("size") > stride * fanout, fanout).otherwise(
        F.size("seated")
    )
    proof = F.get("seated", slot)["proof"]
    next_proof = F.when(
        needs_reduce, F.array_append(proof, _proof_step(nodes, slot))
    ).otherwise(proof)
    slots = groups.withColumn("node", ancestor).withColumn(
        "seat", F.explode(F.sequence(F.lit(0), n_slots - 1))
    )
    member_idx = (F.col("lead") + slot.cast("bigint") * stride).alias("number")
    return slots.select("tree", "size", member_idx, "node", next_proof.alias("proof"))


def _entry() -> list[Column]:
    """Return the leaf, subroot, root and full proof columns for a `slot` in a manifest row."""
    fanout, levels = F.col("fanout"), F.col("levels")

    def build_step(nodes: Column, level: Column) -> Column:
        index = F.floor(F.col("slot") / F.pow(fanout, level)).cast("int")
        return _proof_step(
            F.slice(nodes, index - index % fanout + 1, fanout), index % fanout
        )

    # The last level is the partition's own root, whose siblings are in the upper proof.
    lower_proof = F.slice(F.transform(levels, build_step), 1, F.array_size(levels) - 1)
    leaf = F.get(levels[0], F.col("slot"))
    proof = F.concat(lower_proof, "proof")
    return [leaf.alias("leaf"), F.col("subroot"), F.col("root"), proof.alias("proof")]


def _proof_step(siblings: Column, index: Column) -> Column:
    sides = {
        "before": F.slice(siblings, 1, index),
        "after": F.slice(siblings, index + 2, F.size(siblings)),
    }
    return F.struct(
        *(F.array_join(nodes, "").alias(side) for side, nodes in sides.items())
    )


def _parent_hashes(level: Column, fanout: int) -> Column:
    def hash_children(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fanout))
        return F.transform(
            starts, lambda i: _hash(F.array_join(F.slice(nodes, i, fanout), ""))
        )

    return bind(level, hash_children)


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)
