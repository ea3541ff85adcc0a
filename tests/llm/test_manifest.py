import pytest
from pyspark.sql import functions as F

from statmill.llm.manifest import (
    build_manifest,
    inclusion_proofs,
    proof_digest,
    verify_documents,
)
from tests.llm.corpora import sort_rows, edge_case_rows, with_clashing_columns
from tests.llm.merkle import (
    digest,
    build_manifest_entries,
    compute_root_from_proof,
    hash_leaf,
)

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
# Sizes at and around the powers of the fanouts. The last two names sort differently in UTF-16.
SOURCE_SIZES = {
    "a": 1,
    "b": 2,
    "B": 9,
    "c": 10,
    "": 16,
    "d": 17,
    "e": 82,
    "ｚ": 256,
    "😀": 273,
}


def table(spark, rows):
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMA).coalesce(3)
    )
    return documents_df.withColumns(
        {name: F.lit(0) for name in ("leaf", "tree", "root", "claim")}
    )


def edge_case_documents():
    return [
        (doc_id, source, None, len(text or ""), text)
        for doc_id, text, source in edge_case_rows()
    ]


def collect_proofs(manifest_df):
    rows = inclusion_proofs(manifest_df).collect()
    return sort_rows((*row[:-1], list(map(tuple, row.proof))) for row in rows)


@pytest.mark.parametrize("fanout, levels", [(16, 2), (16, 0), (3, 1)])
def test_proofs_match_reference_tree_in_every_partition(spark, fanout, levels):
    sizes = SOURCE_SIZES | {f"small{n}": 1 for n in range(9)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 89 % 701 - 9, source, "en", None, f"é{n}")
        for n, source in enumerate(sources)
    ]
    rows += edge_case_documents()
    manifest_df = build_manifest(
        table(spark, rows), fanout=fanout, partition_levels=levels
    )
    assert collect_proofs(manifest_df) == sort_rows(
        (*r[:2], *rest) for r, *rest in build_manifest_entries(rows, fanout)
    )
    assert manifest_df.agg(F.max(F.size("doc_ids"))).first()[0] == fanout**levels


def test_only_modified_and_unlisted_rows_fail_verification(
    spark, tmp_path, either_route
):
    rows = [(n, "web", "en", n, f"Text {n}") for n in range(20)] + edge_case_documents()
    rows += [(7, "web", "en", 7, "Another text under the same id")]
    build_manifest(table(spark, rows), fanout=3, partition_levels=1).write.parquet(
        f"{tmp_path}/m"
    )
    entries = {row: entry for row, *entry in build_manifest_entries(rows, 3)}
    modified_to_original = {
        (1, "web", "en", 1, "text 1"): rows[1],
        (2, "books", "en", 2, "Text 2"): rows[2],
        (9001, "web", None, 0, ""): (9001, "web", None, 0, None),
    }
    rows_to_verify = (
        rows + list(modified_to_original) + [(555, "web", "en", 1, "never listed")]
    )
    result_df = verify_documents(
        table(spark, rows_to_verify), spark.read.parquet(f"{tmp_path}/m")
    )

    root = entries[rows[0]][2]
    expected = [(row[0], hash_leaf(row), root, True) for row in rows] + [
        (555, None, None, False)
    ]
    for modified, original in modified_to_original.items():
        leaf, _, _, proof = entries[original]
        expected.append(
            (
                modified[0],
                leaf,
                compute_root_from_proof(hash_leaf(modified), proof),
                False,
            )
        )
    actual = result_df.select("doc_id", "leaf", "folded_root", "verified").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_single_document_has_leaf_as_root_and_empty_proof(spark):
    documents_df = table(spark, [(1, None, None, None, None)])
    result_df = verify_documents(documents_df, build_manifest(documents_df))
    leaf = digest("1:1----")
    actual = result_df.withColumn("proof", proof_digest(F.col("proof"))).collect()
    assert sort_rows(actual) == [(1, leaf, leaf, leaf, digest(), leaf, True)]


def test_verification_fails_against_empty_manifest(spark):
    manifest_df = build_manifest(table(spark, []))
    assert collect_proofs(manifest_df) == []
    result_df = verify_documents(table(spark, [(1, "web", "en", 1, "a")]), manifest_df)
    assert sort_rows(result_df.select("doc_id", "verified").collect()) == [(1, False)]
