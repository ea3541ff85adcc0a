from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def write_tables(spark, data_dir, rows, labels):
    with_clashing_columns(make_corpus(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_pipeline_applies_every_stage_and_packs_clean_documents(spark, data_dir):
    clean = [(n, random_text(n, 150), ("web", "books", None)[n % 3]) for n in range(90)]
    # Synthetic toxic documents, followed by one exact duplicate and one near-duplicate.
    toxic = [
        (100 + n, f"{random_text(100 + n, 40)} you stupid idiot", "web")
        for n in range(30)
    ]
    duplicates = [
        (200, clean[0][1].replace(" ", "  "), "web"),
        (201, replace_random_words(clean[1][1], 1, 1), "web"),
    ]
    labels = [(row[0], 0) for row in clean] + [(row[0], 1) for row in toxic[:25]]
    write_tables(spark, data_dir, clean + toxic + duplicates + edge_case_rows(), labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.columns == columns
        counts.append(Counter(row.doc_id for row in docs.collect()))
    removed_ids = [set(before - after) for before, after in zip(counts, counts[1:4])]
    assert removed_ids == [{row[0] for row in toxic}, {200, 9002, 9005}, {201}]
    assert set(counts[4].values()) == {1, 2}

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == counts[4]


def test_empty_tables_produce_no_sequences(spark, data_dir):
    write_tables(spark, data_dir, [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
