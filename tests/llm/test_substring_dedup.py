import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from statmill.llm import anchors, suffix_runs
from statmill.llm.exchange import Grid, serialize_messages
from statmill.llm.substring_dedup import SuffixSort, remove_repeated_passages
from tests.llm.corpora import (
    make_corpus,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import session_settings


def brute_force_dedup(rows, window_size):
    ranked = [
        (2**63 if row[0] is None else row[0], row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for offset in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[offset : offset + window_size], rank)
    for rank, doc_id, data in ranked:
        removal_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1):
            if min_rank_by_window[data[offset : offset + window_size]] < rank:
                removal_mask[offset : offset + window_size] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def collect_deduplicated(documents, **options):
    rows = remove_repeated_passages(documents, **options).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def repetitive_rows():
    rng = random.Random(1)
    passage = random_text(1, 40)
    original = random_text(2, 300)
    rows = [
        (n, f"{random_text(n, n % 30)} {passage[n % 7 :]} {random_text(-n, 9)}")
        for n in range(10, 70)
    ]
    rows += [(100 + n, replace_random_words(original, n, n)) for n in range(20)]
    rows += [(200 + n, "".join(rng.choices("ab", [9, 1], k=400))) for n in range(20)]
    rows += [
        (300, "\0" * 49),
        (301, "\0" * 50),
        (302, "\0" * 120),
        (303, "xy" * 70),
        (304, "yx" * 25),
    ]
    rows += [
        (400, passage[:49]),
        (401, passage[:50]),
        (5, original[:25]),
        (6, original[25:50]),
    ]
    rows += [
        (500, random_text(50, 30)),
        (500, random_text(50, 30) + "!"),
        (501, random_text(51, 90_000)),
    ]
    return [
        *rows,
        (502, random_text(51, 90_000)[7:]),
        *edge_case_rows(),
        (None, original),
    ]


@pytest.mark.parametrize(
    "min_bytes, max_anchor_count", [(50, 2048), (50, 3), (8, 2048), (21, 1)]
)
def test_dedup_matches_brute_force(spark, min_bytes, max_anchor_count):
    rows = repetitive_rows()
    documents = with_clashing_columns(make_corpus(spark, rows))
    results = collect_deduplicated(
        documents, min_bytes=min_bytes, max_anchor_count=max_anchor_count
    )
    assert results == sort_rows(brute_force_dedup(rows, min_bytes))


@pytest.mark.parametrize("max_fan_out, max_anchor_count", [(2, 3), (3, 2048)])
def test_dedup_with_limited_fan_out_matches_brute_force(
    spark, max_fan_out, max_anchor_count
):
    rows = [*repetitive_rows(), (600, random_text(60, 60_000))]
    assert sum(len(row[1] or "") for row in rows) > 4 * 256 * 1024
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        results = collect_deduplicated(
            make_corpus(spark, rows),
            max_anchor_count=max_anchor_count,
            max_fan_out=max_fan_out,
        )
    assert results == sort_rows(brute_force_dedup(rows, 50))


def test_dedup_does_not_reshuffle_stored_texts_or_leak_tables(spark, capsys):
    tables = spark.catalog.listTables()
    remove_repeated_passages(make_corpus(spark, repetitive_rows())).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange ") == plan.count("Exchange hashpartitioning(receiver") == 1
    )
    assert spark.catalog.listTables() == tables


def test_shuffle_size_per_shard_stays_bounded_as_shard_count_grows():
    texts = [random_text(n, 500).encode() for n in range(300)]
    rows = pa.table({"doc_id": range(300), "text": texts, "shard": [77] * 300})

    def measure_shuffle_size(n_shards):
        sorter = SuffixSort(50, Grid.holding(n_shards, 256), 2048)
        counts = sorter.count_anchors(rows)
        shards, hashes, *_ = sorter.counts.receive(counts)
        shared_anchors = serialize_messages(
            [(77, [shards, hashes, np.zeros(len(hashes), bool)])]
        )
        runs = sorter.make_runs(rows, shared_anchors)
        return np.array([len(counts), counts.nbytes, len(runs), runs.nbytes])

    for n_shards in (7_680, 262_144, 26_214_400):
        assert (measure_shuffle_size(n_shards) <= 2 * measure_shuffle_size(128)).all()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")], [(1, "z" * 300)]])
def test_tables_without_duplicates_are_unchanged(spark, rows):
    assert collect_deduplicated(make_corpus(spark, rows)) == sort_rows(
        brute_force_dedup(rows, 50)
    )


def test_skips_sort_for_long_text_with_only_internal_repeats(spark, monkeypatch):
    def fail_on_merge(*_):
        raise AssertionError("A run was merged")

    monkeypatch.setattr(suffix_runs, "merge_runs", fail_on_merge)
    text = "so on " * 1_000_000
    assert collect_deduplicated(make_corpus(spark, [(1, text)])) == [
        (1, len(text), [], text.encode())
    ]


@pytest.mark.parametrize("n_runs", [1, 2, 7, 16])
def test_front_coded_runs_merge_in_sorted_order_with_correct_prefix_lengths(n_runs):
    rng = np.random.default_rng(n_runs)
    runs = [
        rng.integers(0, 2, (rng.integers(0, 60), 9), np.uint8) for _ in range(n_runs)
    ]
    runs = [run[suffix_runs.argsort_rows(run)] for run in runs]
    encoded_runs = [suffix_runs.front_code(run, np.full(len(run), 9)) for run in runs]
    prefix_lengths, tails = map(np.concatenate, zip(*encoded_runs))
    strings = suffix_runs.front_decode(
        prefix_lengths, tails, np.full(len(prefix_lengths), 9), 9
    )
    assert (strings == np.concatenate(runs)).all() and tails.size < strings.size

    bounds = np.cumsum([0, *map(len, runs)]).tolist()
    order, merged_prefix_lengths = suffix_runs.merge_runs(
        strings, prefix_lengths, bounds
    )
    assert strings[order].tolist() == sorted(strings.tolist())
    assert (
        merged_prefix_lengths.tolist()
        == suffix_runs.common_prefix_lengths(strings[order]).tolist()
    )


def test_every_window_has_one_anchor_and_anchors_are_sparse():
    data = np.frombuffer(random_text(3, 40_000).encode(), np.uint8)
    offsets = np.array([0, 10, 10, 70_000, len(data)])
    segments = anchors.find_segments(data, offsets, 50)
    window_starts = [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 49)
    ]
    assert segments.as_windows().first.tolist() == window_starts
    assert len(segments.anchor) < len(data) / 12
