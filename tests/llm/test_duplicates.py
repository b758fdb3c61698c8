"""Repeated passages, near duplicates and their parts against brute force."""

import random

import numpy as np
import pytest

from loanstar.llm import components
from loanstar.llm.components import connected_components, smallest_reachable
from loanstar.llm.near_duplicates import LIKELY_MARGIN, agreement, band_keys, confirmed_forest, find_near_duplicates, signatures
from loanstar.llm.repeats import remove_repeats, suffix_orders


def _without_repeats(docs, length):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                gone[start : start + length] = True
            seen.add(window)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc_id] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), runs)
    return out


def test_suffix_orders_sort_rows_from_every_column():
    rng = np.random.default_rng(1)
    for _ in range(20):
        table = rng.integers(1, 3, (rng.integers(1, 9), 12)).astype(np.uint16)
        for column, order, common in suffix_orders(table, 3):
            rows = [table[i, column:].tolist() for i in order]
            assert rows == sorted(rows)
            for before, row, n in zip(rows, rows[1:], common[1:]):
                assert before[:n] == row[:n] and before[n : n + 1] != row[n : n + 1] or n == len(row)


@pytest.mark.parametrize("group_segments", [20_000, 3, 0])
def test_repeats_match_brute_force(spark, made_up_documents, group_segments):
    got = remove_repeats(spark.createDataFrame(made_up_documents, "doc_id long, text string"), 100, group_segments).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), r.n_removed, r.n_spans) for r in got} == _without_repeats(made_up_documents, 100)


def test_repeats_keep_other_columns_and_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten " * 4
    rows = [(1, passage, 5, "a"), (1, passage, 5, "a"), (None, passage, None, "b"), (2, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, places string")
    got = sorted((r.doc_id or 99, r.places, r.n_removed > 0) for r in remove_repeats(docs).collect())
    assert [g for g in got if g[0] == 1] == [(1, "a", True)] * 2  # the loop repeats itself; the twin row is no earlier document
    assert (99, "b", True) in got and (2, None, False) in got
    assert remove_repeats(docs.limit(0)).count() == 0


def _components(docs, percent):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = {d: shingles(t) for d, t in docs}, {d: d for d, _ in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                p, q = find(a), find(b)
                root[max(p, q)] = min(p, q)
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def test_near_duplicates_match_brute_force(spark, made_up_documents):
    docs = spark.createDataFrame(made_up_documents, "doc_id long, text string")
    for percent in (80, 85):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(docs, percent).collect()}
        assert got == _components(made_up_documents, percent)


def _numbered(words):
    return " ".join(f"w{w}" for w in words)


def test_pairs_just_above_the_threshold_are_found(spark):
    """Pairs of made-up texts of 304 words, of which 24 at the end differ: 276 of 324 shingles are common."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1000):
        words = rng.integers(0, 1 << 40, 328)
        rows += [(2 * i, _numbered(words[:304])), (2 * i + 1, _numbered([*words[:280], *words[304:]]))]
    got = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).where("doc_id != component_id").collect()
    assert all(r.component_id == r.doc_id - 1 for r in got)
    assert len(got) >= 995


def test_pages_of_one_template_are_told_apart_by_signature():
    """Made-up shingle sets that share half of all shingles with each other rarely look alike enough for a full comparison."""
    rng = np.random.default_rng(6)
    template = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    pages = [np.concatenate([template, rng.integers(0, 1 << 63, 100, dtype=np.uint64)]) for _ in range(500)]
    signature = signatures(np.concatenate(pages), np.arange(0, 300 * 501, 300))
    alike = agreement(signature, np.full(500, 300), 85)
    assert (alike >= 0.85 - LIKELY_MARGIN).mean() < 0.002
    meet = np.mean([keys == keys[:, None] for keys in band_keys(signature).T])  # half to the power of eight, and each page with itself
    assert meet < 0.02


def test_near_duplicates_with_odd_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string").selectExpr("*", "1 as cluster", "2 as bands")
    got = sorted(((r.doc_id or 99), r.component_id, r.kept) for r in find_near_duplicates(docs).collect())
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (99, None, True)]
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(30)]
    hub = [(500, i) for i in range(501, 560)]
    rng.shuffle(chain)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*chain, *hub, (7, 7), (600, 600)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 500 for i in range(501, 560)}}


def test_components_of_a_small_table_take_few_tasks_whatever_the_number_of_partitions(spark):
    """Every task writes files for its shuffle, even if it has no rows."""
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    context = spark.sparkContext
    links = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long").repartition(20)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        context.setJobGroup("components", "components of a chain")
        assert {r.component for r in connected_components(links).collect()} == {0}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    assert 0 < sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info) < 1000


def test_components_of_random_links_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 50)
    rng = np.random.default_rng(4)
    links = rng.integers(0, 400, (300, 2))
    least = np.arange(400)
    for _ in range(400):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    expected = {i: int(c) for i, c in enumerate(least) if i != c}
    assert dict(zip(*(x.tolist() for x in smallest_reachable(*links.T)))) == expected
    rows = spark.createDataFrame(links.tolist(), "a long, b long").repartition(7)
    found = connected_components(rows).collect()
    assert len(found) == len(expected)
    assert {r.node: r.component for r in found} == expected


def test_similar_sets_are_compared_though_their_signatures_differ_much():
    signature = np.zeros((2, 64), np.uint8)
    signature[1, :26] = 1
    same = np.arange(100, dtype=np.uint64)
    assert confirmed_forest([1, 2], signature, [same, same], 85) == [(1, 2)]
