"""Archives, mixing, sharding and vector links."""

import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanstar.llm.archives import chunked, dechunked, digest, read_archives, whole_records, write_archives
from loanstar.llm import jobs
from loanstar.llm.jobs import source_targets
from loanstar.llm.mixing import mix_sources, mixed_rows, split_quotas
from loanstar.llm.shards import shuffle_into_shards, write_shards
from loanstar.llm.vector_join import link_vectors


def test_chunked_framing_round_trip():
    for payload in (b"", b"x", b"WARC/1.1\r\n" * 3000, bytes(range(256)) * 200, b"a" * 8184 + b"WARC/1.1"):
        body = chunked(payload)
        assert dechunked(body) == payload and b"WARC/1.1" not in body


def _made_up_record(version, kind, number, block, length=None, extra=b""):
    head = b"WARC/%s\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\n%sContent-Length: %d" % (version, kind, number, extra, len(block) if length is None else length)
    return head + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("compressed", [True, False])
def test_archives_of_other_tools_give_every_record(spark, tmp_path, compressed):
    """Invented archives: both versions, openings within payloads, a record that is too short and one with a wrong length."""
    http = b"Content-Type: application/http\r\n"
    inner = b"see WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.0WARC/1.0"
    page = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n0\r\n\r\n"
    records = [
        _made_up_record(b"1.0", b"warcinfo", 1, b"software: made up"),
        _made_up_record(b"1.0", b"response", 2, page, extra=http),
        _made_up_record(b"1.1", b"resource", 3, inner),
        _made_up_record(b"1.1", b"resource", 4, b"too long a length", length=40),
        _made_up_record(b"1.0", b"resource", 5, b""),
        _made_up_record(b"1.0", b"resource", 6, b"cut off", length=5000),
    ]
    (tmp_path / "in").mkdir()
    name = "a.warc.gz" if compressed else "a.warc"
    data = b"".join(records)
    (tmp_path / "in" / name).write_bytes(gzip.compress(data) if compressed else data)
    (tmp_path / "in" / f"b{name}").write_bytes(gzip.compress(records[0]) if compressed else records[0])
    got = sorted((r.record_id, r.record_type, r.payload and bytes(r.payload), r.complete) for r in read_archives(spark, str(tmp_path / "in")).collect())
    assert [g[:2] + g[3:] for g in got] == [
        ("<urn:x:1>", "warcinfo", True),
        ("<urn:x:1>", "warcinfo", True),
        ("<urn:x:2>", "response", True),
        ("<urn:x:3>", "resource", True),
        ("<urn:x:4>", "resource", False),
        ("<urn:x:5>", "resource", True),
        ("<urn:x:6>", "resource", False),
    ]
    assert (got[2][2], got[3][2]) == (b"hello", inner)


def test_records_without_headers_are_given_back():
    assert list(whole_records(iter([b"", b"1\r\nno end", b"0 of headers"]))) == [b"1\r\nno end", b"0 of headers"]
    assert list(whole_records(iter([]))) == []


def test_archives_round_trip(spark, tmp_path):
    big = "".join(random.Random(1).choice("abcdefgh <>\r\n") for _ in range(200_000)) + "é"
    rows = [(1, "http://a/WARC/1.1", big), (2, "http://b/\r\nx", "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n"), (3, None, "same"), (7, "u", "same"), (5, "v", "same")]
    rows += [(8, "w", None), (9, "w", ""), (None, "n", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "crawl"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "crawl")).collect()}
    assert len(got) == len(rows) and all(r.complete for r in got.values())
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), digest(payload))
        assert got[page_id].payload in (payload, None)
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {3: 7, 5: 7, 8: 9}


def test_quotas_are_split_exactly():
    quotas = np.array([5, 0, 1000, 37])
    dealt = split_quotas(quotas, 7, np.random.default_rng(0))
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 1


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", None, "c"]), rng.randint(0, 40)) for i in range(6000)] + [(9000, "b", 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = {r.source: r for r in source_targets(docs).collect()}
    assert abs(sum(t.target for t in targets.values()) - 1.5 * sum(r[2] for r in rows)) < 1
    assert all(t.target <= 2 * t.size + 1e-6 for t in targets.values())
    planned = mix_sources(docs, source_targets(docs), F.col("size"), shards=5)
    mixed = planned.withColumn("taken", F.size("draws") * F.col("size"))
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    assert all(abs(taken[s] - t.target) <= 20 for s, t in targets.items())
    assert mixed.where("taken > 2 * size").count() == 0
    assert sorted(map(str, planned.collect())) == sorted(map(str, mix_sources(docs, source_targets(docs), F.col("size"), shards=5).collect()))
    assert mixed_rows(planned).count() == planned.agg(F.sum(F.size("draws"))).first()[0]
    assert mix_sources(docs.limit(0), source_targets(docs.limit(0)), F.col("size")).count() == 0


def _mix_by_hand(sizes, target):
    """Least distance to ``target`` of whole passes and one subset more, over all subsets."""
    total = sum(sizes)
    rest = target - target // total * total
    sums = {0}
    for size in sizes:
        sums |= {s + size for s in sums}
    return min(abs(rest - s) for s in sums)


def test_small_sources_come_near_their_targets_too(spark):
    rng = random.Random(8)
    rows = [(i, str(i % 12), int(2 ** rng.uniform(0, 12))) for i in range(140)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = {r.source: r for r in source_targets(docs).collect()}
    mixed = mix_sources(docs, source_targets(docs), F.col("size")).withColumn("taken", F.size("draws") * F.col("size"))
    for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.collect_list("size").alias("sizes")).collect():
        target = targets[r.source].target
        assert abs(r.taken - target) <= _mix_by_hand(r.sizes, target) + 0.04 * sum(r.sizes)


def test_taken_words_are_those_of_the_mixed_texts(spark, tmp_path, monkeypatch):
    rows = [(i % 290, "w " * (i % 13), "abc"[i % 3]) for i in range(300)] + [(None, None, None), (None, "x y", None), (999, "long" * 200_000, "a")]
    clashing = ("row", "size", "doc", "shard", "draws", "position", "target")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.withColumns({name: F.lit("own") for name in clashing}).write.parquet(str(tmp_path / "documents.parquet"))
    mixes = []
    monkeypatch.setattr(jobs, "mixed_rows", lambda planned: mixes.append(mixed_rows(planned)) or mixes[-1])
    got = jobs.mix_documents(spark, str(tmp_path)).collect()
    drawn = mixes[0].collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((d or -1, len((t or "").split())) for d, t, _ in rows)
    assert sum(r.taken for r in got) == sum(len((r.doc.text or "").split()) for r in drawn) and sum(len(r.shards) for r in got) == len(drawn)
    assert all(r.taken == r.size * len(r.shards) for r in got) and any(not r.shards for r in got)


def test_shards_are_equal_and_shuffled(spark, tmp_path):
    rows = [(i, None if i % 9 == 0 else i % 4, "old") for i in range(1003)] + [(5, 1, "old")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, v int, slot string")
    dealt = shuffle_into_shards(docs, 8, seed=3, row_bytes=200_000)
    got = dealt.collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(by_shard) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert {len(s) for s in by_shard.values()} <= {125, 126}
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert sorted(map(str, got)) == sorted(map(str, dealt.collect()))
    write_shards(dealt, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert shuffle_into_shards(docs.limit(0), 8).count() == 0


def test_documents_are_written_to_their_shards(spark, tmp_path, monkeypatch):
    rows = [(i, None if i == 3 else f"text {i} é", "en", "s") for i in range(50)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(jobs, "new_output_dir", lambda spark, name: str(tmp_path / name))
    got = {r.doc_id: r for r in jobs.shard_documents(spark, str(tmp_path), 4).collect()}
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((r.doc_id, r.text, r.lang, r.source) for r in written if r.text) == [r for r in rows if r[1]]
    assert {r.doc_id: (r.shard, r.slot) for r in written} == {d: (r.shard, r.slot) for d, r in got.items()}
    assert all(got[d].size == len((text or "").encode()) + 1 for d, text, *_ in rows)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[rng.integers(60)] + rng.normal(size=16) * 0.1 * rng.integers(0, 3)).tolist(), int(rng.integers(2))) for i in range(900)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, rows[0][1], None), (1005, [1.0, 2.0], 1), (1006, [], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    root, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    unit = np.array([r[1] for r in rows[:900]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1))):
        if rows[i][2] == rows[j][2]:
            links[i] += 1
            links[j] += 1
            p, q = find(i), find(j)
            root[max(p, q)] = min(p, q)
    assert got == {v: (links[v], find(v), find(v) == v) for v in root}
