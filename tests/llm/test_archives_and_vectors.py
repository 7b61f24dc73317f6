"""Archives and vector search on small rows made up for the tests, and the corpus pipeline."""

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchscope.llm import nearest, warc
from pitchscope.llm.storage import new_folder


def test_archives_round_trip(spark):
    rows = [(3, "http://a/ü b", "<p>same</p>"), (1, None, "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b", None),
            (5, "http://c", ""), (None, "http://d", "ünique"), (7, "http://e", "x\r\n\r\n" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_folder(spark, "warc-test")
    paths = warc.write_archives(pages, folder + "/a")
    got = warc.read_archives(warc.normalise_archives(paths, folder + "/b")).collect()
    kinds = sorted(((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got), key=str)
    assert kinds == sorted([(1, 11, "response", None), (1, 11, "revisit", 1), (3, 11, "revisit", 1), (2, 0, "response", None),
                            (5, 0, "revisit", 2), (None, 7, "response", None), (7, 1_000_000, "response", None)], key=str)
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(pages.limit(0), folder + "/c"), folder + "/d")).isEmpty()


def test_a_damaged_payload_is_noticed(spark, tmp_path):
    # The payload is changed on purpose, behind headers that state the old one.
    raw = warc.record("1", None, b"as it was", None, "1970-01-01T00:00:00Z").replace(b"as it was", b"as it is!")
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(raw))
    warc.normalise(str(tmp_path / "in.warc.gz"), str(tmp_path / "out.warc.gz"))
    with pytest.raises(Exception, match="not the one that was written"):
        warc.read_archives(spark.createDataFrame([(str(tmp_path / "out.warc.gz"),)], "path string")).collect()


def test_a_single_stream_becomes_one_member_per_record(tmp_path):
    raw = [warc.record(str(k), None, b"text %d" % k, None, "1970-01-01T00:00:00Z") for k in range(5)]
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(b"".join(raw[:3])) + gzip.compress(b"".join(raw[3:])))
    target = tmp_path / "out.warc.gz"
    assert warc.normalise(str(tmp_path / "in.warc.gz"), str(target)) == 5
    data = target.read_bytes()
    places = [line.split() for line in (tmp_path / "out.warc.gz.idx").read_text().splitlines()]
    assert [gzip.decompress(data[int(o):int(o) + int(n)]) for o, n, *_ in places] == raw


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(6)
    points = (draw.normal(size=(40, 32))[draw.integers(0, 40, 3000)] + 0.4 * draw.normal(size=(3000, 32))).astype(np.float32)
    points[2999] = points[0]
    rows = [(k, v.tolist()) for k, v in enumerate(points)]
    unfit = [(5000, None), (5100, [0.0] * 32), (5200, [float("nan")] * 32), (5300, [None] * 32), (5400, [1.0]), (None, [1.0] * 32)]
    vectors = spark.createDataFrame(rows + unfit, "vec_id long, embedding array<float>")
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    assert sorted(found) == list(range(0, 3000, 100))
    for query, near in found.items():
        distance = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        assert len(near) == 10 and all(abs(distance[i] - s) < 1e-9 for i, s in near)
        hits += len({i for i, _ in near} & set(np.lexsort([np.arange(3000), distance])[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found) and found[0][0] == (2999, 0.0)
    assert nearest.nearest_vectors(vectors.limit(0), vectors).isEmpty()


def test_one_document_of_a_group_stays_whatever_its_ids(spark):
    text = lambda word, end: " ".join(f"{word}{k}" for k in range(60)) + " " + end
    rows = [(None, text("a", "x")), (None, text("a", "y")), (None, text("a", "y")), (3, text("b", "x")), (3, text("b", "y")), (4, text("b", "z")),
            (None, text("c", "x")), (5, text("c", "y")), (6, ""), (7, None), (None, text("d", "x"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    got = sorted(((r["doc_id"] or 0, (r["text"] or "-")[0]) for r in left if r["text"] != ""))
    assert got == [(0, "a"), (0, "d"), (3, "b"), (5, "c"), (7, "-")] and len(left) == 6


def test_stages_keep_columns_of_any_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = ["_id", "_of", "_text", "_lang", "_toxic", "toxic", "key", "size", "copies", "a.b"]
    odd = docs.limit(3).selectExpr("null doc_id", "null text", *(f"null {c}" for c in docs.columns[2:]))
    docs = docs.unionByName(odd).unionByName(docs.limit(20)).select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns, stage_name
        rows = left.collect()
        assert len(rows) > 0.5 * docs.count() and all(r[n] == (None if r["doc_id"] is None else f"{n}{r['doc_id']}") for r in rows for n in names), stage_name
    assert corpus_pipeline.pack_sequences(spark, docs, root).select("doc_id", "piece").count() >= docs.count()


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root).checkpoint()
        assert after.columns == docs.columns, name
        docs = after
    assert 0.6 * before < docs.count() < 1.3 * before
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() > 0.6 * before
    nothing = docs.limit(0)
    assert all(stage(spark, nothing, root).isEmpty() for _, stage in corpus_pipeline.STAGES)
