"""Classifiers by held-out accuracy, and operators with stated results, on small inputs."""

import gzip
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerloom.llm import embeddings, jobs
from ledgerloom.llm.embeddings import near_duplicate_vectors
from ledgerloom.llm.language import fit_languages, predict_language
from ledgerloom.llm.licenses import TEXTS, known_digests, scan_licenses
from ledgerloom.llm.quality import fit_quality, judge_quality
from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_blocks import text_blocks
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.llm.web_archive import derive_records, digest, write_warc
from ledgerloom.workspace import fresh_dir


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.toxicity_scores(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.98


def test_toxicity_of_terms_that_matter_only_together(spark):
    # Made-up texts, toxic if they hold exactly one of two words; neither tells anything alone.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(3000):
        one, other = (bool(x) for x in rng.integers(0, 2, 2))
        noise = [f"w{n}" for n in rng.integers(0, 300, 30)]
        rows.append((i, " ".join(noise + ["alpha"] * one + ["beta"] * other), int(one != other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_toxicity(docs.where("doc_id >= 2000"), fit_toxicity(docs, docs.where("doc_id < 2000")))
    assert scored.where("(score >= 0.5) = (label = 1)").count() > 980


def test_many_short_texts_are_counted_in_bounded_blocks():
    blocks = list(text_blocks(pa.array(["ab"] * 1234), block_texts=500))
    assert [(b.first, len(b.bounds) - 1) for b in blocks] == [(0, 500), (500, 500), (1000, 234)]


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.predicted_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_agrees_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("good").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_classifiers_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "en"), (3, "12 .", "s", None), (None, "abc", None, "en")],
                                 "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).where("score < 0.3").count() == 4
    assert judge_quality(docs, fit_quality(docs, labels)).where("good").count() == 4
    got = {r.doc_id: r.lang_pred for r in predict_language(docs, fit_languages(docs)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", None: "en"}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 64))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    for i in range(60):  # invented near copies around a few vectors, across the threshold
        rows.append((100 + i, (base[i % 5] + rng.standard_normal(64) * 0.02 * (i % 12)).tolist(), (i % 5) % 2))
    odd = [(200, None, 0), (201, [0.0] * 64, 0), (202, [None] * 64, 0), (203, [float("nan")] * 64, 0),
           (204, base[0].tolist(), None), (205, base[0].tolist(), 0), (206, [], 1)]
    links = {i: set() for i, _, _ in rows + odd}
    usable = [*rows, odd[5]]
    for i, v, a in usable:
        for j, w, b in usable:
            if i < j and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    got = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    assert set(map(tuple, got.collect())) == {(i, len(links[i]), group[i], group[i] == i) for i in links}


def test_copies_of_a_vector_stay_rows_of_their_own(spark, monkeypatch):
    longest = []

    def watched(rows, name):
        rows = stored(rows, name)
        lists = [f.name for f in rows.schema if f.dataType.typeName() == "array"]
        longest.extend(rows.agg(*(F.max(F.size(c)) for c in lists)).first() if lists else [])
        return rows

    monkeypatch.setattr(embeddings, "stored", watched)
    vectors = spark.range(500).selectExpr("id + 7 as vec_id", "array(1d, 2d, if(id = 3, 3.001d, 3d)) embedding", "0 label")
    got = near_duplicate_vectors(vectors).collect()
    assert sorted(map(tuple, got)) == [(i, 499, 7, i == 7) for i in range(7, 507)]
    assert max(longest) == 3


def test_licenses_by_text_and_line(spark):
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Somebody\n\nreleased under the mit licence"), (2, "prose\nLicensed under CC-BY-NC 4.0\nmore"),
        (3, None), (4, ""), (5, "released under no licence"), (1, "prose")], "doc_id long, text string")
    got = sorted((r.doc_id, r.license_id, tuple(r.notices), r.n_notice_lines)
                 for r in scan_licenses(docs, known_digests(spark)).collect() if r.doc_id != 1)
    assert got == [(2, None, ("CC-BY-NC-4.0",), 1), (3, None, (), 0), (4, None, (), 0), (5, None, (), 0)]
    whole = scan_licenses(docs, known_digests(spark)).where("doc_id = 1")
    assert sorted(str(r.license_id) for r in whole.collect()) == ["MIT", "None"]


def test_full_licenses_and_copyright_lines_that_say_more(spark):
    # Copyright holders are made up for the test.
    texts = {p.stem: p.read_text(encoding="utf-8") for p in TEXTS.glob("*.txt")}
    holder = "Copyright (c) 2024, Acme Inc. All rights reserved.\n\n"
    whole = [(name, texts[name]) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")]
    whole += [(name, head + holder + texts[name]) for name, head in (
        ("BSD-2-Clause", ""), ("BSD-3-Clause", ""), ("BSD-3-Clause", "BSD 3-Clause License\n\n"))]
    whole.append(("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]))
    docs = spark.createDataFrame(list(enumerate(t for _, t in whole)), "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in scan_licenses(docs, known_digests(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(whole)}
    lines = ["Copyright 2024 Acme. All rights reserved.", "(c) 2024 Acme Inc. Licensed under the MIT License.",
             "Copyright 2024 Acme", "© Acme. All rights reserved. Released under the MIT License."]
    docs = spark.createDataFrame([(i, "prose\n" + line) for i, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.notices for r in scan_licenses(docs, known_digests(spark)).collect()}
    assert got == {0: ["proprietary"], 1: ["MIT"], 2: [], 3: ["MIT"]}


def test_web_records_refer_to_their_response(spark):
    page = ("<html lang='en'><head><title>A &amp; B</title><script>var x = '<p>';</script></head>"
            "<body><p>One</p><!-- no --><p>Two <b>bold</b></p><a href='/next'>on</a></body></html>")
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nContent-Type: text/html", page, None),
            (None, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, record_date string, "
                                            "http_headers string, payload string, payload_digest string")
    records = derive_records(responses).cache()
    text = records.where("record_type = 'conversion' and refers_to is not null").first()
    assert text.block == "One\nTwo bold\non" and text.source_digest == digest(page.encode())
    facts = records.where("record_type = 'metadata' and refers_to = '<urn:uuid:1>'").first().block
    assert "title: A & B\r\n" in facts and "outlink: /next\r\n" in facts and "content-type: text/html\r\n" in facts
    assert records.count() == 4
    path = fresh_dir(spark, "warc")
    write_warc(records.coalesce(1), path)
    local = path.removeprefix("file:")
    name = next(n for n in os.listdir(local) if n.endswith(".gz"))
    data = gzip.open(f"{local}/{name}").read()
    seen = 0
    while data:  # each record's length leads to the next
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1])
        assert head.startswith(b"WARC/1.1") and rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == 4
