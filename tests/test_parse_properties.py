"""XML parsing on random documents made up for the test.

Whitespace between elements, attribute order, the number of pages and lines
and which slots are present all vary; the long line table must give back
exactly the lines the document was written from.
"""

import io
import random
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.operators.extract import filing_lines
from ledgerloom.plans.ingest import open_delivery, parsed_filings
from ledgerloom.sources.mapping import CodeMapping

MAPPING = CodeMapping((("DI", 1, "DI"), ("FL", 3, "FJ")))

line = st.tuples(st.sampled_from(["DI", "FJ", "AB", "YP"]),
                 st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=4, max_size=4))
page = st.tuples(st.sampled_from(["01", "02", "03", "04"]), st.lists(line, min_size=1, max_size=4))
document = st.tuples(st.lists(page, min_size=1, max_size=3), st.randoms(use_true_random=False))


def render(pages, rng):
    def gap():
        return rng.choice(["", "\n", "  ", "\n\t "])

    out = ['<?xml version="1.0" encoding="UTF-8"?>', gap(), "<bilans>", gap(), "<bilan>", gap(),
           "<identite><siren>000000001</siren><date_cloture_exercice>20231231"
           "</date_cloture_exercice></identite>", gap(), "<detail>"]
    for numero, lines in pages:
        out += [gap(), f'<page numero="{numero}">']
        for code, slots in lines:
            attrs = [f'code="{code}"'] + [f'm{i + 1}="{v}"' for i, v in enumerate(slots)
                                          if v is not None]
            rng.shuffle(attrs)
            out += [gap(), "<liasse " + " ".join(attrs) + "/>"]
        out += [gap(), "</page>"]
    out += [gap(), "</detail>", gap(), "</bilan>", gap(), "</bilans>"]
    return "".join(out).encode()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(document, min_size=1, max_size=4))
def test_lines_come_back_in_order(spark, docs):
    outer = io.BytesIO()
    with zipfile.ZipFile(outer, "w") as z:
        for i, (pages, rng) in enumerate(docs):
            inner = io.BytesIO()
            with zipfile.ZipFile(inner, "w") as iz:
                iz.writestr(f"d{i}.xml", render(pages, rng))
            z.writestr(f"d{i}.zip", inner.getvalue())
    data = outer.getvalue()
    archives = spark.createDataFrame(
        [("/x/Bilans_Donnees_Saisies/flux/2024/01/a.zip", None, len(data), data)],
        "path string, modification_time timestamp, length long, content binary")
    d = open_delivery(archives, MAPPING)
    got = {}
    for r in filing_lines(parsed_filings(d)).collect():
        got.setdefault(r["member"], []).append(
            (r["line_no"], r["page"], r["code"], r["m1"], r["m2"], r["m3"], r["m4"]))
    for i, (pages, _) in enumerate(docs):
        want, n = [], 0
        for numero, lines in pages:
            for code, slots in lines:
                n += 1
                want.append((n, numero, code, *[0.0 if v is None else float(v) for v in slots]))
        assert sorted(got[f"d{i}.zip/d{i}.xml"]) == want
