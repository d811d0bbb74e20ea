"""Ingest from archives the test builds in memory.

All filings, company ids and amounts below are made up for the test.
"""

import datetime
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import extract
from ledgerloom.plans import ingest
from ledgerloom.plans.ingest import open_delivery
from ledgerloom.sources.archives import archive_manifest, archive_scan
from ledgerloom.sources.mapping import compile_mapping, mapping_check

ROOT = "/feed/Bilans_Donnees_Saisies/flux"

MAPPING = [("DI", 1, "DI"), ("FL", 3, "FJ"), ("FR", 1, "FR"), ("EE", 1, "EE"),
           ("AB", 1, "AB"), ("AC", 2, "AB")]


def filing_xml(siren="000000007", date="20231231", pages=None, bilans=1, extra_identity=""):
    pages = pages if pages is not None else {
        "01": ['<liasse code="AB" m1="5000"/>'],
        "02": ['<liasse code="DI" m1="400"/>', '<liasse code="EE" m1="745000"/>'],
        "03": ['<liasse code="FJ" m1="10" m3="1000000"/>', '<liasse code="YP" m1="1"/>'],
    }
    ident = ""
    if siren is not None:
        ident += f"<siren>{siren}</siren>"
    if date is not None:
        ident += f"<date_cloture_exercice>{date}</date_cloture_exercice>"
    ident += "<code_type_bilan>C</code_type_bilan><code_motif/>" + extra_identity
    body = "".join(f'<page numero="{n}">{"".join(lines)}</page>' for n, lines in pages.items())
    one = f"<bilan><identite>{ident}</identite><detail>{body}</detail></bilan>"
    return ('<?xml version="1.0" encoding="UTF-8"?><bilans>' + one * bilans + "</bilans>").encode()


def zip_of(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def inner(name, xml_name, data):
    return (name, zip_of([(xml_name, data)]))


GOOD = filing_xml()


def build_archives(spark):
    main = zip_of([
        inner("f01.zip", "f01.xml", GOOD),
        inner("f02.zip", "f02.xml", filing_xml(pages={"02": ['<liasse code="DI" m1="0"/>']})),
        inner("f03.zip", "f03.xml", filing_xml(pages={"02": ['<liasse code="DI" m2="9"/>']})),
        inner("f04.zip", "f04.xml", filing_xml(pages={"03": ['<liasse code="FJ" m3="5"/>']})),
        inner("f05.zip", "f05.xml", filing_xml(pages={"02": ['<liasse code="DI" m1="12,5"/>']})),
        inner("f06.zip", "f06.xml", filing_xml(pages={"01": [], "02": ['<liasse code="DI" m1="1"/>']})),
        inner("f07.zip", "f07.xml", filing_xml(siren=None)),
        inner("f08.zip", "f08.xml", filing_xml(date="2023-12-31")),
        inner("f09.zip", "f09.xml", filing_xml(pages={"03": ['<liasse code="FJ" m3="1"/>',
                                                             '<liasse code="FJ" m3="2"/>']})),
        inner("f10.zip", "f10.xml", GOOD[:120]),
        ("f11.zip", b"this is not a zip"),
        ("direct.xml", GOOD),
        ("f12.zip", zip_of([("deep.zip", zip_of([("deep.xml", GOOD)]))])),
        inner("f13.zip", "F13.XML", GOOD),
        inner("f14.zip", "f14.xml", filing_xml(siren="8", pages={"02": ['<liasse code="DI" m1="3"/>']},
                                               bilans=2)),
        inner("f15.zip", "f15.xml", filing_xml(pages={"01": ['<liasse code="AB" m1="1"/>'],
                                                     "04": ['<liasse code="J0" m1="1"/>']})),
        inner("same_a.zip", "bilan.xml", filing_xml(siren="000000011")),
        inner("same_b.zip", "bilan.xml", filing_xml(siren="000000012")),
        ("notes.txt", b"delivery notes"),
    ])
    redelivery = zip_of([inner("f01.zip", "f01.xml", GOOD)])
    stray = zip_of([inner("s1.zip", "s1.xml", filing_xml(siren=None))])
    when = datetime.datetime(2024, 9, 13)
    rows = [(f"{ROOT}/2024/09/main.zip", when, len(main), main),
            (f"{ROOT}/2024/10/redelivery.zip", when, len(redelivery), redelivery),
            (f"{ROOT}/2024/10/cut.zip", when, 11, b"PK\x03\x04broken"),
            ("/feed/Bilans_Donnees_Saisies/stray.zip", when, len(stray), stray),
            (f"{ROOT}/2024/10/readme.txt", when, 3, b"abc")]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length long, content binary")


@pytest.fixture(scope="module")
def delivery(spark):
    mapping_df = spark.createDataFrame(MAPPING, "key string, col_number int, starting_from string")
    return open_delivery(build_archives(spark), compile_mapping(mapping_df))


def by_member(df, *cols):
    return {(r["archive_path"].rsplit("/", 1)[1], r["member"]): tuple(r[c] for c in cols)
            for r in df.collect()}


def test_rejects_have_one_reason_each(delivery):
    got = {(r["archive_path"].rsplit("/", 1)[1], r["member"], r["reason"])
           for r in ingest.rejected_filings(delivery).collect()}
    assert got == {
        ("main.zip", "f05.zip/f05.xml", "bad_amount"),
        ("main.zip", "f06.zip/f06.xml", "empty_page"),
        ("main.zip", "f07.zip/f07.xml", "no_siren"),
        ("main.zip", "f08.zip/f08.xml", "bad_date"),
        ("main.zip", "f09.zip/f09.xml", "duplicate_code"),
        ("main.zip", "f10.zip/f10.xml", "bad_xml"),
        ("main.zip", "f11.zip", "bad_inner_zip"),
        ("cut.zip", None, "bad_archive"),
        ("stray.zip", None, "bad_path"),
    }


def test_ingested_filings(delivery):
    wide = ingest.ingest_filings(delivery)
    got = by_member(wide, "c_fl", "c_di", "c_ac", "c_fr", "delivery_year", "delivery_month")
    assert set(got) == {("main.zip", "f01.zip/f01.xml"), ("main.zip", "f04.zip/f04.xml"),
                        ("main.zip", "f14.zip/f14.xml"), ("main.zip", "same_a.zip/bilan.xml"),
                        ("main.zip", "same_b.zip/bilan.xml"),
                        ("redelivery.zip", "f01.zip/f01.xml")}
    assert got[("main.zip", "f01.zip/f01.xml")] == (1000000.0, 400.0, 0.0, None, "2024", "09")
    assert got[("main.zip", "f04.zip/f04.xml")][1] is None
    assert wide.filter(F.col("member") == "f14.zip/f14.xml").count() == 2
    assert wide.select("filing_id").distinct().count() == wide.count()
    identity = {r["member"]: (r["siren"], r["code_motif"]) for r in wide.collect()}
    assert identity["f14.zip/f14.xml"] == ("8", None)


def test_zero_result_filings(delivery):
    got = set(by_member(ingest.zero_result_filings(delivery)))
    assert got == {("main.zip", "f02.zip/f02.xml"), ("main.zip", "f03.zip/f03.xml")}


def test_members_and_manifest(delivery):
    members = by_member(delivery.members.filter("error is null"), "is_filing")
    assert members[("main.zip", "f13.zip/F13.XML")] == (False,)
    assert members[("main.zip", "f12.zip/deep.zip")] == (False,)
    assert ("main.zip", "direct.xml") not in members
    manifest = {r["path"].rsplit("/", 1)[1]: r for r in
                archive_manifest(delivery.items).collect()}
    assert "readme.txt" not in manifest
    main = manifest["main.zip"]
    assert (main.readable, main.n_inner_zips, main.n_top_other) == (True, 17, 2)
    assert (main.n_members, main.n_filings) == (16, 14)
    assert manifest["cut.zip"].readable is False and manifest["cut.zip"].n_members == 0


def test_scan_reads_delivery_folders(delivery):
    scan = {r["path"].rsplit("/", 1)[1]: r for r in
            archive_scan(delivery.outer).collect()}
    assert (scan["main.zip"].delivery_year, scan["main.zip"].delivery_month) == ("2024", "09")
    assert scan["stray.zip"].delivery_year is None
    assert scan["cut.zip"].readable is False


def test_parse_keeps_single_children_and_blank_tags(delivery):
    rows = ingest.parsed_filings(delivery).filter(F.col("member") == "f14.zip/f14.xml").collect()
    assert sorted(r.bilan_index for r in rows) == [1, 2]
    assert all(len(r.pages) == 1 and len(r.pages[0].lines) == 1 for r in rows)
    assert rows[0].identite["code_motif"] is None


def damaged_zip():
    """A zip made up for the test whose second entry's data is broken."""
    data = zip_of([("a.xml", GOOD), ("b.xml", b"<bilans>unreadable</bilans>"), ("c.xml", GOOD)])
    return data.replace(b"unreadable", b"UNREADABLE", 1)


def test_only_damaged_and_malformed_documents_are_rejected(spark):
    outer = zip_of([("mixed.zip", damaged_zip()), inner("junk.zip", "junk.xml", GOOD + b"trailing"),
                    inner("two.zip", "two.xml", GOOD + b"<bilans/>"), inner("none.zip", "none.xml", b"")])
    rows = [(f"{ROOT}/2024/09/made_up.zip", datetime.datetime(2024, 9, 13), len(outer), outer)]
    archives = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    opened = open_delivery(archives, compile_mapping(
        spark.createDataFrame(MAPPING, "key string, col_number int, starting_from string")))
    rejected = {(r.member, r.reason) for r in ingest.rejected_filings(opened).collect()}
    assert rejected == {(m, "bad_xml") for m in ("mixed.zip/b.xml", "junk.zip/junk.xml", "two.zip/two.xml",
                                                 "none.zip/none.xml")}
    assert {r.member for r in ingest.ingest_filings(opened).collect()} == {"mixed.zip/a.xml", "mixed.zip/c.xml"}


def test_cells_need_a_line(spark, delivery):
    no_line = ingest.parsed_filings(delivery).withColumn("pages", F.filter("pages", lambda p: F.lit(False)))
    assert extract.filing_cells(no_line, delivery.mapping).count() == 0


def test_page_filter(delivery):
    kept = by_member(extract.accounts_page_filter(ingest.parsed_filings(delivery)), "pages", "kept")
    assert kept[("main.zip", "f15.zip/f15.xml")] == (["01", "04"], False)
    assert kept[("main.zip", "f03.zip/f03.xml")] == (["02"], True)


def test_duplicate_and_redelivered_members(delivery):
    dup = ingest.duplicate_member_names(delivery.members).collect()
    assert [(r.entry, r.n) for r in dup] == [("bilan.xml", 2)]
    again = by_member(ingest.redelivered_filings(delivery.members), "n_archives", "first_archive")
    assert again[("redelivery.zip", "f01.zip/f01.xml")][0] == 2
    assert again[("main.zip", "f01.zip/f01.xml")][1].endswith("main.zip")


def test_both_cell_forms_agree(delivery):
    cells = extract.filing_cells(ingest.parsed_filings(delivery), delivery.mapping)
    lines = extract.filing_lines(ingest.parsed_filings(delivery))
    usable = cells.select(*extract.FILING_KEY).distinct()
    mapping_df = delivery.items.sparkSession.createDataFrame(
        list(delivery.mapping.cells), "key string, col_number int, starting_from string")
    long_form = extract.mapping_join(lines.join(usable, extract.FILING_KEY, "left_semi"), mapping_df)
    wide = extract.filing_pivot(long_form, delivery.mapping.keys)
    from_cells = extract.filing_pivot(cells, delivery.mapping.keys)
    cols = extract.FILING_KEY + delivery.mapping.keys
    assert sorted(wide.select(*cols).collect()) == sorted(from_cells.select(*cols).collect())


def test_company_trace(delivery):
    got = ingest.company_trace(delivery, ["000000011", "000000012"]).collect()
    assert sorted(r.matched for r in got) == []
    traced = ingest.company_trace(delivery, ["f01"]).collect()
    assert {r.archive_path.rsplit("/", 1)[1] for r in traced} == {"main.zip", "redelivery.zip"}


def test_mapping_check_fails_fast(spark):
    bad = spark.createDataFrame([("FL", 3, "FJ"), ("FL", 1, "FL")],
                                "key string, col_number int, starting_from string")
    with pytest.raises(ValueError, match="twice"):
        mapping_check(bad)
    no_di = spark.createDataFrame([("FL", 3, "FJ")], "key string, col_number int, starting_from string")
    with pytest.raises(ValueError, match="DI"):
        mapping_check(no_di)


def test_filings_without_accounts_pages_are_never_rejected(spark):
    assets_only = {"01": ['<liasse code="AB" m1="5000"/>']}
    archive = zip_of([inner("f1.zip", "f1.xml", filing_xml(siren=None, pages=assets_only)),
                      inner("f2.zip", "f2.xml", filing_xml(siren=None))])
    rows = [(f"{ROOT}/2024/09/a.zip", datetime.datetime(2024, 9, 1), len(archive), archive)]
    archives = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    mapping = compile_mapping(spark.createDataFrame(MAPPING, "key string, col_number int, starting_from string"))
    rejects = ingest.rejected_filings(open_delivery(archives, mapping)).collect()
    assert [(r.member, r.reason) for r in rejects] == [("f2.zip/f2.xml", "no_siren")]
