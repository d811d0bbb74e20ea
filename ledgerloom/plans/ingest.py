"""Ingest: delivery archives to wide filings ready for staging, plus the quarantine.

Every job here reads archives through one linear chain, with no union and
no join, so each archive is read and unpacked once per job:

    archives -> open outer zip -> spread inner zips (the only exchange)
             -> open inner zips -> parse filing documents -> one row per filing
             -> checks and reasons -> mapped cells

:func:`checked_items` is that chain: one row per archive header, per
second-level member that is not a filing document, per malformed document,
and per filing of a well-formed document, each with its reject ``reason``
(NULL when usable).  Filings without a liabilities or income-statement page,
or whose net result is 0, are dropped without being rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.extract import (
    FILING_KEY,
    with_cells,
    has_account_page,
    identity_column,
    net_result_filter,
    reject_reason,
    with_lines,
)
from ledgerloom.sources.archives import (
    ARCHIVE,
    DELIVERY_ANCHOR,
    MEMBER,
    archive_items,
    delivery_folder,
    outer_entries,
    zip_archives,
)
from ledgerloom.operators.amounts import quoted
from ledgerloom.sources.mapping import CodeMapping
from ledgerloom.sources.staging import IDENTITY_TAGS
from ledgerloom.sources.xml import DEFAULT_SLOTS, FILING_COLUMNS, parse_items
from ledgerloom.workspace import fresh_dir

# The net-result cell: a filing whose net result is exactly 0 is dropped.
NET_RESULT = "DI"


@dataclass
class Delivery:
    """The frames of one ingest, built lazily from the archives.

    ``outer``: archive headers and outer entries; ``items``: headers and
    second-level members; ``documents``: items with filing documents parsed.
    """

    archives: DataFrame
    outer: DataFrame
    items: DataFrame
    documents: DataFrame
    mapping: CodeMapping | None
    anchor: str = DELIVERY_ANCHOR

    @property
    def members(self) -> DataFrame:
        return self.items.filter(F.col("level") == MEMBER)


def open_delivery(archives: DataFrame, mapping: CodeMapping | None = None,
                  anchor: str = DELIVERY_ANCHOR, spread: bool = True) -> Delivery:
    """Open archives; only checks and mapped cells need a ``mapping``."""
    archives = zip_archives(archives)
    outer = outer_entries(archives)
    items = archive_items(outer, spread)
    documents = parse_items(items, mapping.n_slots if mapping else DEFAULT_SLOTS)
    return Delivery(archives, outer, items, documents, mapping, anchor)


def good_path(anchor: str, path: Column | str = "archive_path") -> Column:
    """The archive path has the delivery year and month folders."""
    return (delivery_folder(path, 2, anchor).isNotNull()
            & delivery_folder(path, 3, anchor).isNotNull())


def parsed_filings(d: Delivery) -> DataFrame:
    """One row per filing of every well-formed document (the parse result)."""
    return d.documents.filter(F.col("bilan_index").isNotNull()).select(*FILING_COLUMNS)


def checked_items(d: Delivery) -> DataFrame:
    """Every item of the chain with its reject ``reason``, or NULL when usable.

    Archive level: 'bad_archive', else 'bad_path'; items of a bad-path
    archive get no reason of their own.  Member level: 'bad_inner_zip',
    'bad_xml'.  Filing level: see :func:`reject_reason`; filings without an
    accounts page are dropped first and get no reason.
    """
    is_filing_row = F.col("bilan_index").isNotNull()
    good = good_path(d.anchor)
    prepared = with_lines(d.documents, d.mapping)
    reason = (F.when((F.col("level") == ARCHIVE) & F.col("error").isNotNull(), F.col("error"))
              .when(F.col("level") == ARCHIVE, F.when(~good, F.lit("bad_path")))
              .when(~good, F.lit(None).cast("string"))
              .when(F.col("error").isNotNull(), F.col("error"))
              .when(F.col("is_filing") & ~F.col("well_formed"), F.lit("bad_xml"))
              .when(is_filing_row & has_account_page(), reject_reason(d.mapping)))
    return prepared.withColumn("reason", reason)


def rejected_filings(d: Delivery) -> DataFrame:
    """Quarantine list: archive_path, member, bilan_index, siren, reason.

    Archive-level rows have NULL member and bilan_index; an unreadable inner
    zip is listed under its own name; a malformed document has a NULL
    bilan_index.  ``siren`` is the filing's identity text, or NULL.
    """
    rejects = checked_items(d).filter(F.col("reason").isNotNull())
    return rejects.select(
        "archive_path",
        F.when(F.col("level") == MEMBER, F.col("member")).alias("member"),
        "bilan_index",
        identity_column("siren").alias("siren"),
        "reason")


def _usable(d: Delivery) -> DataFrame:
    checked = checked_items(d).filter(F.col("bilan_index").isNotNull()
                                      & F.col("reason").isNull() & good_path(d.anchor)
                                      & has_account_page())
    return with_cells(checked, d.mapping)


def zero_result_filings(d: Delivery) -> DataFrame:
    """Usable filings with an accounts page dropped because their net result is 0."""
    return (_usable(d).filter(F.col(NET_RESULT) == 0.0)
            .select(*FILING_KEY, identity_column("siren").alias("siren"),
                    identity_column("date_cloture_exercice").alias("date_cloture_exercice")))


def ingested_filing_id(archive_path: Column, member: Column, bilan_index: Column) -> Column:
    """A stable id for an ingested filing, in [2**62, 2**63).

    Derived from the filing's lineage, so a rerun or a recomputed task gives
    the same id; the range keeps it apart from small sequential staging ids.
    """
    h = F.xxhash64(archive_path, member, bilan_index)
    return h.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))


def ingest_filings(d: Delivery) -> DataFrame:
    """Wide filings in the staging layout: id, identity, ``c_<code>`` amounts, lineage, delivery.

    A filing without a net-result line is kept; one whose net result is 0
    (including a net-result line lacking its slot) is dropped.
    """
    usable = net_result_filter(_usable(d), NET_RESULT)
    usable = usable.withColumns({
        "filing_id": ingested_filing_id(F.col("archive_path"), F.col("member"),
                                        F.col("bilan_index")),
        "delivery_year": delivery_folder("archive_path", 2, d.anchor),
        "delivery_month": delivery_folder("archive_path", 3, d.anchor)})
    wide = usable.selectExpr(
        "filing_id",
        *[f"identite['{t}'] AS {quoted(t)}" for t in IDENTITY_TAGS],
        *[f"CAST({quoted(k)} AS DOUBLE) AS c_{k.lower()}" for k in d.mapping.keys],
        "archive_path", "member", "delivery_year", "delivery_month")
    return wide


def company_trace(d: Delivery, sirens: list[str]) -> DataFrame:
    """Filings whose member path contains one of the given company ids.

    The ids are a short list given by the caller, compiled into the
    expression; one row per filing and matching id.  Only members that match
    are parsed.
    """
    matches = reduce(lambda a, b: a | b, [F.col("member").contains(s) for s in sirens], F.lit(False))
    filings = parsed_filings(replace(d, documents=parse_items(d.items.filter(matches))))
    wanted = F.array(*[F.lit(s) for s in sirens])
    matched = F.filter(wanted, lambda s: F.col("member").contains(s))
    return filings.select(*FILING_KEY, F.explode(matched).alias("matched"),
                          identity_column("siren").alias("siren"),
                          identity_column("date_cloture_exercice").alias("date_cloture_exercice"))


def _filing_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("error").isNull() & F.col("is_filing"))


def duplicate_member_names(members: DataFrame) -> DataFrame:
    """Filing entry names found in two or more inner zips of one archive."""
    named = _filing_members(members).select(
        "archive_path", "inner_zip",
        F.regexp_extract("member", r"^[^/]*/(.*)$", 1).alias("entry"))
    return (named.groupBy("archive_path", "entry")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("inner_zip").alias("_zips"))
            .filter(F.col("_zips") >= 2).drop("_zips"))


def redelivered_filings(members: DataFrame) -> DataFrame:
    """Filing members whose exact bytes were delivered in two or more archives.

    Documents are grouped by a SHA-256 digest of their bytes (plus length),
    so only digests travel through the shuffle.  The digests are written
    once per member and read by both sides of the join back.
    """
    spark = members.sparkSession
    path = fresh_dir(spark, "member_digests")
    (_filing_members(members).select(
        "archive_path", "member", F.sha2("content", 256).alias("_digest"),
        F.length("content").alias("_len")).write.parquet(path))
    digested = spark.read.parquet(path)
    per_doc = (digested.groupBy("_digest", "_len")
               .agg(F.count_distinct("archive_path").alias("n_archives"),
                    F.min("archive_path").alias("first_archive"))
               .filter(F.col("n_archives") >= 2))
    return (digested.join(per_doc, ["_digest", "_len"])
            .select("archive_path", "member", "n_archives", "first_archive"))
