"""Delivery archives: zips of zips holding one XML filing each.

An archive row carries the whole file (``path``, ``modification_time``,
``length``, ``content``).  Spark has no zip reader, so opening archives is
the one step that runs Python on executors, in two ``mapInArrow`` passes:

1. :func:`outer_entries` opens each archive and emits one header row per
   archive plus one row per outer entry, with the bytes of entries that are
   themselves zips.
2. :func:`archive_items` opens those inner zips and emits one row per entry,
   passing the archive headers through.

Between the two, inner zips are hash-partitioned by (archive, inner zip), so
one very large archive is unpacked by many tasks instead of one.  Every job
reads archives through this single chain, so each archive is read once per
job.  Output is yielded in bounded Arrow batches, and archives are read in place from the
Arrow buffers Spark hands over, without a copy.  The Python functions are built by
factories so that they are shipped by value and need nothing of this
package on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder that delivery paths hang from: <anchor>/<feed>/<year>/<month>/<file>.
DELIVERY_ANCHOR = "Bilans_Donnees_Saisies"

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

OUTER_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("entry", T.StringType()),
    T.StructField("is_inner_zip", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_inner_zips", T.LongType()),
    T.StructField("n_top_other", T.LongType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("inner_zip", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("is_filing", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_inner_zips", T.LongType()),
    T.StructField("n_top_other", T.LongType()),
])

ARCHIVE, MEMBER = "archive", "member"

# Flush an output batch at this many rows or bytes of content.
BATCH_ROWS = 4096
BATCH_BYTES = 64 << 20


def archive_table(spark: SparkSession, path: str) -> DataFrame:
    """Archives stored as a Parquet table of (path, modification_time, length, content)."""
    return spark.read.parquet(path)


def archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Archives as files: every file under ``root`` whose name contains '.zip'."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip*")
             .load(root))
    return files.withColumnRenamed("modificationTime", "modification_time")


def zip_archives(archives: DataFrame) -> DataFrame:
    """Only archives whose path contains '.zip' are deliveries."""
    return archives.filter(F.col("path").contains(".zip"))


def delivery_folder(path: Column | str, n: int, anchor: str = DELIVERY_ANCHOR) -> Column:
    """The ``n``-th folder after ``anchor`` in a path (1 = feed, 2 = year, 3 = month).

    NULL when the path lacks that folder; year and month are only given
    together.  Text is kept: '09' stays '09'.
    """
    path = F.col(path) if isinstance(path, str) else path
    pattern = anchor + "/" + "/".join(["([^/]+)"] * (1 if n == 1 else 3)) + "/"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, n))


def _outer_reader(headers_only: bool):
    def read(batches):
        import zipfile

        import pyarrow as pa

        names = ("archive_path", "modification_time", "length", "entry", "is_inner_zip",
                 "content", "error", "n_inner_zips", "n_top_other")
        out = {f: [] for f in names}
        size = 0
        schema = None

        def flush():
            nonlocal out, size
            batch = pa.RecordBatch.from_pydict(out, schema=schema)
            out = {k: [] for k in out}
            size = 0
            return batch

        def add(*row):
            nonlocal size
            for name, value in zip(names, row):
                out[name].append(value)
            size += len(row[5] or b"")

        for batch in batches:
            if schema is None:
                schema = pa.schema([
                    ("archive_path", pa.string()),
                    ("modification_time", batch.schema.field("modification_time").type),
                    ("length", pa.int64()), ("entry", pa.string()),
                    ("is_inner_zip", pa.bool_()), ("content", pa.binary()),
                    ("error", pa.string()), ("n_inner_zips", pa.int64()),
                    ("n_top_other", pa.int64())])
            paths = batch.column("path").to_pylist()
            times = batch.column("modification_time").to_pylist()
            lengths = batch.column("length").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                head = (path, times[i], lengths[i], None, None, None)
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(contents[i].as_buffer()))
                    infos = archive.infolist()
                except Exception:
                    add(*head, "bad_archive", 0, 0)
                    continue
                n_zips = sum(1 for info in infos if ".zip" in info.filename)
                add(*head, None, n_zips, len(infos) - n_zips)
                for info in [] if headers_only else infos:
                    is_zip = ".zip" in info.filename
                    content, error = None, None
                    if is_zip:
                        try:
                            content = archive.read(info)
                        except Exception:
                            error = "bad_inner_zip"
                    add(path, None, None, info.filename, is_zip, content, error, None, None)
                    if len(out["entry"]) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield flush()
                del archive
        if out["archive_path"]:
            yield flush()

    return read


def _inner_reader(with_contents: bool):
    def read(batches):
        import zipfile
        from xml.parsers import expat

        import pyarrow as pa

        schema = pa.schema([("archive_path", pa.string()), ("level", pa.string()),
                            ("inner_zip", pa.string()), ("member", pa.string()),
                            ("length", pa.int64()), ("is_filing", pa.bool_()),
                            ("content", pa.binary()), ("well_formed", pa.bool_()),
                            ("error", pa.string()), ("n_inner_zips", pa.int64()),
                            ("n_top_other", pa.int64())])

        def well_formed(document):
            try:
                expat.ParserCreate().Parse(document or b"", True)
            except (expat.ExpatError, LookupError, ValueError):
                return False
            return True

        def entry_bytes(archive, info):
            try:
                return archive.read(info)
            except Exception:  # damaged data can fail in any decompressor
                return None

        def entries(path, inner, content):
            row = {"archive_path": path, "level": "member", "inner_zip": inner}
            try:
                archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
            except Exception:
                yield row | {"member": inner, "error": "bad_inner_zip"}
                return
            for info in archive.infolist():
                is_filing = ".xml" in info.filename
                data = entry_bytes(archive, info) if with_contents else None
                yield row | {"member": f"{inner}/{info.filename}", "length": info.file_size,
                             "is_filing": is_filing, "content": data,
                             "well_formed": well_formed(data) if is_filing and with_contents else None}

        def rows(batch):
            contents = batch.column("content")
            for i, head in enumerate(batch.drop_columns(["content"]).to_pylist()):
                path, inner, error = head["archive_path"], head["entry"], head["error"]
                if inner is None:
                    yield {"archive_path": path, "level": "archive", "error": error,
                           "n_inner_zips": head["n_inner_zips"], "n_top_other": head["n_top_other"]}
                elif error is not None:
                    yield {"archive_path": path, "level": "member", "inner_zip": inner,
                           "member": inner, "error": error}
                else:
                    yield from entries(path, inner, contents[i])

        out, size = [], 0
        for batch in batches:
            for row in rows(batch):
                out.append(row)
                size += len(row.get("content") or b"")
                if len(out) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return read


def outer_entries(archives: DataFrame, headers_only: bool = False) -> DataFrame:
    """One header row per archive (``entry`` NULL) and one row per outer entry.

    The header carries the archive's time and length, ``error`` =
    'bad_archive' when the content is not a readable zip, and the counts of
    outer entries that are inner zips and that are something else.
    ``content`` holds the bytes of entries whose name contains '.zip'.  With
    ``headers_only`` nothing is decompressed and there are no entry rows.
    """
    return (archives.select("path", "modification_time", "length", "content")
            .mapInArrow(_outer_reader(headers_only), OUTER_SCHEMA))


def archive_items(outer: DataFrame, spread: bool = True, contents: bool = True) -> DataFrame:
    """Archive headers and second-level members in one frame, ``level`` telling them apart.

    Headers (level 'archive') pass through unchanged.  Every readable inner
    zip gives one row per entry, with ``member`` = '<inner zip>/<entry>';
    an unreadable one gives a single row with ``error`` 'bad_inner_zip'.  An
    entry that is damaged itself has NULL ``content``; its siblings are intact.
    ``well_formed`` tells whether the whole of a filing document is well-formed
    XML.  Without ``contents`` entries are listed but not read.
    With ``spread``, headers and inner zips are hash-partitioned by
    (archive, inner zip) before inner zips are opened, so a large archive is
    unpacked by many tasks; everything downstream reads this one frame.
    """
    wanted = outer.filter(F.col("entry").isNull() | F.col("is_inner_zip")).select(
        "archive_path", "entry", "content", "error", "n_inner_zips", "n_top_other")
    if spread:
        wanted = wanted.repartition("archive_path", "entry")
    return wanted.mapInArrow(_inner_reader(contents), ITEM_SCHEMA)


def archive_members(items: DataFrame) -> DataFrame:
    """Readable second-level entries: (archive_path, member, length, is_filing, content)."""
    return items.filter((F.col("level") == MEMBER) & F.col("error").isNull()).select(
        "archive_path", "member", "length", "is_filing", "content")


def archive_scan(outer: DataFrame, anchor: str = DELIVERY_ANCHOR) -> DataFrame:
    """Each archive with its delivery year and month and whether it is a readable zip."""
    return (outer.filter(F.col("entry").isNull())
            .select(F.col("archive_path").alias("path"), "modification_time", "length",
                    delivery_folder("archive_path", 2, anchor).alias("delivery_year"),
                    delivery_folder("archive_path", 3, anchor).alias("delivery_month"),
                    F.col("error").isNull().alias("readable")))


def archive_manifest(items: DataFrame) -> DataFrame:
    """Per archive: readable, inner zips, other outer entries, members and filings."""
    header = F.col("level") == ARCHIVE
    member = (F.col("level") == MEMBER) & F.col("error").isNull()
    counts = items.groupBy("archive_path").agg(
        F.max(F.when(header, F.col("error").isNull())).alias("readable"),
        F.max(F.when(header, F.col("n_inner_zips"))).alias("n_inner_zips"),
        F.max(F.when(header, F.col("n_top_other"))).alias("n_top_other"),
        F.count_if(member).alias("n_members"),
        F.count_if(member & F.col("is_filing")).alias("n_filings"))
    return counts.select(F.col("archive_path").alias("path"), "readable",
                         *[F.col(c).cast("long").alias(c)
                           for c in ("n_inner_zips", "n_top_other", "n_members", "n_filings")])
