"""Ingest monthly trip files as they land in a watched folder.

The stream is a listing of the folder (no file content is read by the
stream itself); each micro-batch hands its new monthly files to the batch
loader, which conforms, stamps and replaces their partitions. A file that
arrives again for a month already loaded replaces that month's rows. The
stream's checkpoint records which files were seen, so after a stop and
restart no file is read twice and none is missed.

A stream knows a file by its path alone. Files rewritten under their old name
are therefore found by a ledger of times and sizes, kept beside the checkpoint, and
loaded again when the stream starts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.merge import upsert_latest
from farelane.plans import ingest
from farelane.sources.files import FILE_KEY_PATTERN, FILE_ROOT_PATTERN
from farelane.sources.versions import read_newest, save_version

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LISTING = ("path", "modificationTime", "length")


def _arrivals(listed: DataFrame) -> list[tuple[str, int, int, str]]:
    """The newest monthly file per (service, year, month) of the
    listed part files; bounded by the number of monthly files."""
    root = F.regexp_extract("path", FILE_ROOT_PATTERN, 1)
    files = listed.where(root != "").groupBy(root.alias("url")).agg(
        F.max("modificationTime").alias("mtime"))
    keyed = files.select(
        F.regexp_extract("url", FILE_KEY_PATTERN, 1).alias("s"),
        F.regexp_extract("url", FILE_KEY_PATTERN, 2).cast("int").alias("y"),
        F.regexp_extract("url", FILE_KEY_PATTERN, 3).cast("int").alias("m"),
        "url", "mtime")
    latest = keyed.groupBy("s", "y", "m").agg(F.max_by("url", F.struct("mtime", "url")).alias("url"))
    return [(r["s"], r["y"], r["m"], r["url"]) for r in latest.collect()]


def rewritten_files(listed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed part files whose time or size differs from the ledger's; files not in it are left out."""
    known = ledger.select("path", F.struct("modificationTime", "length").alias("known"))
    return listed.join(known, "path").where(F.struct("modificationTime", "length") != F.col("known")).select(*LISTING)


def start_file_ingest(spark: SparkSession, watched: str, bronze_root: str, checkpoint: str,
                      clock=None, run_id=ingest.default_run_id) -> StreamingQuery:
    """Load files rewritten since the last start, then start the ingest stream; with
    its ``availableNow`` trigger it stops once every file present at start is loaded."""
    ledger_path = f"{checkpoint.rstrip('/')}-ledger"

    def load(files: DataFrame) -> None:
        arrived = _arrivals(files)
        now = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        for service in sorted({f[0] for f in arrived}):
            ingest.load_service(spark, arrived, service, bronze_root, now, run_id)
        # Entered after loading: a run that breaks off before loads these files again.
        ledger = read_newest(spark, ledger_path)
        save_version(files if ledger is None else upsert_latest(ledger, files, ["path"], "modificationTime"), ledger_path, csv=False)

    def listing(reader) -> DataFrame:
        return (reader.format("binaryFile").schema(LISTING_SCHEMA).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").load(watched).select(*LISTING))

    ledger = read_newest(spark, ledger_path)
    if ledger is not None:
        rewritten = rewritten_files(listing(spark.read), ledger)
        if not rewritten.isEmpty():
            load(rewritten)
    return (listing(spark.readStream).writeStream.foreachBatch(lambda batch, _: load(batch))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
