"""Repair a landing directory from the publisher's site. Regular downloads skip existing files, even corrupt ones."""

import hashlib
import shutil
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from airlattice import storage
from airlattice.operators.periods import with_paths
from airlattice.plans.ingest.mirror import fetch_missing
from airlattice.sinks.files import require_outside_source
from airlattice.sources import archives
from airlattice.sources.download import Site
from airlattice.sources.files import list_files
from airlattice.tasks import RowDict, flat_map_rows
from airlattice.workspace import (
    get_parallelism,
    locate,
    checkpoint_frame,
    scratch_folder,
)

UNVERIFIED = "unverified"
INTACT = "intact"
CUT_OFF = "cut_off"
ALTERED = "altered"


def repair_tree(
    published: DataFrame, site: Site, root: str, quarantine_dir: str
) -> DataFrame:
    """Restore each truncated or modified file under `root` from a valid published archive.

    An archive is the reference for its own zip and its members; if several cover a path, the latest published is
    used. A corrupt file is first copied to `quarantine_dir/<its SHA-256>/<its path>`, then replaced atomically.
    Returns each file's `status`, its reference archive, its size before and after repair, and its current SHA-256.
    """
    spark = published.sparkSession
    require_outside_source(spark, root, quarantine_dir)
    root, quarantine_dir = locate(spark, root), locate(spark, quarantine_dir)

    def repair_file(file: RowDict) -> Iterator[RowDict]:
        digest = _sha256(file["location"])
        if file["status"] in (CUT_OFF, ALTERED) and digest != file["vouched_sha256"]:
            with storage.open_file(file["location"]) as corrupt_file:
                _write_file(
                    corrupt_file, quarantine_dir, f"{digest}/{file['file_path']}"
                )
            with _open_reference_file(file) as reference_file:
                _write_file(reference_file, root, file["file_path"])
            digest = _sha256(file["location"])
        yield {"new_bytes": storage.file_size(file["location"]), "sha256": digest}

    # Checkpoint the verification results before any repair so that a retried task reports the same status.
    files = (
        list_files(spark, root)
        .join(_fetch_reference_checksums(published, site), "file_path", "left")
        .repartition(get_parallelism(spark))
    )
    checked_files = checkpoint_frame(
        flat_map_rows(files, _verify_and_repair_file, "status string", files.columns)
    ).withColumnRenamed("size", "old_bytes")
    report_columns = ["file_path", "archive_name", "status", "old_bytes"]
    return checkpoint_frame(
        flat_map_rows(
            checked_files,
            repair_file,
            "new_bytes bigint, sha256 string",
            report_columns,
        )
    )


def _fetch_reference_checksums(published: DataFrame, site: Site) -> DataFrame:
    """Fetch all archives to scratch space and return the reference copy's location and SHA-256 per `file_path`."""
    download_dir = scratch_folder(published.sparkSession, "published")

    def list_reference_files(archive: RowDict) -> Iterator[RowDict]:
        archive_path = storage.inside(download_dir, archive["zip_path"])
        status, members = archives.check_stored(archive_path, digests=True)
        if status == archives.OK:
            yield {
                "file_path": archive["zip_path"],
                "copy": archive_path,
                "sha256": _sha256(archive_path),
            }
        for member in members:
            yield member | {
                "file_path": f"{archive['folder']}/{member['member_name']}",
                "copy": archive_path,
            }

    listing = with_paths(published.select("archive_name", "year", "published_at"))
    fetched = fetch_missing(
        listing.repartition(get_parallelism(published.sparkSession), "archive_name"),
        site,
        download_dir,
    )
    added_schema = "member_no int, copy string, sha256 string, file_path string"
    candidates = flat_map_rows(
        fetched, list_reference_files, added_schema, ["published_at", "archive_name"]
    )
    latest_references = candidates.groupBy("file_path").agg(
        F.max(struct(*candidates.columns[:-1])).alias("winner")
    )
    return latest_references.select("file_path", "winner.*").withColumnRenamed(
        "sha256", "vouched_sha256"
    )


def _verify_and_repair_file(file: RowDict) -> Iterator[RowDict]:
    if file["copy"] is None:
        yield {"status": UNVERIFIED}
    elif _sha256(file["location"]) == file["vouched_sha256"]:
        yield {"status": INTACT}
    else:
        with storage.open_file(file["location"]) as landed_file, _open_reference_file(
            file
        ) as reference_file:
            blocks = iter(lambda: landed_file.read(storage.BLOCK_BYTES), b"")
            yield {
                "status": (
                    CUT_OFF
                    if all(block == reference_file.read(len(block)) for block in blocks)
                    else ALTERED
                )
            }


@contextmanager
def _open_reference_file(file: RowDict) -> Iterator[BinaryIO]:
    with storage.open_file(file["copy"]) as archive:
        member_no = file["member_no"]
        yield (
            archive
            if member_no is None
            else archives.open_member(zipfile.ZipFile(archive), member_no)
        )


def _sha256(location: str) -> str:
    with storage.open_file(location) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def _write_file(stream: BinaryIO, folder: str, path: str) -> None:
    with storage.AtomicFileWriter(folder) as writer, writer.create(path) as target:
        shutil.copyfileobj(stream, target, storage.BLOCK_BYTES)
