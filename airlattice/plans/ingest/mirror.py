"""Mirror the archives on the publisher's site to a landing directory."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from airlattice import storage
from airlattice.defaults import YEARS
from airlattice.operators.periods import archive_paths
from airlattice.sources import archives
from airlattice.sources.download import Site
from airlattice.tasks import RowDict, flat_map_rows
from airlattice.workspace import get_parallelism, locate, checkpoint_frame

KEPT = "kept"
FETCHED = "fetched"
EXTRACTED = "extracted"
FAILED = "failed"


def select_archives(published: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return the published archives for `years` with their paths, repartitioned across all cores."""
    selected = archive_paths(published.select("archive_name", "year", "quarter"), years)
    return selected.repartition(get_parallelism(published.sparkSession), "archive_name")


def fetch_missing(selected: DataFrame, site: Site, root: str) -> DataFrame:
    """Download the archives from `select_archives` that are missing from `root`, and flag which are now `present`.

    Download concurrency is capped at the site's connection limit; full parallelism is restored downstream.
    """
    site, root = site.located(selected.sparkSession), locate(
        selected.sparkSession, root
    )

    def fetch_archive(archive: RowDict) -> Iterator[RowDict]:
        present = (
            storage.file_size(storage.inside(root, archive["zip_path"])) is not None
        )
        yield {
            "present": present
            or site.download(
                archive["archive_name"], storage.inside(root, archive["folder"])
            )
        }

    parallelism = get_parallelism(selected.sparkSession)
    if parallelism <= site.connections:
        return flat_map_rows(
            selected, fetch_archive, "present boolean", keep=selected.columns
        )
    throttled = selected.repartition(site.connections, "archive_name")
    return flat_map_rows(
        throttled, fetch_archive, "present boolean", keep=selected.columns
    ).repartition(parallelism, "archive_name")


def mirror_archives(
    published: DataFrame, site: Site, root: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """Fetch and extract each published archive into `root/data/<year>/`, and return a per-archive status report.

    Existing zip and CSV files are kept, so a rerun only does the remaining work. An archive is extracted only
    if all its members are valid. A failure writes nothing and does not block other archives.
    """
    root = locate(published.sparkSession, root)

    def get_file_sizes(archive: RowDict) -> Iterator[RowDict]:
        locations = {
            file_type: storage.inside(root, archive[f"{file_type}_path"])
            for file_type in ("zip", "csv")
        }
        yield {
            f"{file_type}_bytes": storage.file_size(location)
            for file_type, location in locations.items()
        }

    def extract_if_missing(archive: RowDict) -> Iterator[RowDict]:
        yield {"extracted": archive["csv_bytes"] is None and _extract(archive, root)}

    # Read file sizes in separate checkpointed steps so the report does not depend on task order or retries.
    selected = select_archives(published, years)
    size_schema = "zip_bytes bigint, csv_bytes bigint"
    fetched = fetch_missing(
        checkpoint_frame(
            flat_map_rows(selected, get_file_sizes, size_schema, keep=selected.columns)
        ),
        site,
        root,
    )
    report = flat_map_rows(
        fetched, extract_if_missing, "extracted boolean", keep=fetched.columns
    ).select(
        *("archive_name", "zip_path", "csv_path"),
        when(isnotnull("zip_bytes"), KEPT)
        .when(col("present"), FETCHED)
        .alias("fetch_status"),
        when(isnotnull("csv_bytes"), KEPT)
        .when(col("extracted"), EXTRACTED)
        .alias("extract_status"),
    )
    return checkpoint_frame(
        flat_map_rows(
            checkpoint_frame(report.fillna(FAILED)),
            get_file_sizes,
            size_schema,
            keep=report.columns,
        )
    )


def _extract(archive: RowDict, root: str) -> bool:
    zip_path, folder, csv_path = (
        storage.inside(root, archive[name])
        for name in ("zip_path", "folder", "csv_path")
    )
    status, members = archives.check_stored(zip_path)
    # Extract the expected CSV file last, because it acts as the archive's completion marker.
    members.sort(
        key=lambda member: storage.inside(folder, member["member_name"]) == csv_path
    )
    member_names = {member["member_no"]: member["member_name"] for member in members}
    if status != archives.OK or not storage.can_create_files(
        folder, member_names.values()
    ):
        return False
    archives.unpack(zip_path, member_names, folder)
    return True
