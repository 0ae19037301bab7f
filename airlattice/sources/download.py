"""Download published files to shared storage from within a Spark task."""

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession

from airlattice import storage
from airlattice.workspace import locate

_RETRYABLE_STATUS_CODES = (408, 425, 429, 500, 502, 503, 504)


class DownloadError(Exception):
    """Raised when a download fails or is incomplete."""

    def __init__(self, reason: object, transient: bool):
        super().__init__(reason)
        self.transient = transient


@dataclass(frozen=True)
class Site:
    """A download source for archives: an HTTP(S) URL, or a folder or bucket that mirrors one."""

    address: str
    connections: int = 40
    timeout_seconds: float = 60
    attempts: int = 3
    pause_seconds: float = 2

    @property
    def is_web(self) -> bool:
        return self.address.startswith(("http://", "https://"))

    def located(self, spark: SparkSession) -> Self:
        """Return this site with a fully qualified address that resolves identically in every task."""
        return (
            self if self.is_web else replace(self, address=locate(spark, self.address))
        )

    def download(self, file_name: str, folder: str) -> bool:
        """Download `file_name` to `folder`, retrying transient errors. Return False and write nothing if the site fails."""
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * attempt)
            try:
                with storage.AtomicFileWriter(folder) as writer, writer.create(
                    file_name
                ) as target:
                    for block in self._blocks(file_name):
                        target.write(block)
                return True
            except DownloadError as error:
                logging.getLogger(__name__).info(
                    "Attempt %d to fetch %s failed: %s", attempt + 1, file_name, error
                )
                if not error.transient:
                    break
        return False

    def _blocks(self, file_name: str) -> Iterator[bytes]:
        try:
            if self.is_web:
                yield from self._web_blocks(file_name)
            else:
                with storage.open_file(
                    storage.inside(self.address, file_name)
                ) as source:
                    yield from iter(lambda: source.read(storage.BLOCK_BYTES), b"")
        except urllib.error.HTTPError as error:
            raise DownloadError(
                error, transient=error.code in _RETRYABLE_STATUS_CODES
            ) from error
        except (FileNotFoundError, PermissionError) as error:
            raise DownloadError(error, transient=False) from error
        except (OSError, http.client.HTTPException, storage.StorageError) as error:
            raise DownloadError(error, transient=True) from error

    def _web_blocks(self, file_name: str) -> Iterator[bytes]:
        url = f"{self.address.rstrip('/')}/{urllib.parse.quote(file_name)}"
        with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
            bytes_received = 0
            while block := response.read(storage.BLOCK_BYTES):
                bytes_received += len(block)
                yield block
            content_length = response.headers.get("Content-Length", "")
            if content_length.isdigit() and int(content_length) != bytes_received:
                raise DownloadError(
                    f"received {bytes_received} of {content_length} bytes",
                    transient=True,
                )
