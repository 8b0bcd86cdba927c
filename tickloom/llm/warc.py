"""Write pages to indexed WARC archives and fetch records by URL using range reads."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex

from tickloom.llm.capture_index import BLOCK_LINES, CAPTURE_SCHEMA, CaptureIndex
from tickloom.llm.corpus import clean_text
from tickloom.llm.records import map_records
from tickloom.llm.storage import TaskFolder, materialize, write_table
from tickloom.llm.warc_records import (
    build_info_record,
    build_page_record,
    parse_page_record,
)
from tickloom.plans.parallel import task_count
from tickloom.plans.skew import join_lookup
from tickloom.sources.files import Location

REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

# Reads are grouped into file ranges of _LOCALITY_BYTES, and each task reads about _TASK_BYTES.
_LOCALITY_BYTES = 1 << 20
_TASK_BYTES = 32 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """A folder containing the WARC files in ``records``, a table of all ``captures``, and their ``index``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime,
        revisit_bytes: int = REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> Self:
        """Write one record per row of ``pages`` (page_id, url, html) to a new archive at ``path``.

        Identical payloads of at least ``revisit_bytes`` are deduplicated: the largest page_id is written as a
        response and the rest as revisits of it. Rows tied for that ID are all responses, and null IDs rank lowest.
        Null html is treated as empty. URLs are percent-encoded as needed, and a missing URL becomes ``about:blank``.
        Empty input produces an empty archive.

        Each task attempt writes its own files, and only files from successful attempts are indexed.
        """
        archive_dir = Location(pages.sparkSession, path)
        if archive_dir.children():
            raise FileExistsError(f"{path} is not empty")
        write_partition = partial(
            _write_files,
            folder=TaskFolder((archive_dir / "records").make_folder().uri()),
            date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            file_bytes=file_bytes,
        )
        captures_df = write_table(
            map_records(
                _with_revisit_targets(pages, revisit_bytes),
                write_partition,
                CAPTURE_SCHEMA,
            ),
            archive_dir / "captures",
        )
        CaptureIndex.build(captures_df, archive_dir / "index", block_lines)
        return cls(pages.sparkSession, path)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch all records whose index key matches that of a ``url`` in ``urls``. A corrupt record fails the job.

        Returns:
            page_id, url, record_type, refers_to, payload_bytes, payload_digest (hexadecimal SHA-1) and payload.
            A revisit has the size and digest of the full payload, but not the payload itself.
        """
        archive_dir = Location(self.spark, self.path)
        captures_df = materialize(
            CaptureIndex(archive_dir / "index")
            .look_up(urls)
            .select("file", "offset", "length")
        )
        (total_bytes,) = captures_df.selectExpr("zeroifnull(sum(length))").first()
        partitioned_df = captures_df.repartition(
            task_count(self.spark, total_bytes, _TASK_BYTES),
            "file",
            expr(f"offset div {_LOCALITY_BYTES}"),
        )
        read_partition = partial(
            _read_ranges, folder=TaskFolder((archive_dir / "records").uri())
        )
        return map_records(
            partitioned_df.sortWithinPartitions("file", "offset"),
            read_partition,
            _RECORD_SCHEMA,
        )


def _with_revisit_targets(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page's ``payload`` with the ID and URL of its revisit target, if any."""
    payloads_df = pages.select(
        col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    # Count small payloads too, because a very common one is still a hot join key that needs salting.
    duplicates_df = (
        payloads_df.groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit_expr = (
        f"length(payload) >= {revisit_bytes} AND NOT page_id <=> original.page_id"
    )
    refers_to_expr = f"IF({is_revisit_expr}, original.page_id, NULL) AS refers_to"
    joined_df = join_lookup(
        payloads_df, duplicates_df, ["content"], "left", size="copies"
    )
    return joined_df.selectExpr(
        "page_id", "url", "payload", refers_to_expr, "original.url AS original_url"
    )


def _write_files(
    pages: Iterator[dict], folder: TaskFolder, date: str, file_bytes: int
) -> Iterator[dict]:
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.gz"
        with folder.create(file_name) as file:
            file.write(build_info_record(file_name, date))
            for page in chain([first_page], pages):
                offset, length = file.tell(), file.write(build_page_record(page, date))
                yield {
                    "page_id": page["page_id"],
                    "url": page["url"],
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                if offset + length >= file_bytes:
                    break


def _read_ranges(captures: Iterator[dict], folder: TaskFolder) -> Iterator[dict]:
    for file_name, file_captures in groupby(captures, itemgetter("file")):
        with folder.open(file_name) as file:
            for capture in file_captures:
                yield parse_page_record(
                    file.read_at(capture["length"], capture["offset"])
                )
