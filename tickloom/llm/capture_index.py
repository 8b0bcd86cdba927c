"""A two-level index from URLs to the byte ranges of their records in web archives.

Captures are sorted by a reversed-host key, which keeps a site's pages contiguous, and written as lines of key
and JSON in independently compressed blocks. Each index file has a sparse block index with the first key and
byte range of every block. A lookup binary-searches the block index, reads only the candidate blocks, and
binary-searches within them.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Self
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from tickloom.llm.corpus import clean_text
from tickloom.llm.records import map_records
from tickloom.llm.storage import TaskFolder, write_table
from tickloom.plans.parallel import task_count
from tickloom.sources.files import Location

BLOCK_LINES = 1000
FILE_LINES = 500_000
# Together these cap the size of the per-file key range list, which is sent to every lookup task.
MAX_FILES = 16_384
MAX_KEY_CHARACTERS = 256

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_FILE_RANGE_SCHEMA = pa.schema(
    {"index_file": pa.string(), "first_key": pa.string(), "last_key": pa.string()}
)
_ROUTED_KEY_SCHEMA = pa.schema({"index_file": pa.string(), "key": pa.string()})

# Skips the scheme and user info, then captures the host, port, and path with query string.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)(:[^/?#]*)?/?([^#]*)"


def url_key(url: Column) -> Column:
    """Return a URL's sort key: ``https://www.Shop.example.com/a?b#c`` becomes ``com,example,shop)/a?b``.

    Drops the scheme, user info, fragment, a leading ``www`` and ports 80 and 443. Long keys are truncated
    and suffixed with an MD5 digest.
    """
    host, port, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3))
    labels = split(regexp_replace(lower(host), r"^www\.|\.$", ""), r"\.")
    port = regexp_replace(port, "^:(80|443)?$", "")
    key = concat(array_join(reverse(labels), ","), port, lit(")/"), path)

    def truncate_key(key: Column) -> Column:
        truncated = concat(substring(key, 1, MAX_KEY_CHARACTERS - 32), md5(key))
        return when(F.length(key) > MAX_KEY_CHARACTERS, truncated).otherwise(key)

    # Bind the key to a lambda variable so it is evaluated once, however often it is referenced.
    return transform(array(regexp_replace(key, r"[\x00-\x20]", "%20")), truncate_key)[0]


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``. Reads only files listed in ``ranges``, ignoring output of failed task attempts."""

    folder: Location

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: Location,
        block_lines: int = BLOCK_LINES,
        file_lines: int = FILE_LINES,
    ) -> Self:
        """Build an index from ``CAPTURE_SCHEMA`` rows. One key's captures may span multiple blocks and files."""
        num_files = min(
            MAX_FILES, task_count(folder.spark, captures.count(), file_lines)
        )
        sort_columns = "key", "file", "offset"
        keyed_captures = captures.select(
            url_key(clean_text("url")).alias("key"), *CAPTURE_SCHEMA.names
        )
        write_partition = partial(
            _write_index_file,
            folder=TaskFolder(folder.make_folder().uri()),
            block_lines=block_lines,
        )
        file_ranges = map_records(
            keyed_captures.repartitionByRange(
                num_files, *sort_columns
            ).sortWithinPartitions(*sort_columns),
            write_partition,
            _FILE_RANGE_SCHEMA,
        )
        write_table(file_ranges, folder / "ranges")
        return cls(folder)

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return the captures matching the key of any ``url``, once each. Null URLs are treated as empty."""
        range_rows = self.folder.spark.read.parquet(
            (self.folder / "ranges").path
        ).collect()
        ranges = sorted(
            (row.first_key, row.last_key, row.index_file) for row in range_rows
        )
        keys = urls.select(url_key(clean_text("url")).alias("key")).distinct()
        routed = map_records(
            keys, partial(_route_keys_to_files, ranges=ranges), _ROUTED_KEY_SCHEMA
        )
        keys_by_file = routed.repartition(
            max(1, len(ranges)), "index_file"
        ).sortWithinPartitions("index_file", "key")
        return map_records(
            keys_by_file,
            partial(_search_files, folder=TaskFolder(self.folder.uri())),
            CAPTURE_SCHEMA,
        )


def _write_index_file(
    captures: Iterator[dict], folder: TaskFolder, block_lines: int
) -> Iterator[dict]:
    blocks = batched(captures, block_lines)
    if (first_block := next(blocks, None)) is None:
        return
    name, block_index = uuid4().hex, []
    with folder.create(f"{name}.cdx.gz") as file:
        for block in chain([first_block], blocks):
            keys = [capture.pop("key") for capture in block]
            lines = "".join(
                f"{key} {json.dumps(capture)}\n" for key, capture in zip(keys, block)
            )
            gzip_member = gzip.compress(lines.encode(), 6, mtime=0)
            block_index.append((keys[0], file.tell(), len(gzip_member)))
            file.write(gzip_member)
    with folder.create(f"{name}.blocks.json") as file:
        file.write(json.dumps(block_index).encode())
    yield {"index_file": name, "first_key": block_index[0][0], "last_key": keys[-1]}


def _route_keys_to_files(
    keys: Iterator[dict], ranges: list[tuple[str, str, str]]
) -> Iterator[dict]:
    for row in keys:
        start = bisect_left(ranges, row["key"], key=itemgetter(1))
        for _, _, name in ranges[
            start : bisect_right(ranges, row["key"], key=itemgetter(0))
        ]:
            yield {"index_file": name, "key": row["key"]}


def _search_files(routed: Iterator[dict], folder: TaskFolder) -> Iterator[dict]:
    for name, rows in groupby(routed, itemgetter("index_file")):
        yield from _search_file(folder, name, (row["key"] for row in rows))


def _search_file(folder: TaskFolder, name: str, keys: Iterable[str]) -> Iterator[dict]:
    """Yield matching captures from one index file. ``keys`` is sorted, so each block is read at most once."""
    with folder.open(f"{name}.blocks.json") as file:
        block_index = json.loads(file.read())
    with folder.open(f"{name}.cdx.gz") as file:

        @lru_cache(maxsize=2)
        def read_block(offset: int, length: int) -> list[list[str]]:
            text = gzip.decompress(file.read_at(length, offset)).decode()
            return [line.split(" ", 1) for line in text.split("\n")[:-1]]

        for key in keys:
            # Also search the preceding block, which may end with the key's first captures.
            block_range = _equal_range(block_index, key)
            for _, offset, length in block_index[
                max(0, block_range.start - 1) : block_range.stop
            ]:
                lines = read_block(offset, length)
                yield from (
                    json.loads(capture)
                    for _, capture in lines[_equal_range(lines, key)]
                )


def _equal_range(entries: list[list], key: str) -> slice:
    return slice(
        bisect_left(entries, key, key=itemgetter(0)),
        bisect_right(entries, key, key=itemgetter(0)),
    )
