"""Record-at-a-time partition processing in Python, for logic that can't be vectorized, such as file format I/O."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_INPUT_BATCH_ROWS = 128
_OUTPUT_BATCH_ROWS = 10_000
_OUTPUT_BATCH_BYTES = 8 << 20


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's records in order, transferring them in Arrow batches of bounded size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _INPUT_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _INPUT_BATCH_ROWS)
        )
        buffer, buffer_size = [], 0
        for record in func(record for chunk in chunks for record in chunk.to_pylist()):
            buffer.append(record)
            buffer_size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (bytes, str))
            )
            if len(buffer) == _OUTPUT_BATCH_ROWS or buffer_size >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
