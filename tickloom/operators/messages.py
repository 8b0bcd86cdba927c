"""Tick messages: lenient decoding, strict validation and encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, to_json, when

from tickloom.functions.json_tokens import (
    extract_document_tokens,
    parse_document,
    decode_scalar_token,
    extract_tokens_fast,
)
from tickloom.functions.numbers import finite
from tickloom.functions.times import iso_text, parse_iso
from tickloom.plans.reuse import block_filter_pushdown

# The keys of a tick message and their types, in published order.
MEASURE_TYPES = {
    "price": "double",
    "volume": "bigint",
    "bid": "double",
    "ask": "double",
}
MESSAGE_TYPES = {"symbol": "string", "timestamp": "string", **MEASURE_TYPES}

TICK_COLUMNS = ("symbol", "event_time", *MEASURE_TYPES)


def with_tokens(df: DataFrame, json_column: str, keys: Sequence[str]) -> DataFrame:
    """Add ``tokens``, one per key, or null if ``json_column`` is not a single JSON object. See ``json_tokens``."""
    is_fast_path = expr("usual[0] <> ''")
    return (
        df.withColumn("usual", extract_tokens_fast(json_column, keys))
        .withColumn("document", when(~is_fast_path, parse_document(json_column, keys)))
        .withColumn(
            "tokens",
            when(is_fast_path, col("usual")).otherwise(
                extract_document_tokens("document", keys)
            ),
        )
        .drop("usual", "document")
    )


def parse_ticks(
    messages: DataFrame, measures: Sequence[str] = tuple(MEASURE_TYPES)
) -> DataFrame:
    """Replace ``payload`` with typed tick columns. Malformed input produces nulls and no rows are dropped.

    A missing or mistyped value, such as a quoted number, nulls only its own column. Only the given ``measures``
    are converted; dropping the others afterwards would not save that work.
    """
    decoded = _decode(messages).select(
        *_envelope_columns(messages),
        "symbol",
        "timestamp_text",
        *measures,
        "event_time",
    )
    return block_filter_pushdown(decoded)


def parse_timed_ticks(
    messages: DataFrame, measures: Sequence[str] = tuple(MEASURE_TYPES)
) -> DataFrame:
    """Parse ticks leniently and keep those with the symbol and event time required for windowing."""
    return (
        parse_ticks(messages, measures)
        .filter("symbol IS NOT NULL AND event_time IS NOT NULL")
        .drop("timestamp_text")
    )


def validate_ticks(messages: DataFrame) -> DataFrame:
    """Validate each message, populating either its tick columns or a ``reject_reason``.

    A message must be a single UTF-8 JSON object with all six keys, a string symbol, an ISO-8601 timestamp and
    numeric or null measures. Only rejected rows keep their ``payload``, for the error report.
    """
    type_mismatch_sql = " OR ".join(
        f"({name} IS NULL AND {_token_sql(name)} <> 'null')" for name in MEASURE_TYPES
    )
    reason_sql = f"""
        CASE
          WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_utf8'
          WHEN tokens IS NULL THEN 'bad_json'
          WHEN {" OR ".join(f"{_token_sql(key)} IS NULL" for key in MESSAGE_TYPES)} THEN 'missing_key'
          WHEN NOT startswith({_token_sql("symbol")}, '"') THEN 'bad_symbol'
          WHEN event_time IS NULL THEN 'bad_timestamp'
          WHEN {type_mismatch_sql} THEN 'bad_number'
        END
    """
    validated = _decode(messages).withColumn("reject_reason", expr(reason_sql))
    return block_filter_pushdown(
        validated.selectExpr(
            *_envelope_columns(messages),
            "reject_reason",
            *(
                f"IF(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in TICK_COLUMNS
            ),
            "IF(reject_reason IS NULL, NULL, payload) AS payload",
        )
    )


def filter_valid_ticks(validated: DataFrame) -> DataFrame:
    return validated.filter("reject_reason IS NULL").drop("reject_reason", "payload")


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the tick with the highest ``seq`` per symbol and event time (last write wins).

    ``writes`` is the number of input rows for the key.
    """
    aggregates = (
        *(f"max_by({name}, seq) AS {name}" for name in MEASURE_TYPES),
        "max(seq) AS seq",
        "count(*) AS writes",
    )
    return ticks.groupBy("symbol", "event_time").agg(*map(expr, aggregates))


def tick_to_json() -> Column:
    """Serialize a tick as a single-line JSON message. Null and non-finite measures are written as null."""
    source_columns = dict(zip(MESSAGE_TYPES, TICK_COLUMNS, strict=True))
    types = {**MESSAGE_TYPES, "timestamp": "timestamp"}
    return _json_object(
        {key: _json_value(column, types[key]) for key, column in source_columns.items()}
    )


def row_to_json(df: DataFrame) -> Column:
    """Serialize each row of ``df`` as a single-line JSON message keyed by column name."""
    return _json_object(
        {name: _json_value(name, sql_type) for name, sql_type in df.dtypes}
    )


def _json_value(column: str, sql_type: str) -> Column:
    return {"timestamp": iso_text, "double": finite}.get(sql_type, col)(column)


def _json_object(values: dict[str, Column]) -> Column:
    return to_json(
        struct(*(value.alias(key) for key, value in values.items())),
        {"ignoreNullFields": "false"},
    )


def _envelope_columns(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "payload"]


def _token_sql(key: str) -> str:
    return f"tokens[{list(MESSAGE_TYPES).index(key)}]"


def _decode(messages: DataFrame) -> DataFrame:
    utf8_messages = messages.withColumn(
        "text", expr("try_validate_utf8(string(payload))")
    )
    parsed_columns = {
        "symbol": decode_scalar_token(_token_sql("symbol")),
        "timestamp_text": decode_scalar_token(_token_sql("timestamp")),
        **{
            name: expr(f"try_cast({_token_sql(name)} AS {sql_type})")
            for name, sql_type in MEASURE_TYPES.items()
        },
    }
    return (
        with_tokens(utf8_messages, "text", list(MESSAGE_TYPES))
        .withColumns(parsed_columns)
        .withColumn("event_time", parse_iso("timestamp_text"))
    )
