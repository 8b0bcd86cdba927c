"""Parsing of the quote vendor's raw responses into typed ticks and bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by, struct

from tickloom.functions.json_tokens import decode_string_token
from tickloom.functions.numbers import percent_change, parse_decimal, parse_integer
from tickloom.operators.bars import BAR_MEASURES
from tickloom.operators.messages import with_tokens
from tickloom.plans.reuse import block_filter_pushdown

# The vendor's formats: quote field names, the order of values in a bar, and the bar intervals.
QUOTE_FIELDS = {
    "symbol": "01. symbol",
    "price": "05. price",
    "volume": "06. volume",
    "bid": "08. bid price",
    "ask": "09. ask price",
}
BAR_POSITIONS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_INTERVALS = ("daily", "weekly", "monthly")

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def validate_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per fetch: a tick with the fetch time as its event time, or a ``failure`` reason.

    The requested symbol is used, since the symbol in the vendor's response does not always match it.
    """
    positions = {
        name: position for position, name in enumerate(QUOTE_FIELDS) if name != "symbol"
    }
    failure_sql = f"""
        CASE
          WHEN response IS NULL THEN 'no_response'
          WHEN tokens IS NULL THEN 'bad_json'
          WHEN {" OR ".join(f"tokens[{position}] IS NULL" for position in positions.values())} THEN 'missing_field'
          WHEN {" OR ".join(f"{name} IS NULL" for name in positions)} THEN 'bad_number'
        END AS failure
    """
    validated = (
        with_tokens(responses, "response", list(QUOTE_FIELDS.values()))
        .withColumns(
            {
                name: decode_string_token(f"tokens[{position}]")
                for name, position in positions.items()
            }
        )
        .withColumns({name: _parse_number(name, name) for name in positions})
        .selectExpr(
            "fetch_id", "symbol", "fetched_at AS event_time", *positions, failure_sql
        )
    )
    return block_filter_pushdown(validated).distinct()


def validate_bars(downloads: DataFrame) -> DataFrame:
    """Parse each downloaded row into a typed bar, with a ``failure`` reason if it is invalid.

    Only the format is validated. An implausible bar, such as one with its high below its low, passes.
    """
    failure_sql = f"""
        CASE
          WHEN bar_date IS NULL AND bar_values IS NULL THEN 'failed_download'
          WHEN bar_interval NOT IN {BAR_INTERVALS} THEN 'unknown_interval'
          WHEN trade_date IS NULL THEN 'bad_date'
          WHEN array_size(bar_values) <> {len(BAR_POSITIONS)}
            OR {" OR ".join(f"{name} IS NULL" for name in BAR_POSITIONS)} THEN 'bad_values'
        END
    """
    parsed_columns = {
        "trade_date": expr(
            f"IF(bar_date RLIKE r'{_DATE_PATTERN}', try_cast(bar_date AS DATE), NULL)"
        ),
        **{
            name: _parse_number(name, f"get(bar_values, {position})")
            for position, name in enumerate(BAR_POSITIONS)
        },
    }
    validated = (
        downloads.withColumns(parsed_columns)
        .withColumns(
            {
                "price_change_pct": percent_change("open_price", "close_price"),
                "failure": expr(failure_sql),
            }
        )
        .select(
            "download_id",
            "trade_date",
            "symbol",
            "bar_interval",
            "fetched_at",
            *BAR_MEASURES,
            "failure",
        )
    )
    return block_filter_pushdown(validated)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate_quotes`` or ``validate_bars``."""
    return validated.filter("failure IS NULL").drop("failure")


def filter_invalid(validated: DataFrame) -> DataFrame:
    return validated.filter("failure IS NOT NULL")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently fetched bar per interval, symbol and date, breaking ties by highest ``download_id``."""
    key_columns = ("bar_interval", "symbol", "trade_date")
    latest_bar = max_by(struct(*BAR_MEASURES), struct("fetched_at", "download_id"))
    return (
        bars.groupBy(*key_columns)
        .agg(latest_bar.alias("bar"))
        .select(*key_columns, "bar.*")
    )


def _parse_number(field_name: str, value_sql: str):
    return (
        parse_integer(value_sql) if field_name == "volume" else parse_decimal(value_sql)
    )
