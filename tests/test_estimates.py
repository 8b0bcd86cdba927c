"""Tests that approximate queries match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import collect_records, run_sql
from tickloom.queries import feeds, feeds_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


def assert_percentile(
    estimate: float, observed: list[float], quantile: float, rank_error: float
) -> None:
    sorted_values = sorted(observed)
    tolerance = rank_error * len(observed) + 1
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    assert min_rank <= max_rank, "the estimate is not an observed value"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_feed_health_is_within_error_bounds(spark, dataset):
    deliveries_by_hour = defaultdict(list)
    deliveries_sql = f"SELECT * EXCLUDE (payload) FROM tick_messages JOIN ({feeds_sql.VALIDATED_TICKS}) USING (seq)"
    for row in run_sql(deliveries_sql, dataset).to_pylist():
        deliveries_by_hour[row["arrived_at"].timestamp() // 3600].append(row)
    for metrics in collect_records(feeds.feed_health_approx(spark, dataset)):
        deliveries = deliveries_by_hour.pop(metrics["hour_start"].timestamp() / 3600)
        messages = {row["seq"]: row for row in deliveries}.values()
        accepted = [row for row in messages if row["reject_reason"] is None]
        delays = [
            (row["arrived_at"] - row["event_time"]).total_seconds() for row in accepted
        ]
        counts = [
            len(deliveries),
            len(messages),
            len(messages) - len(accepted),
            sum(delay > 60 for delay in delays),
        ]
        assert [
            metrics[name] for name in ("deliveries", "messages", "rejected", "late")
        ] == counts
        assert metrics["active_symbols"] == pytest.approx(
            len({row["symbol"] for row in accepted}), rel=0.05
        )
        for column, quantile in (("delay_p50", 0.5), ("delay_p99", 0.99)):
            if delays:
                assert_percentile(metrics[column], delays, quantile, 0.005)
            else:
                assert metrics[column] is None
    assert not deliveries_by_hour
