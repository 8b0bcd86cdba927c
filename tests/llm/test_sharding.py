from collections import Counter
from itertools import groupby, permutations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpora import collect_row_counts, create_docs_df, make_edge_case_rows
from tickloom.llm.sharding import fisher_yates, write_shards

ROWS = [(i, f"text {i}") for i in range(803)]


def collect_shard_order(sharded) -> list[tuple]:
    return [
        tuple(row)
        for row in sharded.orderBy("shard", "slot")
        .select("shard", "slot", "record.doc_id")
        .collect()
    ]


def test_shards_preserve_rows_and_are_balanced_with_contiguous_slots(spark, tmp_path):
    docs = create_docs_df(spark, ROWS + make_edge_case_rows()).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    sharded = write_shards(docs, str(tmp_path / "out"), 8, bucket_rows=16)
    assert sharded.select("record.*").dtypes == docs.dtypes
    assert collect_row_counts(sharded, "record.doc_id", "record.text") == Counter(
        ROWS + make_edge_case_rows()
    )
    slots_by_shard = {
        shard: [row[1] for row in rows]
        for shard, rows in groupby(collect_shard_order(sharded), lambda row: row[0])
    }
    assert list(slots_by_shard) == list(range(8))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    baseline = collect_shard_order(
        write_shards(create_docs_df(spark, ROWS, 1), str(tmp_path / "a"), 3, seed=1)
    )
    assert baseline == collect_shard_order(
        write_shards(
            create_docs_df(spark, ROWS[::-1], 5), str(tmp_path / "b"), 3, seed=1
        )
    )
    assert baseline != collect_shard_order(
        write_shards(create_docs_df(spark, ROWS, 1), str(tmp_path / "c"), 3, seed=2)
    )
    num_ascending_pairs = sum(a[2] < b[2] for a, b in zip(baseline, baseline[1:]))
    assert abs(num_ascending_pairs - len(ROWS) / 2) < 40


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    sharded = write_shards(
        create_docs_df(spark, ROWS + [(None, None)] * 400),
        str(tmp_path / "out"),
        4,
        bucket_rows=16,
    )
    assignments = collect_shard_order(sharded)
    assert (
        len({(shard, slot) for shard, slot, _ in assignments})
        == len(assignments)
        == len(ROWS) + 400
    )
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id is None
    )
    assert all(60 < duplicates_per_shard[shard] < 140 for shard in range(4))


def test_all_permutations_are_equally_likely(spark):
    samples = spark.range(12_000).select(fisher_yates(lit(4), col("id")))
    counts = Counter(tuple(row[0]) for row in samples.collect())
    assert set(counts) == set(permutations(range(4)))
    assert all(400 < count < 600 for count in counts.values())


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    assignments = collect_shard_order(
        write_shards(create_docs_df(spark, ROWS[:count]), str(tmp_path / "out"), 8)
    )
    assert [slot for _, slot, _ in assignments] == [0] * count


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "mine").write_text("kept")
    with pytest.raises(AnalysisException):
        write_shards(create_docs_df(spark, ROWS), str(tmp_path), 2)
    assert (tmp_path / "mine").read_text() == "kept"
