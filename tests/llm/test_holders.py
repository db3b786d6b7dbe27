"""Test matching of hash occurrences shuffled in packed blocks against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pulseloom.llm.arrays import argsort_hashes, mix64
from pulseloom.llm.holders import (
    partition_by_hash,
    layout,
    matched,
    occurrence_dtype,
    occurrences,
)
from pulseloom.operators.joins import join_lookup
from pulseloom.session import overridden


def test_argsort_is_stable_for_values_differing_only_in_low_bits():
    values = np.array([5, 2**63, 1, 5, 0, 1], np.uint64)
    assert argsort_hashes(values).tolist() == [4, 2, 5, 0, 3, 1]


def test_hot_hash_does_not_skew_buckets():
    ids = np.arange(0, 8_000_000, 1000)
    columns = {"hash": 7, "doc_id": ids, "place": 0, "asks": True}
    (blocks,), bucket_sizes = (
        partition_by_hash([columns], occurrence_dtype(), 20),
        Counter(),
    )
    for block in blocks.to_pylist():
        bucket_sizes[block["bucket"]] += (
            len(block["records"]) // occurrence_dtype().itemsize
        )
    assert (
        bucket_sizes.total() == len(ids) and max(bucket_sizes.values()) < len(ids) / 10
    )


def test_matches_all_occurrences_of_rare_and_hot_hashes(spark):
    # Hash 7 is a hot key only in the last partition, but first occurs in a different one.
    df = spark.range(-2000, 2000, numPartitions=4).selectExpr(
        "if(id > 1500 OR id % 900 = 0, 7, xxhash64(id % 1300)) AS hash",
        "id AS doc_id",
        "int(pmod(id, 97)) AS place",
        "id % 5 > 0 AS asks",
    )
    rows_by_hash, expected = defaultdict(list), []
    for row in df.collect():
        rows_by_hash[row.hash].append(row)
    for first, *others in rows_by_hash.values():
        if probe_ids := [row.doc_id for row in others if row.asks]:
            hash_stats = (len(others) + 1, first.doc_id, first.place, probe_ids[-1])
            expected += [(row.doc_id, *hash_stats) for row in (first, *others)]

    def extract_columns(batches):
        for batch in batches:
            yield {name: np.asarray(batch[name]) for name in batch.schema.names}

    dtype = layout(
        doc_id="i8", holders="i8", first_id="i8", first_place="i4", last_id="i8"
    )
    with matched(
        occurrences(df, extract_columns, occurrence_dtype(), 4000), dict, dtype
    ) as matches:
        assert sorted(map(tuple, matches.unpacked().collect())) == sorted(expected)


def test_apply_by_hash_cogroups_records_and_rows_except_for_hot_hashes(spark):
    def extract_columns(batches):
        for batch in batches:
            ids = np.asarray(batch["id"])
            hashes = np.where(ids < 2000, ids % 1000 - 500, 7777)
            yield {"hash": hashes, "doc_id": ids, "place": 0, "asks": True}

    def flag_matches(records, rows):
        hashes = records["hash"]
        has_row = (
            [None] * len(hashes)
            if rows is None
            else np.isin(hashes, rows["hash"].to_numpy())
        )
        return pa.table({"hash": hashes, "met": pa.array(has_row, pa.bool_())})

    expected = {(value, value % 2 == 0): 2 for value in range(-500, 500)} | {
        (7777, None): 4000
    }
    inputs = occurrences(
        spark.range(6000, numPartitions=2), extract_columns, occurrence_dtype(), 6000
    )
    even_hashes = spark.range(-600, 600, 2).toDF("hash")
    with matched(inputs, dict, layout(hash="i8", doc_id="i8")) as matches:
        result = matches.apply_by_hash(
            even_hashes, flag_matches, "hash bigint, met boolean"
        )
        assert Counter(map(tuple, result.collect())) == expected


def test_many_shuffle_partitions_do_not_fragment_blocks(spark):
    def extract_columns(batches):
        for batch in batches:
            ids = np.asarray(batch["id"])
            yield {"hash": ids % 100_000, "doc_id": ids, "place": 0, "asks": True}

    def count_blocks(num_partitions: int) -> int:
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            inputs = occurrences(
                spark.range(200_000), extract_columns, occurrence_dtype(), 200_000
            )
            with matched(inputs, dict, layout(doc_id="i8")) as matches:
                assert matches.unpacked().count() == 200_000
                return matches.rows.count()

    assert count_blocks(500) == count_blocks(8)


def test_ids_and_positions_add_little_overhead_to_compressed_blocks():
    indices = np.arange(200_000)
    columns = {"doc_id": indices // 200, "place": indices % 200, "asks": True}
    (blocks,) = partition_by_hash(
        [{"hash": mix64(indices).view(np.int64), **columns}], occurrence_dtype(), 20
    )
    assert len(pa.compress(b"".join(blocks["records"].to_pylist()), "lz4")) < 11 * len(
        indices
    )


def test_hot_hash_join_operates_on_packed_blocks(spark, monkeypatch):
    def extract_columns(batches):
        for batch in batches:
            ids = np.asarray(batch["id"])
            yield {"hash": 7, "doc_id": ids, "place": 0, "asks": ids == 3}

    def spy_join_lookup(df, *args):
        join_row_counts.append(df.count())
        return join_lookup(df, *args)

    join_row_counts = []
    dtype = layout(doc_id="i8", holders="i8", first_id="i8", last_id="i8")
    monkeypatch.setattr("pulseloom.llm.holders.join_lookup", spy_join_lookup)
    inputs = occurrences(
        spark.range(100_000), extract_columns, occurrence_dtype(), 100_000
    )
    with matched(inputs, dict, dtype) as matches:
        hash_stats = (
            matches.unpacked().groupBy("holders", "first_id", "last_id").count()
        )
        assert hash_stats.collect() == [(100_000, 0, 3, 100_000)]
    assert 0 < sum(join_row_counts) < 2000
