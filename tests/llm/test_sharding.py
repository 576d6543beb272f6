import re
import zlib
from collections import Counter
from math import isqrt

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import documents, with_clashing_columns
from tests.support.tables import collect_rows, collect_values


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = collect_values(
        permuted_df.withColumn("back", permutation.backward(col("position"))),
        "id",
        "position",
        "back",
    )
    assert sorted(position for _, position, _ in rows) == list(range(size))
    assert all(original == restored for original, _, restored in rows)


def reference_feistel_position(row_number: int, size: int, seed: int) -> int:
    """Apply six Feistel rounds to a pair of digits, cycle walking until the result is a valid row number."""

    def round_hash(round_number: int, half: int) -> int:
        # Spark hashes its arguments sequentially from seed 42 and interprets the result as signed.
        state = 42
        for value, width in ((seed, 8), (round_number, 4), (half, 8)):
            state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
        return state - (state >> 63 << 64)

    radix = isqrt(size - 1) + 1
    left, right = divmod(row_number, radix)
    for round_number in range(1, 7):
        left, right = right, (left + round_hash(round_number, right)) % radix
    position = left * radix + right
    return (
        position
        if position < size
        else reference_feistel_position(position, size, seed)
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_shards_and_slots_match_reference_feistel_network(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    sharded_df = assign_shards(
        documents(spark, [(9 * n - 50, "text") for n in range(170)]).repartition(3),
        7,
        seed=5,
    )
    expected = [divmod(reference_feistel_position(n, 170, 5), 7) for n in range(170)]
    assert collect_values(sharded_df.orderBy("doc_id"), "slot", "shard") == expected


def shuffles_text_columns(rows, capsys) -> bool:
    rows.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs
    text_column_pattern = r"\b(text|row)#" if "text" in rows.columns else r"\btext#"
    return any(re.search(text_column_pattern, columns) for columns in exchange_inputs)


def test_row_numbering_does_not_shuffle_text(spark, sample, capsys, request):
    docs_df = queries.read_table(spark, sample, "documents")
    assert not shuffles_text_columns(assign_shards(docs_df, 4), capsys)
    assert not shuffles_text_columns(assign_shards(docs_df, 4, key_column=None), capsys)
    request.getfixturevalue("as_if_large")
    assert shuffles_text_columns(assign_shards(docs_df, 4), capsys)
    assert not shuffles_text_columns(queries.document_shards(spark, sample), capsys)


def test_storage_order_uses_file_and_row_index_and_rejects_gaps(spark, tmp_path):
    spark.range(0, 50, 1, 4).selectExpr(
        "id AS doc_id", "'own' AS file_path"
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    actual = collect_values(
        assign_shards(docs_df, 3, key_column=None).orderBy("doc_id"),
        "slot",
        "shard",
        "file_path",
    )
    assert actual == [
        (*divmod(reference_feistel_position(n, 50, 0), 3), "own") for n in range(50)
    ]
    with pytest.raises(ValueError, match="name a key column"):
        assign_shards(docs_df.filter("doc_id % 2 = 0"), 3, key_column=None)


def test_permutation_supports_sizes_beyond_int32(spark):
    size = 10**11 + 1
    permutation = FeistelPermutation(size)
    permuted_df = spark.range(size - 500, size).withColumn(
        "position", permutation.forward(col("id"))
    )
    round_trips = permutation.backward(col("position")) == col("id")
    assert permuted_df.filter(round_trips & (col("position") < size)).count() == 500


def test_query_produces_forty_balanced_shards_without_python_udfs(
    spark, sample, capsys
):
    result_df = queries.document_shards(spark, sample)
    result_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow")
    )
    rows = sorted(collect_rows(result_df), key=lambda row: row["doc_id"])
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .cast("binary")
        .to_pylist()
    )
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
    positions = [row["slot"] * 40 + row["shard"] for row in rows]
    assert sorted(positions) == list(range(1000))
    assert (
        abs(np.corrcoef(positions, range(1000))[0, 1])
        < 0.1
        > abs(np.corrcoef(positions[1:], positions[:-1])[0, 1])
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, [(7 * n**3 - 500, "text") for n in range(300)])

    def get_assignments(rows, seed):
        return sorted(
            collect_values(
                assign_shards(rows, 7, seed=seed),
                "doc_id",
                "row_number",
                "shard",
                "slot",
            )
        )

    baseline = get_assignments(docs_df, 1)
    assert [row[1] for row in baseline] == list(range(300))
    assert (
        baseline
        == get_assignments(docs_df.repartition(5), 1)
        != get_assignments(docs_df, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "long " * 1_000_000),
        (3, "same id"),
        *[(4, "copy")] * 40,
    ]
    sharded_df = assign_shards(
        with_clashing_columns(documents(spark, rows), "shard", "SLOT"), 4
    )
    actual = collect_values(
        sharded_df, "doc_id", "text", "place", "`odd.name`", "shard", "slot"
    )
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, "clash", 1) for row in rows
    )
    assert sorted(4 * slot + shard for *_, shard, slot in actual) == list(range(45))
    assert collect_values(assign_shards(documents(spark, []), 4), "shard") == []


def test_written_parts_contain_consecutive_slots(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, ["x" * 960] * 21), 2),
            f"{tmp_path}/shards",
            4_000,
        )
        == 4
    )
    parts = [
        pq.read_table(tmp_path / f"shards/shard=0/part={part}")["slot"].to_pylist()
        for part in range(3)
    ]
    assert parts == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
