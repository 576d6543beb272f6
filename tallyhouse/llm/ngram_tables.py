"""A sharded table of n-gram statistics, with distributed lookups.

The table has one row per shard and follows `parcels.SCHEMA`. A shard holds the n-grams of one order
that hash to its address, each stored as its word ids followed by `NUM_STATISTICS` integers.
Hashing the whole n-gram distributes n-grams with a common prefix across all shards, and each task
deduplicates its n-grams before the shuffle. A shard with a frequent n-gram still receives a payload
(the `parcel` column) from every sender, so it is salted into buckets (the `lane` column) of about
`FAN_IN` payloads. Sums are pre-aggregated per bucket, and lookups use one shard replica per bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id, xxhash64

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    factorize_values,
    find_rows,
    hash64,
    ranges,
    sum_by_group,
)
from tallyhouse.llm.tables import (
    written,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.llm.words import Words, split_batches
from tallyhouse.plans.parallelism import broadcast_if_small

START, END = 0, 1
NUM_STATISTICS = 3
# Bytes of text a task converts to n-grams at a time. Larger blocks merge more duplicates.
BLOCK_BYTES = 6 << 20
# Number of frequent words that get compact ids. Other words use their hash, which only costs more bytes.
SHORT_NUMBERS = 1 << 19
# Number of payloads per shard deserialized together, totalling tens of megabytes.
FAN_IN = 1 << 20


class CorpusSize(NamedTuple):
    tokens: int
    blocks: int


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, CorpusSize]:
    """Return the hashes of up to `SHORT_NUMBERS` most frequent words by descending count, and the corpus size."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BLOCK_BYTES):
            hashes = Words.between_blanks(batch["text"]).hashes().view(np.int64)
            words, counts = pa.array(hashes).value_counts().flatten()
            yield pa.record_batch({"word": words, "n": counts}).filter(
                counts.to_numpy() > 1
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [len(hashes) + len(batch)]}
            )

    by_word = texts.mapInArrow(count_repeated_words, "word bigint, n bigint").groupBy(
        "word"
    )
    counts, metrics = materialize_with_metrics(
        by_word.agg(F.sum("n").alias("n"), F.count("*").alias("blocks")),
        tokens="coalesce(max(IF(word IS NULL, n, NULL)), 0)",
        blocks="coalesce(max(IF(word IS NULL, blocks, NULL)), 0)",
    )
    # Only a bounded number of words can exceed this count, which limits the rows sent to a single task.
    candidates = counts.filter(
        f"word IS NOT NULL AND n > {metrics['tokens'] // (256 * SHORT_NUMBERS)}"
    )
    return candidates.orderBy(desc("n"), "word").limit(SHORT_NUMBERS).toArrow()[
        "word"
    ].to_numpy(), CorpusSize(**metrics)


class WordEncoder:
    """Encodes texts as a single stream of word ids, wrapping each text in `START` and `END`."""

    def __init__(self, frequent: np.ndarray):
        sort_indices = np.argsort(frequent)
        self._hashes = frequent[sort_indices]
        self._numbers = sort_indices + END + 1

    def stream(self, texts: pa.Array) -> np.ndarray:
        words = Words.between_blanks(texts)
        hashes, codes = factorize_values(words.hashes().view(np.int64))
        word_ids = hashes & (1 << 62) - 1 | 1 << 62
        positions = np.searchsorted(self._hashes, hashes)
        in_vocab = np.flatnonzero(positions < len(self._hashes))
        in_vocab = in_vocab[self._hashes[positions[in_vocab]] == hashes[in_vocab]]
        word_ids[in_vocab] = self._numbers[positions[in_vocab]]

        counts = np.diff(words.bounds)
        offsets = lengths_to_offsets(counts + 2)
        stream = np.full(offsets[-1], END, np.int64)
        stream[offsets[:-1]] = START
        stream[ranges(offsets[:-1] + 1, counts)] = word_ids[codes]
        return stream


def distinct_ngrams(stream: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the index of the one ending at each position. Texts are left-padded with `START`."""
    previous_positions = np.arange(len(stream)) - (stream != START)
    ngrams = np.empty((len(stream), order), np.int64)
    ngrams[:, -1] = stream
    for column in reversed(range(order - 1)):
        ngrams[:, column] = ngrams[:, column + 1][previous_positions]
    return factorize_rows(ngrams)


@dataclass(frozen=True)
class Shards:
    """Hash partitioning for a table with `count` shards per n-gram order."""

    count: int

    def address_of(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ngrams), np.uint64)
        for column in ngrams.T:
            hashes = hash64(hashes + column.view(np.uint64))
        return (ngrams.shape[1] - 1) * self.count + (hashes % self.count).view(np.int64)

    def order_at(self, address: int) -> int:
        return address // self.count + 1

    def of_order(self, table: DataFrame, order: int) -> DataFrame:
        return table.filter(
            col("address").between((order - 1) * self.count, order * self.count - 1)
        )

    def addressed(self, ngrams: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """Serialize the n-grams and their values into payloads keyed by shard address."""
        return parcels.addressed(
            np.column_stack([ngrams, *values]), self.address_of(ngrams)
        )

    def summed(
        self, payloads: pa.Table, values: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the distinct n-grams in one shard's payloads, and each value column summed by n-gram."""
        order = self.order_at(payloads["address"][0].as_py())
        rows = parcels.deserialize_rows(payloads["parcel"], order + values)
        ngrams, group_ids = factorize_rows(rows[:, :order])
        return ngrams, [
            sum_by_group(group_ids, column, len(ngrams)) for column in rows[:, order:].T
        ]

    def thinned(self, payloads: DataFrame, num_senders: int, values: int) -> DataFrame:
        """Pre-aggregate the payloads to at most `FAN_IN` per shard, preserving their sums.

        Each of the `num_senders` senders contributes at most one payload per shard. Each pass salts the
        hot shards and reduces every salt bucket to one payload. Other payloads pass through unchanged.
        """

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            ngrams, sums = self.summed(bucket, values)
            return pa.table(self.addressed(ngrams, *sums))

        while num_senders > FAN_IN:
            # Materialize `ticket` before salting on it, so a retried task assigns each payload to the same bucket.
            payloads = written(
                payloads.withColumn("ticket", xxhash64(monotonically_increasing_id()))
            )
            salted = payloads.join(_find_hot_shards(payloads), "address", "left")
            salted = salted.selectExpr(
                "address", "n_rows", "parcel", "pmod(ticket, lanes) AS lane"
            )
            buckets = (
                salted.filter("lane IS NOT NULL")
                .repartition("address", "lane")
                .groupBy("address", "lane")
            )
            payloads = (
                salted.filter("lane IS NULL")
                .drop("lane")
                .unionByName(buckets.applyInArrow(aggregate_bucket, parcels.SCHEMA))
            )
            num_senders = ceil(num_senders / FAN_IN)
        return payloads

    def look_up(
        self,
        table: DataFrame,
        order: int,
        requesters: DataFrame,
        num_senders: int,
        extract_ngrams: Callable[[pa.RecordBatch], np.ndarray],
        replicas: int = 1,
    ) -> DataFrame:
        """Fetch statistics for the distinct n-grams of one order that `extract_ngrams` returns for each requester row.

        `requesters` has at most `num_senders` rows, each with a unique `asker` id. The result contains
        response payloads keyed by `asker`; decode them with `answers`. Each shard is replicated across at
        least `replicas` salt buckets, to bound the load when request volume far exceeds the table size.
        """

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                payloads = self.addressed(extract_ngrams(row))
                yield payloads.append_column(
                    "asker", pa.repeat(row["asker"][0], len(payloads))
                )

        def look_up_in_shard(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            stored = parcels.deserialize_rows(shard["parcel"], order + NUM_STATISTICS)
            match_indices = find_rows(
                parcels.deserialize_rows(shard_requests["parcel"], order),
                stored[:, :order],
            )
            statistics = np.vstack(
                [stored[:, order:], np.zeros(NUM_STATISTICS, np.int64)]
            ).take(match_indices, axis=0)
            responses = parcels.serialize_rows(
                statistics, lengths_to_offsets(shard_requests["n_rows"].to_numpy())
            )
            return shard_requests.select(["asker", "address"]).append_column(
                "parcel", responses
            )

        def build_responses() -> DataFrame:
            requests = requesters.mapInArrow(
                build_requests, f"{parcels.SCHEMA}, asker bigint"
            )
            requests, shard_replicas = salt_requests(
                requests, self.of_order(table, order), num_senders, replicas
            )
            grouped = requests.groupBy("address", "lane").cogroup(
                shard_replicas.groupBy("address", "lane")
            )
            return grouped.applyInArrow(
                look_up_in_shard, "asker bigint, address bigint, parcel binary"
            )

        return materialize_and_clean_up(table.sparkSession, build_responses)

    def answers(self, ngrams: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode one requester's responses into one row of statistics per n-gram, with zeros for unseen n-grams."""
        responses = responses.filter(
            self.order_at(responses["address"].to_numpy()) == ngrams.shape[1]
        ).sort_by("address")
        statistics = np.empty((len(ngrams), NUM_STATISTICS), np.int64)
        statistics[parcels.argsort_by_address(self.address_of(ngrams))] = (
            parcels.deserialize_rows(responses["parcel"], NUM_STATISTICS)
        )
        return statistics


def salt_requests(
    requests: DataFrame, shards: DataFrame, num_senders: int, replicas: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the requests with a `lane` hashed from `asker`, and replicate each shard once per salt bucket.

    Each shard has `replicas` buckets. Hot shards may get more, but only when `num_senders` is large
    enough to overflow those buckets.
    """
    num_salts_expr = str(replicas)
    if num_senders > replicas * FAN_IN:
        requests = written(requests)
        hot_shards = _find_hot_shards(requests)
        requests, shards = (
            df.join(hot_shards, "address", "left") for df in (requests, shards)
        )
        num_salts_expr = f"greatest(lanes, {replicas})"
    return (
        requests.selectExpr(
            "address",
            f"pmod(hash(asker), {num_salts_expr}) AS lane",
            "n_rows",
            "parcel",
            "asker",
        ),
        shards.selectExpr(
            "address", f"explode(sequence(0, {num_salts_expr} - 1)) AS lane", "parcel"
        ),
    )


def _find_hot_shards(payloads: DataFrame) -> DataFrame:
    """Return each address with more than `FAN_IN` payloads and its salt bucket count (`lanes`), broadcast if small."""
    salt_counts = payloads.groupBy("address").agg(
        expr(f"int(ceil(count(*) / {FAN_IN})) AS lanes")
    )
    hot_shards, metrics = materialize_with_metrics(
        salt_counts.filter("lanes > 1"), addresses="count(*)"
    )
    return broadcast_if_small(hot_shards, metrics["addresses"])
