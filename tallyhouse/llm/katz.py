"""Distributed training and scoring for an n-gram language model with Katz backoff.

Based on Katz, "Estimation of probabilities from sparse data for the language model component of a
speech recognizer" (1987). Good-Turing discounting is applied to counts up to 5. The mass freed in a
context h is redistributed to words never seen after it, in proportion to their probability given the
lower-order context h':

    P(w | h) = discounted(h w) / total(h)     if h w was seen
             = backoff(h) * P(w | h')         otherwise
    backoff(h) = (freed(h) / total(h)) / (1 - covered(h) / total(h'))

`covered(h)` sums `discounted(h' w)` over the words seen after h. The mass freed in the empty context
gives the out-of-vocabulary probability. A context with no freed mass gets one pseudocount to
redistribute, so no text has zero probability. Masses are integers in units of 1/1024 of a count, so
every distribution sums to exactly one regardless of Spark's summation order. No n-grams are pruned.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended to each text.
"""

import base64
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import factorize_rows, find_rows, sum_by_group
from tallyhouse.llm.ngram_tables import (
    BLOCK_BYTES,
    START,
    NUM_STATISTICS,
    Shards,
    WordEncoder,
    distinct_ngrams,
    frequent_words,
)
from tallyhouse.llm.tables import (
    written,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.llm.words import split_batches, sanitize_text
from tallyhouse.plans.parallelism import union_all
from tallyhouse.sources import filesystem

UNIT = 1024
MAX_DISCOUNTED_COUNT = 5
# Number of tokens per task when counting or looking up n-grams of one order.
SHARD_TOKENS = 1 << 20

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class CorpusTotals:
    """Training token count, vocabulary size and, per order, the number of n-grams with each count from 0 to 6."""

    tokens: int
    vocabulary: int
    count_of_counts: list[list[int]]

    def freed(self, order: int) -> np.ndarray:
        """Return the Good-Turing discount mass for each count from 0 to 6, or zero where the estimate is invalid."""
        n = self.count_of_counts[order - 1]
        cutoff = MAX_DISCOUNTED_COUNT + 1
        discounts = np.zeros(cutoff + 1, np.int64)
        for count in range(1, cutoff) if cutoff * n[cutoff] < n[1] else ():
            correction = cutoff * n[cutoff] / n[1]
            ratio = (
                ((count + 1) * n[count + 1] / (count * n[count]) - correction)
                / (1 - correction)
                if n[count]
                else 1
            )
            discounted = round(UNIT * count * ratio)
            discounts[count] = (
                UNIT * count - discounted if 0 < discounted <= UNIT * count else 0
            )
        return discounts

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return UNIT * counts - self.freed(order).take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. `table` stores each n-gram's count and its freed and covered mass as a context."""

    table: DataFrame
    shards: Shards
    totals: CorpusTotals
    frequent_words: np.ndarray

    def save(self, folder: str) -> None:
        """Save the model to a new directory so that it outlives the Spark application."""
        written(self.table, f"{folder}/ngrams")
        encoded_words = base64.b64encode(
            self.frequent_words.astype("<i8").tobytes()
        ).decode()
        metadata = {
            "shards": self.shards.count,
            "totals": asdict(self.totals),
            "frequent_words": encoded_words,
        }
        filesystem.create_text_file(
            self.table.sparkSession, f"{folder}/model.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
        ngrams_df = spark.read.schema(parcels.SCHEMA).parquet(f"{folder}/ngrams")
        words = np.frombuffer(base64.b64decode(metadata["frequent_words"]), "<i8")
        return cls(
            ngrams_df,
            Shards(metadata["shards"]),
            CorpusTotals(**metadata["totals"]),
            words,
        )


def fit_katz(docs: DataFrame, order: int = 2, text_column: str = "text") -> KatzModel:
    """Fit a model with n-grams of up to `order` tokens on the full text of every document.

    Null text is treated as empty and contributes only its end token. Duplicate rows are all counted.
    With empty input, every word is out of vocabulary and has probability one. Only the count-of-counts
    and a bounded list of frequent words are collected to the driver; the table grows with the corpus.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts_df = docs.select(sanitize_text(text_column).alias("text"))
    frequent, (num_tokens, num_blocks) = frequent_words(texts_df)
    shards = Shards(num_tokens // SHARD_TOKENS + 1)
    frequent_broadcast = docs.sparkSession.sparkContext.broadcast(frequent)
    partial_counts_df = texts_df.mapInArrow(
        partial(
            _count_local_ngrams, frequent=frequent_broadcast, order=order, shards=shards
        ),
        parcels.SCHEMA,
    )
    counts = written(
        shards.thinned(partial_counts_df, num_blocks, values=1)
        .groupBy("address")
        .applyInArrow(
            lambda partial_counts: _merged(partial_counts, shards),
            f"{parcels.SCHEMA}, count_of_counts array<bigint>",
        )
    )
    totals = _compute_corpus_totals(counts, order, shards, num_tokens)
    return KatzModel(
        _with_backoff_masses(counts.drop("count_of_counts"), order, shards, totals),
        shards,
        totals,
        frequent,
    )


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the full text, including the end token. `base_score` is
    the same under a unigram baseline with add-one smoothing, and `n_known` counts the tokens seen in
    training. Null text is treated as empty. Rows with null or duplicate ids are all scored, other
    columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    shards = model.shards
    totals = model.totals
    encode = partial(
        _build_request_blocks,
        frequent=docs.sparkSession.sparkContext.broadcast(model.frequent_words),
    )
    blocks_df, metrics = materialize_with_metrics(
        texts_df.mapInArrow(
            encode,
            f"asker bigint, tokens bigint, doc_ids array<{id_type}>, stream binary",
        ),
        tokens="coalesce(sum(tokens), 0)",
        blocks="count(*)",
    )

    def get_lookup_keys(block: pa.RecordBatch, order: int) -> np.ndarray:
        return distinct_ngrams(
            parcels.deserialize_rows(block["stream"], 1)[:, 0], order
        )[0]

    # Look up one order at a time, highest first, so its shuffle files never share the disk with other lookup results.
    requests_df = blocks_df.select("asker", "stream")
    num_replicas = metrics["tokens"] // (2 * SHARD_TOKENS * shards.count) + 1
    responses_df = union_all(
        shards.look_up(
            model.table,
            order,
            requests_df,
            metrics["blocks"],
            partial(get_lookup_keys, order=order),
            num_replicas,
        )
        for order in range(len(totals.count_of_counts), 0, -1)
    )
    cogrouped = blocks_df.groupBy("asker").cogroup(responses_df.groupBy("asker"))
    return cogrouped.applyInArrow(
        lambda block, responses: _scores(block, responses, shards, totals),
        f"doc_id {id_type}, {_SCORES_SCHEMA}",
    )


def _count_local_ngrams(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, order: int, shards: Shards
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(frequent.value)
    for batch in split_batches(batches, BLOCK_BYTES):
        stream = encoder.stream(batch["text"])
        for length in range(1, order + 1):
            ngrams, ngram_idx = distinct_ngrams(stream, length)
            yield shards.addressed(ngrams, np.bincount(ngram_idx))


def _merged(partial_counts: pa.Table, shards: Shards) -> pa.Table:
    """Merge a shard's partial counts and add its count-of-counts, with buckets for 0 to 6 and for 7 or more.

    The n-gram ending in `START` is not an event. It is kept as the context of each text's first token.
    """
    address = partial_counts["address"][0].as_py()
    ngrams, (counts,) = shards.summed(partial_counts, values=1)
    statistics = np.zeros((len(ngrams), NUM_STATISTICS), np.int64)
    statistics[:, 0] = counts
    overflow_bucket = MAX_DISCOUNTED_COUNT + 2
    count_of_counts = np.bincount(
        statistics[ngrams[:, -1] != START, 0].clip(max=overflow_bucket),
        minlength=overflow_bucket + 1,
    )
    shard = _pack_shard(address, np.hstack([ngrams, statistics]))
    return shard.append_column("count_of_counts", pa.array([count_of_counts]))


def _pack_shard(address: int, rows: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "address": [address],
            "n_rows": [len(rows)],
            "parcel": parcels.serialize_rows(rows),
        }
    )


def _compute_corpus_totals(
    counts: DataFrame, order: int, shards: Shards, tokens: int
) -> CorpusTotals:
    count_of_counts = np.zeros((order, MAX_DISCOUNTED_COUNT + 3), np.int64)
    exploded_df = counts.selectExpr(
        f"address DIV {shards.count} AS row",
        "posexplode(count_of_counts) AS (count, ngrams)",
    )
    for order_idx, count, num_ngrams in (
        exploded_df.groupBy("row", "count").sum("ngrams").collect()
    ):
        count_of_counts[order_idx, count] = num_ngrams
    return CorpusTotals(
        tokens, int(count_of_counts[0].sum()), count_of_counts[:, :-1].tolist()
    )


def _with_backoff_masses(
    counts: DataFrame, order: int, shards: Shards, totals: CorpusTotals
) -> DataFrame:
    """Add each context's freed and covered mass, aggregated over the n-grams that extend it."""

    def unpack_events(
        shard: pa.RecordBatch | pa.Table,
    ) -> tuple[np.ndarray, np.ndarray]:
        length = shards.order_at(shard["asker"][0].as_py())
        rows = parcels.deserialize_rows(shard["parcel"], length + NUM_STATISTICS)
        rows = rows[rows[:, length - 1] != START]
        return rows[:, :length], rows[:, length]

    def get_distinct_suffixes(shard: pa.RecordBatch) -> np.ndarray:
        return factorize_rows(unpack_events(shard)[0][:, 1:])[0]

    def compute_partial_masses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, ngram_counts = unpack_events(shard)
        length = ngrams.shape[1]
        (suffixes, suffix_idx), (contexts, context_idx) = factorize_rows(
            ngrams[:, 1:]
        ), factorize_rows(ngrams[:, :-1])
        freed = UNIT * ngram_counts - totals.discounted(length, ngram_counts)
        covered = totals.discounted(
            length - 1, shards.answers(suffixes, responses)[:, 0]
        )[suffix_idx]
        sums = (
            sum_by_group(context_idx, mass, len(contexts)) for mass in (freed, covered)
        )
        return pa.table(shards.addressed(contexts, *sums))

    def merge_masses(shard: pa.Table, partial_masses: pa.Table) -> pa.Table:
        address = shard["address"][0].as_py()
        length = shards.order_at(address)
        rows = parcels.deserialize_rows(shard["parcel"], length + NUM_STATISTICS)
        mass_rows = parcels.deserialize_rows(partial_masses["parcel"], length + 2)
        row_idx = find_rows(mass_rows[:, :length], rows[:, :length])
        for column in (-2, -1):
            rows[:, column] = sum_by_group(row_idx, mass_rows[:, column], len(rows))
        return _pack_shard(address, rows)

    def build_context_table(length: int) -> DataFrame:
        higher_order_df = shards.of_order(counts, length + 1).selectExpr(
            "address AS asker", "parcel"
        )
        responses_df = shards.look_up(
            counts, length, higher_order_df, shards.count, get_distinct_suffixes
        )
        masses_df = (
            higher_order_df.groupBy("asker")
            .cogroup(responses_df.groupBy("asker"))
            .applyInArrow(compute_partial_masses, parcels.SCHEMA)
        )
        masses_df = shards.thinned(masses_df, shards.count, values=2)
        cogrouped = (
            shards.of_order(counts, length)
            .groupBy("address")
            .cogroup(masses_df.groupBy("address"))
        )
        return cogrouped.applyInArrow(merge_masses, parcels.SCHEMA)

    context_dfs = (
        materialize_and_clean_up(
            counts.sparkSession, partial(build_context_table, length)
        )
        for length in range(1, order)
    )
    return union_all([*context_dfs, shards.of_order(counts, order)])


def _build_request_blocks(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(frequent.value)
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(split_batches(batches, BLOCK_BYTES)):
        stream = encoder.stream(batch["text"])
        yield pa.record_batch(
            {
                "asker": [partition_id << 32 | batch_idx],
                "tokens": [len(stream)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "stream": parcels.serialize_rows(stream[:, None]),
            }
        )


def _scores(
    block: pa.Table, responses: pa.Table, shards: Shards, totals: CorpusTotals
) -> pa.Table:
    stream = parcels.deserialize_rows(block["stream"], 1)[:, 0]
    token_positions = np.flatnonzero(stream != START)
    start_positions = np.flatnonzero(stream == START)
    doc_offsets = start_positions - np.arange(len(start_positions))

    # Per order: the n-gram statistics and the index of the n-gram ending at each position. Order 0 is the empty context.
    empty_context_stats = [
        [totals.tokens, totals.freed(1) @ totals.count_of_counts[0], 0]
    ]
    stats_by_order = [(np.array(empty_context_stats), np.zeros(len(stream), np.int8))]
    for order in range(1, len(totals.count_of_counts) + 1):
        ngrams, ngram_idx = distinct_ngrams(stream, order)
        stats_by_order.append((shards.answers(ngrams, responses), ngram_idx))

    def compute_probabilities(order: int) -> tuple[np.ndarray | int, np.ndarray | int]:
        """Return each token's probability given the previous `order - 1` tokens, and that context's total mass."""
        if not order:
            return 1, 1
        lower_order_probs, lower_order_total = compute_probabilities(order - 1)
        (ngram_stats, ngram_idx), (context_stats, context_idx) = (
            stats_by_order[order],
            stats_by_order[order - 1],
        )
        count, freed, covered = context_stats.T
        pseudocount = UNIT * (freed == 0)
        context_idx = context_idx[token_positions - 1]
        total = (UNIT * count + pseudocount)[context_idx]
        backoff = (
            (freed + pseudocount)[context_idx]
            / total
            * (lower_order_total / (lower_order_total - covered[context_idx]))
        )
        discounted = totals.discounted(order, ngram_stats[:, 0])[
            ngram_idx[token_positions]
        ]
        return (
            np.where(discounted > 0, discounted / total, backoff * lower_order_probs),
            total,
        )

    unigram_stats, unigram_idx = stats_by_order[1]
    baseline_log_probs = np.log10(
        (unigram_stats[:, 0] + 1) / (totals.tokens + totals.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "n_tokens": np.diff(doc_offsets, append=len(token_positions)),
            "n_known": np.add.reduceat(
                (unigram_stats[:, 0] > 0)[unigram_idx[token_positions]],
                doc_offsets,
                dtype=np.int64,
            ),
            "base_score": np.add.reduceat(
                baseline_log_probs[unigram_idx[token_positions]], doc_offsets
            ),
            "score": np.add.reduceat(
                np.log10(compute_probabilities(len(stats_by_order) - 1)[0]), doc_offsets
            ),
        }
    )
