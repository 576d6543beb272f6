"""Toxicity scoring with a factorization machine over hashed terms.

The model can learn feature interactions that a linear model cannot, such as a word that is harmless
alone but insulting alongside the mention of a group. A term is the hash bucket of a word or one of its
stems, so inflected forms share parameters. The model is implemented in `factorization`.

Training examples are split into partitions small enough for one task. Each task fits a full model, and
the models are averaged (Zhang, Duchi and Wainwright, "Communication-efficient algorithms for
statistical optimization", 2013). Training is thus one Spark job and collects no examples to the driver.
"""

from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tallyhouse.llm.arrays import (
    serialize_arrays,
    hash64,
    get_parent_indices,
    release_memory,
    deserialize_arrays,
)
from tallyhouse.llm.factorization import (
    EXAMPLES_PER_STEP,
    FactorizationMachine,
    Step,
    average_machines,
    fit_machine,
    logistic,
)
from tallyhouse.llm.tables import (
    bounded_sample,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.llm.vectors import tiles
from tallyhouse.llm.words import Words, slice_by_bytes, split_batches, sanitize_text

BUCKETS = 1 << 22
STEM_BYTES = (4, 6)
# Target partition size, summing each example's distinct terms: roughly ten thousand typical documents.
SHARE_TERMS = 6 << 20

_EXAMPLE_SCHEMA = "family bigint, toxic boolean, terms array<int>, counts array<int>"


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rank: int = 8,
    max_examples: int = 50_000,
) -> FactorizationMachine:
    """Fit a model with `rank` latent factors per term on the documents labelled 0 or 1 in `labels`.

    Trains on all terms of up to `max_examples` labelled documents, sampled by id hash. Exact duplicates
    and most near-duplicates collapse into one example, whose weight grows logarithmically with their
    count; otherwise every rare word in a heavily duplicated toxic text would look toxic.

    Null labels and ids are ignored, and an id with conflicting labels is toxic. If the training set is
    empty or has a single class, the model predicts a constant score, high only if all examples were toxic.
    """
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled_df = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
        )
        .filter("toxic IS NOT NULL")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("id"), "id", "left_semi")
    )
    sample_df, label_counts = materialize_with_metrics(
        bounded_sample(labelled_df, max_examples, "id"),
        all="count(*)",
        toxic="count_if(toxic)",
    )
    if label_counts["toxic"] in (0, label_counts["all"]):
        bias = float(
            np.log(
                (label_counts["toxic"] + 0.1)
                / (label_counts["all"] - label_counts["toxic"] + 0.9)
            )
        )
        return FactorizationMachine(
            np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((0, rank))
        )

    def fit_partition_models() -> DataFrame:
        examples_df, metrics = materialize_with_metrics(
            texts_df.join(sample_df.hint("broadcast"), "id")
            .mapInArrow(_featurize_batches, _EXAMPLE_SCHEMA)
            .groupBy("family", "toxic")
            .agg(
                expr("min(struct(terms, counts)) AS first"),
                expr("1 + ln(count(*)) AS importance"),
            )
            .selectExpr(
                "xxhash64(family, toxic) AS draw", "toxic", "importance", "first.*"
            ),
            terms="sum(size(terms))",
        )
        num_partitions = metrics["terms"] // SHARE_TERMS + 1
        partitioned_df = examples_df.repartitionById(
            num_partitions, expr(f"int(pmod(draw, {num_partitions}))")
        ).sortWithinPartitions("draw")
        return partitioned_df.mapInArrow(
            lambda share: _fit_partition(share, rank), "share bigint, machine binary"
        )

    partition_models = (
        materialize_and_clean_up(docs.sparkSession, fit_partition_models)
        .toArrow()
        .sort_by("share")
    )
    return average_machines(
        [
            FactorizationMachine(*deserialize_arrays(serialized_model))
            for serialized_model in partition_models["machine"]
        ]
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_column: str = "text"
) -> DataFrame:
    """Add a `toxicity` column with the probability that the whole text is toxic.

    Null or empty texts are scored as having no informative terms, and identical texts get the same score.
    An existing `toxicity` column is replaced and other columns are preserved. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    @arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        logits = np.zeros(len(texts))
        local_model = FactorizationMachine(*broadcast_model.value)
        for chunk in slice_by_bytes(texts):
            logits[chunk] = local_model.log_odds(
                *_hash_terms(Words.alphanumeric(texts[chunk])), chunk.stop - chunk.start
            )
        return pa.array(logistic(logits).round(12))

    return docs.withColumn("toxicity", predict_probability(sanitize_text(text_column)))


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and stem."""
    stems = [words.stems(size) for size in STEM_BYTES]
    hashes = np.concatenate(
        [words.hashes(), *(hash64(stem.hashes()) for stem in stems)]
    )
    return np.concatenate(
        [get_parent_indices(tokens.bounds) for tokens in (words, *stems)]
    ), (hashes & BUCKETS - 1).astype(np.int32)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct terms, their counts, and its minimum shingle hash as the deduplication key `family`."""
    for batch in split_batches(batches):
        words = Words.alphanumeric(batch["text"])
        shingles, offsets = words.shingle_hashes(5)
        min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, get_parent_indices(offsets), shingles.view(np.int64))
        text_idx, term_ids = _hash_terms(words)
        text_term_keys, counts = np.unique(
            text_idx * BUCKETS + term_ids, return_counts=True
        )
        offsets = np.searchsorted(text_term_keys, np.arange(len(batch) + 1) * BUCKETS)
        terms, counts = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (text_term_keys % BUCKETS, counts)
        )
        yield pa.record_batch(
            {
                "family": min_hashes,
                "toxic": batch["toxic"],
                "terms": terms,
                "counts": counts,
            }
        )


def _fit_partition(
    share: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    def build_minibatch(examples: pa.RecordBatch) -> Step:
        coo_arrays = pc.list_parent_indices(examples["terms"]), *map(
            pc.list_flatten, examples.select(["terms", "counts"])
        )
        return Step.of(
            *map(np.asarray, (*coo_arrays, examples["toxic"], examples["importance"]))
        )

    if minibatches := list(map(build_minibatch, tiles(share, EXAMPLES_PER_STEP))):
        serialized_model = serialize_arrays(*astuple(fit_machine(minibatches, rank)))
        minibatches.clear()
        release_memory()
        yield pa.record_batch(
            {"share": [TaskContext.get().partitionId()], "machine": [serialized_model]}
        )
