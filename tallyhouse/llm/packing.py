"""Pack documents into fixed-length token sequences, preserving document order.

Sequence boundaries are chosen by dynamic programming. The cost of a sequence is its padding, plus a
penalty if it splits a document: a small one at a sentence boundary, a larger one mid-sentence.
The best previous cut is a sliding-window minimum, which a monotonic queue finds in constant time.
The corpus is split into consecutive runs of a few megabytes, each solved exactly and in parallel.
This adds half a sequence of padding per run, or under 0.05%.
"""

from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.llm.arrays import ranges, release_memory
from tallyhouse.llm.tables import materialize_with_metrics
from tallyhouse.llm.tokens import Encoder
from tallyhouse.llm.words import sanitize_text
from tallyhouse.operators.ordering import running, running_sum, with_bucket_index

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
# The corpus is shuffled by ranges of consecutive ids. This caps the size of the range boundary array.
_MAX_ID_RANGES = 1 << 18
_TASK_BYTES = 256 << 20
# Mid-sentence cut candidates per window. Evaluating every position would be several times slower.
_INNER_CUT_CANDIDATES = 128


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the penalties for splitting a document, measured in padding tokens.

    A sentence is split only if the padding saved exceeds the difference between the two penalties.
    """

    window: int = 1024
    after_sentence: int = 8
    inside_sentence: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    costs: PackingCosts = PackingCosts(),
    eos_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    run_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and split them into pieces that fill sequences.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens`, a
    `sequence_id`, an `offset` in that sequence, and its `ids` as little-endian unsigned 32-bit integers.
    Sorting the pieces by sequence and offset reproduces the whole corpus in integer id order.
    Sequence ids are increasing but not contiguous, and do not depend on partitioning.

    A null or empty text yields only `eos_id`, and no text is truncated. Null ids sort first; rows
    with duplicate ids are all packed, ordered by text. Ties between equal-cost packings are broken
    in favour of later cuts. Other columns are ignored, and empty input returns no rows. The texts
    are shuffled once and tokenized once.
    """
    if costs.window < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_group(run: pa.Table) -> pa.Table:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        release_memory()
        return _pack_run(
            run.sort_by("position"), tokenizer_bc.value["encoder"], costs, eos_id
        )

    return (
        _assign_runs(texts, run_bytes)
        .groupBy("stretch", "run")
        .applyInArrow(pack_group, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    The ids are padded to `window`, unless the token count is a power of two and so fits a smaller window.
    """
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, {window} - int(n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS offsets",
            f"concat(aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)), {padding}) AS ids",
        )
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimise padding plus penalties.

    The first and last positions are always included, and consecutive cuts are at most `window` apart.
    The total token count is fixed, so each sequence is charged a full window instead of its padding.
    """
    cost = [0] * len(positions)
    previous = [0] * len(positions)
    # Monotonic queue: candidates in the window not dominated by a later one, in ascending cost order.
    queue = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - window
        while positions[queue[0]] < window_start:
            queue.popleft()
        previous[cut] = best = queue[0]
        cost[cut] = cut_cost = cost[best] + window + penalties[cut]
        while cost[queue[-1]] >= cut_cost:
            queue.pop()
        queue.append(cut)

    selected = [len(positions) - 1]
    while selected[-1]:
        selected.append(previous[selected[-1]])
    return [positions[cut] for cut in reversed(selected)]


def _assign_runs(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Add each document's id range (`stretch`), byte offset within that range (`position`) and `run`."""
    size = "octet_length(text) + 1L"
    sizes, metrics = materialize_with_metrics(
        texts.selectExpr("doc_id", f"{size} AS size"), bytes="coalesce(sum(size), 0)"
    )
    range_bytes = max(run_bytes, metrics["bytes"] // _MAX_ID_RANGES + 1)
    n_ranges = metrics["bytes"] // range_bytes + 1
    n_tasks = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        metrics["bytes"] // _TASK_BYTES,
    )
    first_ids = (
        running(
            sizes,
            [],
            ["doc_id", "size"],
            slice_rows=16,
            bytes_so_far=running_sum("size"),
        )
        .filter(
            f"bytes_so_far DIV {range_bytes} > (bytes_so_far - size) DIV {range_bytes}"
        )
        .agg(expr("sort_array(collect_set(doc_id))"))
    )
    byte_offset = f"sum({size}) OVER (PARTITION BY stretch ORDER BY doc_id, text ROWS UNBOUNDED PRECEDING) - ({size})"
    return (
        with_bucket_index(
            texts.withColumn("first_ids", first_ids.scalar()),
            "stretch",
            "doc_id",
            "first_ids",
            n_ranges,
        )
        .drop("first_ids")
        .repartitionById(min(n_ranges, n_tasks), "stretch")
        .selectExpr("*", f"{byte_offset} AS position")
        .selectExpr("*", f"position DIV {run_bytes * 5 // 4} AS run")
    )


def _pack_run(
    run: pa.Table, encoder: Encoder, costs: PackingCosts, eos_id: int
) -> pa.Table:
    text_ids, text_bounds = encoder.encode(run["text"].combine_chunks())
    ids = np.insert(text_ids, text_bounds[1:], eos_id).astype("<u4", copy=False)
    doc_bounds = text_bounds + np.arange(len(text_bounds))
    sentence_ends = encoder.sentence_ends(text_ids)
    doc_idx = np.searchsorted(text_bounds, sentence_ends, "right") - 1
    sentence_ends = (sentence_ends + doc_idx)[sentence_ends > text_bounds[doc_idx]]

    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_bounds, sentence_ends, costs), costs.window
        )
    )
    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    seq_idx = np.searchsorted(cuts, starts, "right") - 1
    # Sequence ids cannot overlap with the next run's, even at two tokens per byte.
    first_sequence_id = run["stretch"][0].as_py() << 40 | 2 * run["position"][0].as_py()
    buffers = [None, pa.py_buffer(4 * piece_bounds), pa.py_buffer(ids)]
    return pa.table(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": starts - cuts[seq_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        }
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, costs: PackingCosts
) -> tuple[list, list]:
    """Return the positions where a sequence may end, and their penalties."""
    penalty = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalty[sentence_ends] = costs.after_sentence
    penalty[doc_bounds] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    lengths = np.diff(boundaries)
    stride = max(costs.window // _INNER_CUT_CANDIDATES, 1)
    is_long = lengths > min(costs.inside_sentence - costs.after_sentence, costs.window)
    n_inner_cuts = np.where(is_long, (lengths - 1) // stride, 0)
    penalty[
        np.repeat(boundaries[:-1], n_inner_cuts) + stride * ranges(1, n_inner_cuts)
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalty >= 0)
    return positions.tolist(), penalty[positions].tolist()
