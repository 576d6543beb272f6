"""Product quantization: compress vectors to one byte per subvector, using codebooks trained on all vectors.

Based on Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011). Vectors
are split into tiles, and each subspace of a tile into `hilbert_blocks`. The blocks are materialized
once and scanned in every round, which emits only the count and sums for each codebook entry. Nothing
else is shuffled, and integer arithmetic makes the result independent of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tallyhouse.llm import vectors
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    serialize_arrays,
    get_parent_indices,
    ranges,
    deserialize_arrays,
)
from tallyhouse.llm.hilbert_blocks import HilbertBlocks
from tallyhouse.llm.tables import (
    pack_columns,
    load_with_model,
    save_with_model,
    written,
    materialize_and_clean_up,
)
from tallyhouse.llm.words import to_utf8_buffer

# Larger tiles give tighter bounding boxes, and therefore fewer candidate entries.
TILE_VALUES = 1 << 22


@dataclass(frozen=True)
class Compression:
    """Integer `codebooks` of shape (parts, entries, part_width), and `codes` with each vector's `code` and `error`."""

    codebooks: np.ndarray
    steps: int
    codes: DataFrame

    def save(self, folder: str) -> None:
        """Save the codes and their codebooks to a new folder that outlives the Spark application."""
        model = {
            "shape": self.codebooks.shape,
            "codebooks": self.codebooks.ravel().tolist(),
        }
        save_with_model(self.codes, folder, **model, steps=self.steps)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Compression":
        codes_df, model = load_with_model(spark, folder)
        return cls(
            np.array(model["codebooks"], np.int64).reshape(model["shape"]),
            model["steps"],
            codes_df,
        )


def compress_vectors(
    rows: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    kept_columns: Sequence[str] = (),
) -> Compression:
    """Encode each vector as a binary `code` of one codebook entry per subvector, with its squared reconstruction `error`.

    Each component x is quantized to `floor(steps * x)`. Each subspace's codebook is initialized from the
    `entries` vectors with the smallest ids. Each round assigns every subvector to its nearest entry,
    breaking ties by lowest index, and updates each entry to the floor of its subvectors' mean. Unused
    entries are unchanged. A final assignment runs after the last round.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Each vector is
    split into `parts` equal subvectors based on its own length, zero-padded at the end, and each
    subvector is then zero-padded to match those of the longest vector. Duplicate rows are kept, and rows
    with the same id are ordered by vector. With fewer vectors than `entries`, there is one entry per vector,
    so empty input produces none. The output retains the id and `kept_columns`, except any named `code` or
    `error`, and drops other columns. An `error` that overflows bigint fails the job.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0:
        raise ValueError(
            "there must be at least one part, from 1 to 256 entries, and no fewer than 0 rounds"
        )
    valid_df = _filter_valid_vectors(rows, id_column, vector_column, kept_columns)
    max_length = valid_df.agg(F.max(size("vector"))).first()[0] or 1
    seeds = (
        valid_df.select("id", "vector")
        .orderBy("id", "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    codebooks = _split_into_subvectors(
        seeds.combine_chunks(), parts, -(-max_length // parts), steps
    ).astype(np.int64)
    return _fit_and_encode(valid_df, codebooks, steps, rounds if len(seeds) else 0)


def encode_vectors(
    rows: DataFrame,
    compression: Compression,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    kept_columns: Sequence[str] = (),
) -> Compression:
    """Encode new vectors with existing codebooks, so that old and new codes are compatible.

    Rows are filtered as in `compress_vectors`, and nothing is shuffled. Raises ValueError if a vector
    cannot be encoded because the codebooks have too few dimensions or no entries.
    """
    valid_df = _filter_valid_vectors(rows, id_column, vector_column, kept_columns)
    max_length, (parts, entries, part_width) = (
        valid_df.agg(F.max(size("vector"))).first()[0],
        compression.codebooks.shape,
    )
    if max_length is not None and (max_length > parts * part_width or not entries):
        raise ValueError(
            f"{entries} entries for {parts * part_width} components cannot code a vector of {max_length}"
        )
    return _fit_and_encode(valid_df, compression.codebooks, compression.steps, rounds=0)


def decompress_vectors(
    compression: Compression, vector_column: str = "embedding"
) -> DataFrame:
    """Add the reconstructed vector to each encoded row, using the midpoint of each quantization bin."""
    codebooks_bc = compression.codes.sparkSession.sparkContext.broadcast(
        (compression.codebooks + 0.5) / compression.steps
    )

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        parts, _, part_width = codebooks_bc.value.shape
        values = codebooks_bc.value[
            np.arange(parts),
            np.frombuffer(to_utf8_buffer(codes)[0], np.uint8).reshape(-1, parts),
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * parts * part_width, values.ravel()
        )

    return compression.codes.withColumn(vector_column, decode("code"))


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, kept_columns: Sequence[str]
) -> DataFrame:
    passthrough = pack_columns(
        rows.select(*dict.fromkeys([id_column, *kept_columns])), "code", "error"
    ).alias("row")
    return vectors.filter_finite_vectors(rows, id_column, vector_column, passthrough)


def _fit_and_encode(
    valid_df: DataFrame, codebooks: np.ndarray, steps: int, rounds: int
) -> Compression:
    parts, _, part_width = codebooks.shape
    to_subvectors = partial(
        _split_into_subvectors, parts=parts, part_width=part_width, steps=steps
    )

    def build_codes() -> DataFrame:
        nonlocal codebooks
        row_type, broadcast = (
            valid_df.schema["row"].dataType.toNullable(),
            valid_df.sparkSession.sparkContext.broadcast,
        )
        to_tiles = partial(
            _build_tiles,
            rows=vectors.tile_rows(TILE_VALUES, parts * part_width),
            cut=to_subvectors,
        )
        tile_schema = (
            StructType().add("rows", ArrayType(row_type)).add("blocks", BinaryType())
        )
        tiles_df = written(valid_df.mapInArrow(to_tiles, tile_schema))
        for _ in range(rounds):
            totals_df = tiles_df.select("blocks").mapInArrow(
                partial(_compute_codebook_totals, shared=broadcast(codebooks)),
                "n array<bigint>",
            )
            codebooks = vectors.floored_means(vectors.summed(totals_df, "n"), codebooks)
        output_schema = (
            StructType()
            .add("row", row_type)
            .add("code", BinaryType())
            .add("error", LongType())
        )
        return tiles_df.mapInArrow(
            partial(_encode_tiles, shared=broadcast(codebooks)), output_schema
        ).select("row.*", "code", "error")

    codes_df = materialize_and_clean_up(valid_df.sparkSession, build_codes)
    return Compression(codebooks, steps, codes_df)


def _split_into_subvectors(
    lists: pa.Array, parts: int, part_width: int, steps: int
) -> np.ndarray:
    """Split and quantize vectors into an integer array of shape (parts, vectors, part_width)."""
    lengths = lists.value_lengths().to_numpy()
    if (lengths == parts * part_width).all():
        matrix = vectors.as_matrix(lists, parts * part_width).reshape(
            -1, parts, part_width
        )
    else:
        row_idx = get_parent_indices(lengths_to_offsets(lengths))
        matrix = np.zeros((len(lists), parts, part_width))
        matrix[
            row_idx, *np.divmod(ranges(0, lengths), -(-lengths // parts)[row_idx])
        ] = lists.flatten().to_numpy()
    return vectors.quantize_matrix(matrix, steps).transpose(1, 0, 2)


def _build_tiles(
    batches: Iterator[pa.RecordBatch], rows: int, cut: partial
) -> Iterator[pa.RecordBatch]:
    for tile in vectors.tiles(batches, rows):
        blocks = serialize_arrays(
            *(
                array
                for points in cut(tile["vector"])
                for array in HilbertBlocks.of(points)
            )
        )
        yield pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays([0, len(tile)], tile["row"]),
                "blocks": [blocks],
            }
        )


def _deserialize_tile_parts(
    tile: pa.Scalar, codebooks: np.ndarray
) -> Iterator[tuple[HilbertBlocks, np.ndarray]]:
    return zip(
        map(
            HilbertBlocks._make,
            batched(deserialize_arrays(tile), len(HilbertBlocks._fields)),
        ),
        codebooks,
    )


def _compute_codebook_totals(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch["blocks"]):
        totals = [
            blocks.totals(codebook)
            for blocks, codebook in _deserialize_tile_parts(tile, shared.value)
        ]
        yield pa.record_batch({"n": [np.ravel(totals)]})


def _encode_tiles(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for rows, tile in (
        pair for batch in batches for pair in zip(batch["rows"], batch["blocks"])
    ):
        part_codes, part_errors = zip(
            *(
                blocks.encoded(codebook)
                for blocks, codebook in _deserialize_tile_parts(tile, shared.value)
            )
        )
        errors = np.sum(
            part_errors,
            axis=0,
            dtype=vectors.integer_type(sum(map(vectors.magnitude, part_errors))),
        )
        code_buffer = pa.py_buffer(np.column_stack(part_codes).astype(np.uint8))
        codes = pa.Array.from_buffers(
            pa.binary(len(part_codes)), len(errors), [None, code_buffer]
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "row": rows.values,
                "code": codes,
                "error": vectors.as_bigints(errors, "an error"),
            }
        )
