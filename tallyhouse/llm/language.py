"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter has
a fixed random sign vector. A trigram is encoded by permuting its letter vectors by position and
multiplying them. Text profiles and language prototypes are sums of trigram vectors. The predicted
language is the one whose prototype has the highest cosine similarity to the text's profile.

Trigrams are weighted by the square root of their count so that repeated words do not dominate.
Weights are integers, so results do not depend on how rows are batched or partitioned.

A text in an unseen language still has a nearest prototype. Such texts are detected by a similarity
far below the expected value, which increases with text length and is estimated from held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    median,
    pmod,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    factorize_values,
    find_rows,
    hash64,
    get_parent_indices,
)
from tallyhouse.llm.words import (
    slice_by_bytes,
    split_batches,
    to_utf8_buffer,
    sanitize_text,
)

UNDETERMINED = "und"
# Limits the size of the prototype matrix, which is broadcast to every executor.
MAX_LANGUAGES = 4096

_LETTER_BITS = 21
_WEIGHT_STEPS = 4
_TRIGRAM_BATCH_SIZE = 128
# Text length is measured in distinct trigrams. Bucket boundaries grow by a factor of sqrt(2).
_LENGTH_BUCKETS = 32
_COSINE_STEPS = 100
_MIN_EXAMPLES_FOR_MEDIAN = 5


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, each with a unit-length prototype.

    `floors` holds the minimum cosine similarity to accept a prediction, by language and length bucket.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    floors: np.ndarray


def fit_language_model(
    examples: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    dimensions: int = 2048,
) -> LanguageModel:
    """Fit one prototype per language from the trigram counts of all examples.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    Empty input produces a model with no languages. `dimensions` must be a multiple of 64.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")
    labelled = examples.select(
        col(lang_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    prototypes = (
        labelled.filter("lang IS NOT NULL")
        .mapInArrow(_trigram_counts, "lang string, trigram bigint, n bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            lambda batches: _partial_prototypes(batches, dimensions),
            "lang string, bundle array<double>",
        )
        .selectExpr("lang", "posexplode(bundle) AS (place, value)")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(place, value))).value AS bundle"))
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} holds more than {MAX_LANGUAGES} languages")
    vector_sums = (
        prototypes["bundle"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    thresholds = np.zeros((len(vector_sums), _LENGTH_BUCKETS))
    return LanguageModel(
        tuple(prototypes["lang"].to_pylist()), _l2_normalize(vector_sums), thresholds
    )


def fit_thresholds(
    model: LanguageModel,
    examples: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    median_fraction: float = 0.6,
) -> LanguageModel:
    """Return the model with thresholds set to `median_fraction` of the median held-out cosine similarity.

    Examples are split into two folds by text hash, and each is scored against its language's prototype
    from the other fold. Medians are computed per language and length bucket. A bucket with too few
    examples falls back to the nearest bucket with enough, scaled down if that bucket holds longer texts.
    A language with too few examples in every bucket has no threshold.
    """
    if not model.languages:
        return model
    text = sanitize_text(text_column)
    lang_index = (
        array_position(lit(list(model.languages)), col(lang_column).cast("string")) - 1
    )
    folds = examples.select(
        (2 * lang_index + pmod(xxhash64(text), 2)).alias("lang"), text.alias("text")
    )
    folds = folds.filter("lang >= 0")
    fold_model = fit_language_model(folds, dimensions=model.prototypes.shape[1])
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (list(map(int, fold_model.languages)), fold_model.prototypes)
    )
    medians = (
        folds.mapInArrow(
            lambda batches: _score_held_out(batches, *broadcast_model.value),
            "language long, length long, cosine long",
        )
        .groupBy("language", "length")
        .agg(median("cosine").alias("median"), count("*").alias("examples"))
        .filter(f"examples >= {_MIN_EXAMPLES_FOR_MEDIAN}")
        .groupBy("language")
        .agg(expr("sort_array(collect_list(struct(length, median)))"))
    )
    thresholds = np.zeros_like(model.floors)
    buckets = np.arange(_LENGTH_BUCKETS)
    for language, bucket_stats in medians.collect():
        fitted_buckets, bucket_medians = np.array(bucket_stats).T
        nearest = np.abs(buckets[:, None] - fitted_buckets).argmin(axis=1)
        # As texts get shorter, cosine similarity decreases no faster than the square root of the length.
        scale = 2.0 ** (np.minimum(buckets - fitted_buckets[nearest], 0) / 4)
        thresholds[language] = (
            median_fraction * scale * bucket_medians[nearest] / _COSINE_STEPS
        )
    return replace(model, floors=thresholds)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `lang_score` (cosine similarity, 0 if negative) and `lang_fits` (score meets the threshold).

    Texts are never truncated. A text that is null or has no letters gets `und`, score 0 and a false
    `lang_fits`, as does every text if the model has no languages. Ties are broken alphabetically.
    Existing columns with these names are overwritten; all others are preserved. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.prototypes, model.floors)
    )
    labels = [*model.languages, UNDETERMINED]
    output_columns = ["lang_pred", "lang_score", "lang_fits"]

    @arrow_udf("lang_pred string, lang_score double, lang_fits boolean")
    def predict(texts: pa.Array) -> pa.Array:
        prototypes, thresholds = broadcast_model.value
        predictions = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        meets_threshold = np.zeros(len(texts), bool)
        for chunk in slice_by_bytes(texts) if len(labels) > 1 else ():
            cosines, length_buckets = _cosine_similarities(texts[chunk], prototypes)
            predictions[chunk][length_buckets >= 0] = cosines.argmax(axis=1)[
                length_buckets >= 0
            ]
            scores[chunk] = cosines.max(axis=1).clip(0, 1)
            meets_threshold[chunk] = (length_buckets >= 0) & (
                scores[chunk] >= thresholds[cosines.argmax(axis=1), length_buckets]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(predictions), scores, meets_threshold],
            output_columns,
        )

    predicted = predict(sanitize_text(text_column))
    return docs.withColumns({name: predicted[name] for name in output_columns})


def _cosine_similarities(
    texts: pa.Array, prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cosine similarity to each prototype, and its length bucket (-1 if it has no letters)."""
    trigrams, offsets = _extract_trigrams(texts)
    distinct, codes = factorize_values(trigrams)
    pairs, counts = np.unique(
        codes * len(texts) + get_parent_indices(offsets), return_counts=True
    )
    trigram_indices, text_indices = np.divmod(pairs, len(texts))
    profiles = np.zeros((len(texts), prototypes.shape[1]), np.float32)
    _accumulate_trigram_vectors(
        profiles, text_indices, distinct, trigram_indices, counts
    )
    length_buckets = np.searchsorted(
        1 << np.arange(_LENGTH_BUCKETS),
        np.bincount(text_indices, minlength=len(texts)) ** 2,
        "right",
    )
    return (_l2_normalize(profiles) @ prototypes.T).round(12), length_buckets - 1


def _score_held_out(
    batches: Iterator[pa.RecordBatch], fold_ids: list[int], prototypes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's quantized cosine similarity to its language's other fold, if that fold exists."""
    for batch in split_batches(batches):
        text_folds, (cosines, length_buckets) = batch[
            "lang"
        ].to_numpy(), _cosine_similarities(batch["text"], prototypes)
        other_fold_indices = find_rows(
            text_folds[:, None] ^ 1, np.array(fold_ids, np.int64)[:, None]
        )
        rows = np.flatnonzero((other_fold_indices >= 0) & (length_buckets >= 0))
        quantized = np.rint(
            _COSINE_STEPS * cosines[rows, other_fold_indices[rows]]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "language": text_folds[rows] // 2,
                "length": length_buckets[rows],
                "cosine": quantized,
            }
        )


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        languages = batch["lang"].dictionary_encode()
        for lang_index, language in enumerate(languages.dictionary):
            trigrams, _ = _extract_trigrams(
                batch["text"].filter(languages.indices.to_numpy() == lang_index)
            )
            distinct, counts = pa.array(trigrams).value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "trigram": distinct,
                    "n": counts,
                }
            )


def _partial_prototypes(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        vector_sums = np.zeros((len(languages.dictionary), dimensions))
        trigrams = batch["trigram"].to_numpy()
        counts = batch["n"].to_numpy()
        _accumulate_trigram_vectors(
            vector_sums,
            languages.indices.to_numpy(),
            trigrams,
            np.arange(len(batch)),
            counts,
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary,
                "bundle": pa.array(list(vector_sums), pa.list_(pa.float64())),
            }
        )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase trigram centred on each letter, packed into an integer, and the per-text offsets.

    All non-letters map to the same separator, so trigrams also capture word boundaries.
    """
    joined, _ = to_utf8_buffer(
        pc.binary_join_element_wise(
            pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
        )
    )
    code_points = np.frombuffer(
        f"{joined.decode()} ".encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    lowercase_map = np.bincount(code_points)
    for code_point in np.flatnonzero(lowercase_map):
        lowercase_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_map[code_points]
    letter_positions = np.flatnonzero(letters[1:-1] > 0)
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )[letter_positions]
    text_ends = np.cumsum(pc.utf8_length(texts).to_numpy() + 1)
    return trigrams, np.searchsorted(letter_positions, np.append(0, text_ends))


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors, 64 signs per integer. A set bit means -1, so multiplication is XOR."""
    vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        letter_vectors = hash64(letters[:, None] << 32 | np.arange(dimensions // 64))
        vectors ^= np.roll(letter_vectors, position, axis=1)
    return vectors


def _accumulate_trigram_vectors(
    vector_sums: np.ndarray,
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    trigram_indices: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add the vector of `trigrams[trigram_indices[i]]` to `vector_sums[row_indices[i]]` in place.

    The weight scales with the square root of `counts[i]`. `trigram_indices` must be sorted ascending,
    so that each batched matrix product involves only the affected rows.
    """
    vectors = _encode_trigrams(trigrams, vector_sums.shape[1]).view(np.uint8)
    weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        signs = 1 - 2 * np.unpackbits(
            vectors[start : start + _TRIGRAM_BATCH_SIZE], axis=1
        ).view(np.int8)
        chunk = slice(*np.searchsorted(trigram_indices, [start, start + len(signs)]))
        rows, inverse = np.unique(row_indices[chunk], return_inverse=True)
        matrix = np.zeros((len(rows), len(signs)), vector_sums.dtype)
        matrix[inverse, trigram_indices[chunk] - start] = weights[chunk]
        vector_sums[rows] += matrix @ signs.astype(vector_sums.dtype)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
