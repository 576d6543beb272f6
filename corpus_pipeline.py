"""Pipeline that turns raw documents into packed training sequences.

Four filters run in sequence, each on the full output of the previous one, and the remaining documents
are packed. Each stage takes a session, its input documents and the table location. Filters preserve the
input columns. Their models are trained on the labelled tables at that location, regardless of the input.

Null or empty texts have no language and are dropped by the first stage; each later stage keeps them
when run on its own. Texts are never truncated, other columns pass through regardless of their names,
and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.llm.decontamination import find_quotations
from tallyhouse.llm.jaccard import remove_near_duplicates
from tallyhouse.llm.language import (
    identify_language,
    fit_thresholds,
    fit_language_model,
)
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import TOXICITY_THRESHOLD, read_table, tokenizer_file
from tallyhouse.llm.tables import pack_columns, materialize_and_clean_up
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.plans.staging import output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not meet the fitted threshold of any labelled language."""
    training_df = read_table(spark, sf_dir, "documents")
    model = fit_thresholds(fit_language_model(training_df), training_df)
    return (
        identify_language(_wrap_documents(docs), model)
        .filter("lang_fits")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above `TOXICITY_THRESHOLD`."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_wrap_documents(docs), model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. For a repeated id, keep the row that was compared."""
    return remove_near_duplicates(docs)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    annotated_df = find_quotations(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter("size(quotations) = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token ids as segments of packed 1,024-token sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_quotations),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage's result is written to Parquet and read back, so losing an executor reruns only its own
    tasks. Results go under the new folder `output`, or under the shared checkpoint folder by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = output_folder(spark, output)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), f"{folder}/{name}"
        )
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a `document` struct, so operators cannot overwrite input columns."""
    return docs.select("text", pack_columns(docs).alias("document"))
