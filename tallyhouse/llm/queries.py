"""Queries that run the corpus operators with production settings on the tables at a given location.

They read `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text),
`embeddings` (vec_id, embedding, label) and `pages` (page_id, url, html). Queries that train on documents
exclude a fixed fold and flag it as `held_out`, so that their results can be evaluated on unseen rows.
"""

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, expr, lit, lower

from tallyhouse.llm.clustering import cluster_vectors
from tallyhouse.llm.compression import compress_vectors
from tallyhouse.llm.decontamination import find_quotations
from tallyhouse.llm.extraction import extract_main_text, fit_extractor
from tallyhouse.llm.jaccard import find_near_duplicate_components
from tallyhouse.llm.katz import fit_katz, score_texts
from tallyhouse.llm.language import identify_language, fit_language_model
from tallyhouse.llm.neighbours import build_index, calibrate, search_index
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.top_k import nearest_by_inner_product
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_filter import apply_url_rules
from tallyhouse.plans.parallelism import prepare_skew_join_lookup

SHARDS = 40
TOXICITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/') AS rules(verdict, host, path)
"""


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the production tokenizer's path in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that quote benchmark items, with the item count, the best match and its word span."""
    matches = find_quotations(
        read_table(spark, location, "documents"),
        read_table(spark, location, "benchmark"),
    )
    best_match = "get(quotations, int(array_position(quotations.similarity, array_max(quotations.similarity))) - 1)"
    return matches.selectExpr(
        "doc_id", "size(quotations) AS n_items", f"{best_match} AS closest"
    ).selectExpr(
        "doc_id",
        "n_items > 0 AS contaminated",
        "coalesce(closest.similarity, 0) AS similarity",
        "n_items",
        "closest.item_id",
        "closest.first_word",
        "closest.n_words",
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, location, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~_is_held_out(4)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4), "lang_pred", col("lang_score").alias("score")
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shuffled shard and slot, size and checksum. Shards are balanced by row count."""
    digests = read_table(spark, location, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(digests, SHARDS).selectExpr(
        *digests.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_documents(
        read_table(spark, location, "documents"), tokenizer_file()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_table(spark, location, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, location, "labels").filter(~_is_held_out(4))
    )
    score = col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out(4),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return find_near_duplicate_components(read_table(spark, location, "documents"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five others with the highest inner product."""
    embeddings = read_table(spark, location, "embeddings")
    return nearest_by_inner_product(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, steps=256
    )


def approximate_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find 20 nearest neighbours at a calibrated recall of 0.95."""
    embeddings = read_table(spark, location, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    return search_index(
        index, queries, k=20, leaves=calibrate(index, queries, k=20).leaves
    )


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with cluster and total inertia and a centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, location, "embeddings"), clusters=8, dimensions=64, seed=3
    )
    inertia = dict(clustering.members.groupBy("cluster").sum("distance").collect())

    def lookup_by_cluster(values: list, dtype: str) -> Column:
        return array(*map(lit, values)).cast(f"array<{dtype}>")[col("cluster")]

    return clustering.members.select(
        "*",
        lookup_by_cluster(
            [inertia.get(i, 0) for i in range(len(clustering.centroids))], "long"
        ).alias("cluster_inertia"),
        lit(sum(inertia.values())).cast("long").alias("inertia"),
        lookup_by_cluster(list(map(_digest, clustering.centroids)), "string").alias(
            "centroid_sha256"
        ),
    )


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """Quantize each embedding to a 16-entry code, with its error, its label's total error and a codebook digest."""
    compression = compress_vectors(
        read_table(spark, location, "embeddings"), kept_columns=["label"]
    )
    label_errors = compression.codes.groupBy(col("label").alias("summed_label")).agg(
        F.sum("error").alias("label_error")
    )
    return compression.codes.join(
        prepare_skew_join_lookup(label_errors), expr("label <=> summed_label")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(_digest(compression.codebooks)).alias("codebooks_sha256"),
    )


def document_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model trained on six sevenths of the documents."""
    docs = read_table(spark, location, "documents")
    model = fit_katz(docs.filter(~_is_held_out(7)))
    train_tokens = lit(model.totals.tokens).cast("bigint").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's extracted main text and its length."""
    pages = read_table(spark, location, "pages")
    return extract_main_text(pages, fit_extractor()).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    return apply_url_rules(
        read_table(spark, location, "pages"), spark.sql(URL_RULES)
    ).drop("url")


def _is_held_out(n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == 2).alias("held_out")


def _digest(integers: np.ndarray) -> str:
    return hashlib.sha256(
        ",".join(map(str, integers.ravel().tolist())).encode()
    ).hexdigest()
