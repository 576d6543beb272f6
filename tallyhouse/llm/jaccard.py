"""Exact Jaccard similarity self-join of documents on their word shingles.

See `segments` for the signature scheme. The join has five steps:

1. Deduplicate identical texts, keeping one representative of each.
2. Count whole segments across the corpus. A set with more than H unique segments can spend its entire
   probe budget without hitting another set, so it has no match. This filters out most documents.
3. Precluster the remaining sets. The head of a segment's posting list is the set with the fewest unique
   segments, and a set's `leader` is the most frequent head of its lists. In a group of edited copies,
   that is the original. Sets are sorted by leader and split into small blocks, and the links within a
   block and to its leaders form *preclusters* (the `clan` column). This costs one block comparison per
   set, regardless of group size.
4. Prune by overlap. More links within a precluster cannot change the components, so a set remains a
   candidate only if enough of its shingles occur in other preclusters. That count also gives an upper
   bound on the size of its matches (the `reach` column).
5. Use `jaccard_index` to find all links between the candidates, merging preclusters into connected components.

Every link is verified word by word, so hash collisions cannot cause false positives. Each task reduces
its links to star graphs, so a group is never materialized as a table of pairs. When the individual
links are needed, preclustering is skipped and each set is its own precluster.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    unhex,
)

from tallyhouse.llm import jaccard_index as index
from tallyhouse.llm import jaccard_tasks as tasks
from tallyhouse.llm import parcels
from tallyhouse.llm.jaccard_tasks import Links, Shingling
from tallyhouse.llm.segments import SizeBands
from tallyhouse.llm.tables import (
    pack_columns,
    written,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.llm.words import sanitize_text
from tallyhouse.operators.components import connected_components
from tallyhouse.plans.parallelism import broadcast_if_small, union_all

# Bytes of text per segment-counting task, which yields about a million signatures.
COUNTED_BYTES = 12 << 20


def find_near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of `shingle_words` words; a shorter document forms a single shingle. Two documents
    are linked if the Jaccard similarity of their sets is at least `threshold`. `component_id` is the
    smallest integer id in the document's connected component. `n_links` is the number of documents linked
    to it, including exact duplicates; a group of n near duplicates has up to n * n links to count.

    Null or blank text has an empty set and no links. Long texts are never truncated. Rows with a
    null id are dropped. Rows that share an id are treated as one document, using the text with the
    greatest MD5 if they differ. Other columns are ignored, and empty input produces an empty
    result.
    """

    def build_components() -> DataFrame:
        corpus = _prefilter_corpus(
            _select_texts(docs, id_column, text_column),
            Shingling(shingle_words, SizeBands(threshold)),
        )
        preclusters = corpus.no_clans() if count_links else corpus.clans()
        components = _merged(
            preclusters,
            corpus.links_between(preclusters, tasks.as_stars, tasks.STAR_SCHEMA),
        )
        representatives = written(
            corpus.sets.join(components, "doc_id", "left").withColumnRenamed(
                "doc_id", "original_id"
            )
        )
        result = corpus.members.join(representatives, "original_id").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size = 0, doc_id, coalesce(hub, original_id)) AS component_id",
            "IF(size = 0, 0, coalesce(links, 0) + copies - 1) AS n_links",
        )
        return result if count_links else result.drop("n_links")

    return materialize_and_clean_up(docs.sparkSession, build_components)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return the links behind `find_near_duplicate_components` as pairs of distinct texts, plus a membership table.

    Each pair has `doc_id` < `other_id` and their `intersection` and `union` sizes. The membership table
    maps each `doc_id` to the `original_id` that represents its text in the pairs.
    """
    corpus = _prefilter_corpus(
        _select_texts(docs, id_column, text_column),
        Shingling(shingle_words, SizeBands(threshold)),
    )
    pairs = corpus.links_between(corpus.no_clans(), tasks.as_pairs, tasks.PAIR_SCHEMA)
    return pairs, corpus.members.select("doc_id", "original_id")


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_components` component, with all its columns.

    For a duplicate id, keep the row whose text was compared, breaking ties by the greatest row hash.
    Rows with a null id or no words are never considered near duplicates, so they are all kept.
    """
    components = find_near_duplicate_components(
        docs, threshold, shingle_words, id_column, text_column
    )
    rows = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        _digest(sanitize_text(text_column)),
        pack_columns(docs).alias("row"),
    )
    ids_to_drop, metrics = materialize_with_metrics(
        components.filter("doc_id <> component_id").select("doc_id"), rows="count(*)"
    )
    retained_rows = rows.join(
        broadcast_if_small(ids_to_drop, metrics["rows"]), "doc_id", "left_anti"
    )
    if rows.filter("doc_id IS NOT NULL").count() == components.count():
        return retained_rows.select("row.*")
    canonical_row = F.expr("max_by(row, struct(digest, xxhash64(to_json(row)))) AS row")
    deduplicated = (
        retained_rows.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(canonical_row)
    )
    return deduplicated.select("row.*").union(
        rows.filter("doc_id IS NULL").select("row.*")
    )


@dataclass(frozen=True)
class _Corpus:
    """A corpus that has been prefiltered by segment counts.

    `members` lists every document, and `sets` holds the `size` of each distinct text. `open_sets` holds
    the texts of the `count` candidate sets that may have a match, and `placed` their `leader` and `block`.
    """

    shingling: Shingling
    members: DataFrame
    sets: DataFrame
    open_sets: DataFrame
    placed: DataFrame
    count: int

    def no_clans(self) -> DataFrame:
        return self.placed.selectExpr("doc_id", "doc_id AS hub").filter("false")

    def clans(self) -> DataFrame:
        """Return the members of non-singleton preclusters, with the precluster's smallest id as `hub`."""
        assignments = (
            self.placed.selectExpr("block", "doc_id", "true AS hosts")
            .union(self.placed.selectExpr("block", "leader", "false"))
            .groupBy("block", "doc_id")
            .agg(F.max("hosts").alias("hosts"), lit(True).alias("visits"))
        )
        find_links = self.shingling.links
        blocks = self._with_texts(assignments, 2 * self.count).groupBy("block")
        stars = blocks.applyInArrow(
            lambda block: tasks.as_stars(find_links(block, from_larger=False)),
            tasks.STAR_SCHEMA,
        )
        return written(_merged(stars).drop("links"))

    def links_between(
        self,
        preclusters: DataFrame,
        format_links: Callable[[Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Find the links between preclusters, plus some within them, and convert them with `format_links`."""
        candidates, metrics = materialize_with_metrics(
            self._within_reach(preclusters), rows="count(*)"
        )
        blocks = written(
            self._with_texts(index.assign_partitions(candidates), metrics["rows"])
        )
        return index.compare_blocks(blocks, self.shingling, format_links, schema)

    def _within_reach(self, preclusters: DataFrame) -> DataFrame:
        """Return the sets that may match outside their precluster, with `reach`, `family` and `clan_weight`."""
        sets = written(
            self.placed.join(preclusters, "doc_id", "left").withColumn(
                "clan", coalesce("hub", "doc_id")
            )
        )
        compute_shingle_deltas = self.shingling.holdings
        # A precluster's shared shingle count is its total minus the shingles exclusive to it.
        shared_deltas = (
            self._with_texts(sets.select("doc_id", "block", "clan"), self.count)
            .groupBy("block")
            .applyInArrow(
                lambda block: compute_shingle_deltas(block), tasks.SHINGLE_DELTA_SCHEMA
            )
            .groupBy("shingle", F.expr("IF(shingle IS NULL, clan, NULL) AS total_of"))
            .agg(
                F.min("clan").alias("clan"),
                F.max("clan").alias("last_clan"),
                F.sum("change").alias("shared"),
            )
            .filter("clan = last_clan")
        )
        by_precluster = union_all([shared_deltas, sets]).groupBy("clan")
        totals = by_precluster.agg(
            *map(
                F.expr,
                ["sum(shared) shared", "min(leader) family", "sum(weight) clan_weight"],
            )
        )
        numerator, denominator = self.shingling.bands.threshold.as_integer_ratio()
        return (
            sets.join(written(totals), "clan")
            .filter(f"shared * {denominator} >= size * {numerator}")
            .withColumn(
                "reach",
                F.expr(
                    f"least(shared, size) * {denominator + numerator} DIV {numerator} - size"
                ),
            )
            .select("doc_id", "size", "reach", "clan", "family", "clan_weight")
        )

    def _with_texts(self, sets: DataFrame, count: int) -> DataFrame:
        return self.open_sets.select("doc_id", "copies", "text").join(
            broadcast_if_small(sets, count), "doc_id"
        )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    return texts.filter("doc_id IS NOT NULL")


def _digest(text: Column) -> Column:
    return unhex(md5(text)).alias("digest")


def _prefilter_corpus(texts: DataFrame, shingling: Shingling) -> _Corpus:
    members, representatives, total_bytes = _deduplicate_texts(texts)
    sets, metrics = materialize_with_metrics(
        _count_unique_segments(
            representatives, shingling, total_bytes // COUNTED_BYTES + 1
        ),
        open="count_if(is_open)",
    )

    @arrow_udf("array<bigint>")
    def first_segments(text_batch: pa.Array) -> pa.Array:
        return shingling.first_segments(text_batch)

    candidates = written(
        representatives.join(
            broadcast_if_small(sets.filter("is_open"), metrics["open"]), "doc_id"
        )
        .dropDuplicates(["doc_id"])
        .withColumn("signatures", first_segments("text"))
    )
    assignments = written(
        index.assign_blocks(written(_with_leaders(candidates)), [], ["leader", "size"])
    )
    return _Corpus(
        shingling,
        members,
        sets.select("doc_id", "size"),
        candidates,
        assignments,
        metrics["open"],
    )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return all documents with `original_id` and `copies`, the representative texts, and their total size in bytes."""
    digest = _digest(col("text"))
    digests = written(
        texts.select("doc_id", digest, octet_length("text").alias("bytes"))
        .groupBy("doc_id")
        .agg(
            F.max("digest").alias("digest"),
            F.max("bytes").alias("bytes"),
            F.expr("count(*) > 1 AS is_repeated"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), F.count("*").alias("copies")
    )
    has_duplicates = "copies > 1 OR is_repeated"
    members, metrics = materialize_with_metrics(
        digests.join(
            written(groups.filter("copies > 1")), "digest", "left"
        ).withColumns(
            {
                "original_id": coalesce("original_id", "doc_id"),
                "copies": F.expr("coalesce(copies, 1)"),
            }
        ),
        special=f"count_if({has_duplicates})",
        bytes="coalesce(sum(IF(doc_id = original_id, bytes, 0)), 0)",
    )
    duplicates = members.filter(has_duplicates).selectExpr(
        "doc_id", "copies", "IF(doc_id = original_id, digest, NULL) AS kept"
    )
    representatives = (
        texts.join(broadcast_if_small(duplicates, metrics["special"]), "doc_id", "left")
        .filter(col("copies").isNull() | (col("kept") == digest))
        .selectExpr("doc_id", "coalesce(copies, 1) AS copies", "text")
    )
    return members, representatives, metrics["bytes"]


def _count_unique_segments(
    representatives: DataFrame, shingling: Shingling, num_tasks: int
) -> DataFrame:
    """Return each set's `size`, its number of unique segments (`own`), and whether it may have a match (`is_open`)."""

    def min_over_placements(expr: str) -> str:
        return (
            f"least(sum(IF(is_guest, {expr}, NULL)), sum(IF(is_guest, NULL, {expr})))"
        )

    # Sort so that a retried task produces the same batches, keeping its counts consistent with its `parcels` rows.
    return (
        representatives.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            lambda batches: shingling.segments_to_count(batches, num_tasks),
            f"{parcels.SCHEMA}, {tasks.TALLY_SCHEMA}",
        )
        .groupBy("address")
        .applyInArrow(tasks.counted, tasks.TALLY_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            F.expr(f"{min_over_placements('own')} AS own"),
            F.expr(f"{min_over_placements('own - distance')} <= 0 AS is_open"),
        )
    )


def _with_leaders(candidates: DataFrame) -> DataFrame:
    """Return each set's `size` and `leader`. List heads tied on unique segment count are ranked by most copies."""
    postings = candidates.selectExpr(
        "doc_id",
        "size",
        "struct(own, -copies AS rarity, doc_id) AS standing",
        "explode(signatures) AS signature",
    )
    list_stats = postings.groupBy("signature").agg(
        F.min("standing").alias("head"), F.count("*").alias("holders")
    )
    return (
        postings.join(written(list_stats.filter("holders > 1")), "signature", "left")
        .groupBy("doc_id", "size", "head")
        .agg(F.count("head").alias("votes"))
        .groupBy("doc_id", "size")
        .agg(
            F.expr(
                "coalesce(min_by(head.doc_id, struct(-votes, head)), doc_id) AS leader"
            )
        )
    )


def _merged(*stars: DataFrame) -> DataFrame:
    """Merge star graphs, returning each set's total `links` and the smallest id in its component as `hub`."""
    edges = written(union_all(stars))
    sets = written(
        edges.groupBy("doc_id").agg(
            F.sum("links").alias("links"), F.min("hub").alias("hub")
        )
    )
    # Most components are found entirely within one task. Only hubs that share a member need the graph search.
    hub_edges = edges.selectExpr("doc_id", "hub AS a").join(
        sets.selectExpr("doc_id", "hub AS b"), "doc_id"
    )
    components = written(connected_components(hub_edges))
    min_ids = written(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    hub_mapping = written(
        components.join(min_ids, "component").selectExpr("node AS hub", "smallest")
    )
    return sets.join(hub_mapping, "hub", "left").selectExpr(
        "doc_id", "links", "coalesce(smallest, hub) AS hub"
    )
