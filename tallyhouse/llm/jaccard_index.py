"""Pigeonhole-based inverted index for the Jaccard join, used to find all smaller matches of each set.

Sets are sorted so that similar ones are adjacent, then split into small blocks. Each segment, and each
of its one-deletion neighbours, has a posting list of the blocks that contain it, stored as one 64-bit
bitmap per row. Each set spends its probe budget on the segments with the shortest posting lists and
probes the blocks in them. A task holds at most one block and one shard of the sets that probe it.

Three optimizations avoid all-pairs comparison within a large group. A precluster (`clan`) that fills a
block gets its own partition (`party`), whose blocks its members never probe. A set whose maximum match
size (`reach`) is below its own size cannot be the smaller side of a pair, so it is not indexed. Finally,
a posting list has zero cost if all its sets are larger than the probing set's `reach`.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count_if, expr

from tallyhouse.llm import jaccard_tasks as tasks
from tallyhouse.llm.jaccard_tasks import Links, Shingling
from tallyhouse.llm.tables import written, materialize_with_metrics
from tallyhouse.operators.ordering import running, running_sum
from tallyhouse.plans.parallelism import broadcast_if_small

# A block holds at most BLOCK_SETS sets and fewer than 2 * BLOCK_SHINGLES shingles, unless a single set is larger.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 16
# Size of the probe side that one task compares against a block, in shingles.
VISITOR_SHINGLES = 1 << 18

# Shared partition for small preclusters, which do probe each other. The maximum bigint cannot be the
# smallest id of a precluster with two or more members.
_UNGROUPED_ID = f"{(1 << 63) - 1}L"
_BLOCK_KEY = ["party", "block"]
_IS_INDEXED = "reach >= size"


def assign_blocks(
    sets: DataFrame, group_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each group of sets by `order` and assign `block` numbers. A set that would fill a block gets its own."""
    weighted = sets.selectExpr(
        "*", f"greatest(size, {BLOCK_SHINGLES // BLOCK_SETS}) AS weight"
    )
    with_offsets = running(
        weighted,
        group_by,
        [*order, "doc_id"],
        slice_rows=16,
        before=running_sum("weight", False),
    )
    block_id = f"before DIV {BLOCK_SHINGLES}"
    return with_offsets.selectExpr(
        "* EXCEPT (before)",
        f"IF(weight < {BLOCK_SHINGLES}, {block_id}, -1 - {block_id}) AS block",
    )


def assign_partitions(sets: DataFrame) -> DataFrame:
    """Assign each set a partition (`party`) and a `block` within it, based on `clan`, `family` and `clan_weight`."""
    partitioned = sets.selectExpr(
        "*", f"IF(clan_weight > {BLOCK_SHINGLES}, clan, {_UNGROUPED_ID}) AS party"
    )
    assignments = assign_blocks(partitioned, ["party"], [_IS_INDEXED, "family", "size"])
    return assignments.select("doc_id", "size", "reach", "weight", *_BLOCK_KEY)


def compare_blocks(
    blocks: DataFrame,
    shingling: Shingling,
    format_links: Callable[[Links], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each block with the sets that probe it. Heavily probed blocks are replicated across tasks."""
    probes = written(_visits(blocks, shingling))
    set_columns = ["doc_id", "copies", "text"]
    shard_counts = written(
        probes.groupBy(*_BLOCK_KEY).agg(
            expr(f"int(sum(weight) DIV {VISITOR_SHINGLES}) + 1 AS shares")
        )
    )
    probe_side = probes.join(shard_counts, _BLOCK_KEY).join(
        blocks.select(*set_columns), "doc_id"
    )
    build_side = blocks.filter(_IS_INDEXED).join(shard_counts, _BLOCK_KEY)
    return (
        probe_side.selectExpr(
            *_BLOCK_KEY,
            *set_columns,
            "pmod(hash(doc_id), shares) AS share",
            "false AS hosts",
            "true AS visits",
        )
        .union(
            build_side.selectExpr(
                *_BLOCK_KEY,
                *set_columns,
                "explode(sequence(0, shares - 1))",
                "true",
                "false",
            )
        )
        .groupBy(*_BLOCK_KEY, "share")
        .applyInArrow(lambda shard: format_links(shingling.links(shard)), schema)
    )


def _visits(blocks: DataFrame, shingling: Shingling) -> DataFrame:
    """Pair each `doc_id` and its `weight` with every block that may hold a smaller match from another precluster."""
    self_probes = blocks.filter(f"party = {_UNGROUPED_ID}").selectExpr(
        "doc_id", "party", *_bitmap_columns("block")
    )
    block_bounds = (
        expr("min(struct(size, doc_id)) AS smallest"),
        F.max("reach").alias("widest_reach"),
    )
    return (
        _followed_lists(blocks, shingling)
        .selectExpr("explode(doc_ids) AS doc_id", "party", "page", "bits")
        .union(self_probes)
        .groupBy("doc_id", "party", "page")
        .agg(bit_or("bits").alias("bits"))
        .selectExpr(
            "doc_id",
            "party",
            "page",
            "explode(filter(sequence(0, 63), at -> getbit(bits, at) = 1)) AS at",
        )
        .selectExpr("doc_id", "party", "64 * page + at AS block")
        .join(blocks.select("doc_id", "size", "reach", "weight"), "doc_id")
        .join(
            blocks.filter(_IS_INDEXED).groupBy(*_BLOCK_KEY).agg(*block_bounds),
            _BLOCK_KEY,
        )
        .filter(
            "smallest < struct(size, doc_id) AND smallest.size <= reach AND size <= widest_reach"
        )
        .select("doc_id", "weight", *_BLOCK_KEY)
    )


def _followed_lists(blocks: DataFrame, shingling: Shingling) -> DataFrame:
    """Return each posting list `page` probed by a block's `doc_ids`, with a bitmap (`bits`) of blocks in `party`."""
    by_block = blocks.select(*_BLOCK_KEY, "doc_id", "reach", "text").groupBy(
        *_BLOCK_KEY
    )
    postings = written(
        by_block.applyInArrow(
            lambda block: shingling.postings(block), tasks.POSTING_SCHEMA
        )
    )
    is_shared = expr(
        f"min(party) < max(party) OR count_if(party = {_UNGROUPED_ID}) > 1 AS is_contested"
    )
    list_stats = postings.groupBy("signature").agg(
        *_lengths("all"), F.min("least").alias("all_least"), is_shared
    )
    list_stats, metrics = materialize_with_metrics(
        list_stats.filter("is_contested AND all_wholes + all_shorteneds > 0"),
        rows="count(*)",
    )
    postings = written(
        postings.join(broadcast_if_small(list_stats, metrics["rows"]), "signature")
    )

    partition_lengths = written(
        postings.groupBy("signature", "party").agg(*_lengths("own"))
    )
    external_lengths = (
        f"all_{kind}s - IF(party = {_UNGROUPED_ID}, int({kind}), own_{kind}s) AS {kind}s"
        for kind in tasks.SIGNATURE_KINDS
    )
    costs = postings.join(partition_lengths, ["signature", "party"]).selectExpr(
        *_BLOCK_KEY, "signature", "all_least least", *external_lengths
    )
    probes = by_block.cogroup(costs.groupBy(*_BLOCK_KEY)).applyInArrow(
        lambda block, lengths: shingling.probes(block, lengths), tasks.PROBE_SCHEMA
    )
    pages = (
        postings.selectExpr("*", *_bitmap_columns("block"))
        .filter("whole OR shortened")
        .groupBy("signature", "party", "page")
        .agg(
            *(
                expr(f"bit_or(IF({kind}, bits, 0)) AS {kind}")
                for kind in tasks.SIGNATURE_KINDS
            )
        )
    )
    return (
        probes.join(written(pages), "signature")
        .filter(f"party <> own_party OR party = {_UNGROUPED_ID}")
        .selectExpr(
            "doc_ids", "party", "page", "whole | IF(finds_longer, shortened, 0) AS bits"
        )
    )


def _bitmap_columns(block_column: str) -> list[str]:
    return [
        f"shiftright({block_column}, 6) AS page",
        f"shiftleft(1L, int({block_column} & 63)) AS bits",
    ]


def _lengths(scope: str) -> list[Column]:
    return [count_if(kind).alias(f"{scope}_{kind}s") for kind in tasks.SIGNATURE_KINDS]
