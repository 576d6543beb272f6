"""What one task of the Jaccard join does with its batch of texts or its block. `jaccard` has the job."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    factorize_values,
    find_rows,
    hash64,
    get_parent_indices,
    release_memory,
    sum_by_group,
)
from tallyhouse.llm.segments import (
    SegmentedSets,
    SizeBands,
    allocate_segment_budget,
    deduplicate_shingles,
    segment_sets,
)
from tallyhouse.llm.words import Words, slice_by_bytes, split_batches

TALLY_SCHEMA = (
    "doc_id bigint, is_guest boolean, size bigint, own bigint, distance bigint"
)
SHINGLE_DELTA_SCHEMA = "shingle bigint, clan bigint, change bigint"
POSTING_SCHEMA = "signature bigint, block bigint, party bigint, whole boolean, shortened boolean, least bigint"
PROBE_SCHEMA = (
    "doc_ids array<bigint>, own_party bigint, signature bigint, finds_longer boolean"
)
PAIR_SCHEMA = "doc_id bigint, other_id bigint, intersection bigint, union bigint"
STAR_SCHEMA = "doc_id bigint, hub bigint, links bigint"
# The forms in which the index lists a segment.
SIGNATURE_KINDS = ("whole", "shortened")

# The segments of a placement that vote for its leader. A partner shares about half of them.
_VOTING_SEGMENTS = 12
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Links:
    """The links found in one task. `visitor` and `host` are row numbers of `ids` and `copies`."""

    ids: np.ndarray
    copies: np.ndarray
    visitor: np.ndarray
    host: np.ndarray
    intersection: np.ndarray
    union: np.ndarray


@dataclass(frozen=True)
class Shingling:
    """The work of the Python tasks, for one shingle width and one threshold."""

    width: int
    bands: SizeBands

    def cut(self, texts: pa.Array) -> tuple[SegmentedSets, np.ndarray]:
        """The texts' sets in segments, and their sizes."""
        hashes, bounds = deduplicate_shingles(
            *Words.between_blanks(texts).shingle_hashes(self.width)
        )
        return segment_sets(hashes, bounds, self.bands), np.diff(bounds)

    def segments_to_count(
        self, batches: Iterator[pa.RecordBatch], counters: int
    ) -> Iterator[pa.RecordBatch]:
        """Parcels of (signature, id, is_guest, holders), and for each placement the start of its tally.

        `own` is the number of its segments that may be unique, and `distance` is H. A segment that
        repeats within the batch is known not to be, and is sent only once.
        """
        for batch in split_batches(batches, 4 << 20):
            (sets, sizes), ids = self.cut(batch["text"]), batch["doc_id"].to_numpy()
            placement, signature = _get_nonempty_segments(sets)
            distinct, number = factorize_values(signature)
            holders = np.bincount(number)
            holder = np.empty(len(distinct), np.int64)
            holder[number] = placement
            rows = np.column_stack(
                [
                    _truncate_signatures(distinct),
                    ids[sets.owner[holder]],
                    sets.is_guest[holder] + 2 * holders,
                ]
            )
            sent = parcels.addressed(rows, (distinct >> 32) % counters)

            own = np.bincount(holder[holders == 1], minlength=len(sets.owner))
            tallies = pa.concat_tables(
                [
                    _build_tally_table(
                        ids[sets.owner],
                        sets.is_guest,
                        sizes[sets.owner],
                        own,
                        sets.distance_to_any,
                    ),
                    _build_tally_table(ids[sizes == 0], False, 0, 1, 0),
                ]
            )
            tallies = tallies.append_column(
                "address",
                [hash64(tallies["doc_id"].to_numpy()).view(np.int64) % counters],
            )
            yield from pa.concat_tables(
                [pa.table(sent), tallies], promote_options="default"
            ).to_batches()

    def first_segments(self, texts: pa.Array) -> pa.Array:
        """For each text, the signatures of the first few filled segments of each of its placements."""
        release_memory()
        lists = [pa.array([], pa.list_(pa.int64()))]
        for part in slice_by_bytes(texts):
            sets, sizes = self.cut(texts[part])
            placement, signature = _get_nonempty_segments(sets)
            votes = (
                np.arange(len(placement)) - np.searchsorted(placement, placement)
                < _VOTING_SEGMENTS
            )
            text = sets.owner[placement[votes]]
            bounds = lengths_to_offsets(np.bincount(text, minlength=len(sizes)))
            lists.append(
                pa.ListArray.from_arrays(
                    bounds, signature[votes][np.argsort(text, kind="stable")]
                )
            )
        return pa.concat_arrays(lists)

    def holdings(self, block: pa.Table) -> pa.Table:
        """Each clan's number of distinct shingles in the block, and then each of them with a `change` of -1."""
        hashes, bounds = Words.between_blanks(
            block["text"].combine_chunks()
        ).shingle_hashes(self.width)
        held, _ = factorize_rows(
            np.column_stack(
                [
                    hashes.view(np.int64),
                    block["clan"].to_numpy()[get_parent_indices(bounds)],
                ]
            )
        )
        clans, totals = np.unique(held[:, 1], return_counts=True)
        return pa.table(
            {
                "shingle": pa.concat_arrays(
                    [pa.nulls(len(clans), pa.int64()), pa.array(held[:, 0])]
                ),
                "clan": np.append(clans, held[:, 1]),
                "change": np.append(totals, np.full(len(held), -1)),
            }
        )

    def postings(self, block: pa.Table) -> pa.Table:
        """Each signature that a block holds or may ask for: in which forms it is listed, and for how small a set."""
        sets, sizes = self.cut(block["text"].combine_chunks())
        signatures, number = factorize_values(np.append(sets.whole, sets.shortened))
        placement = _get_signature_placements(sets)
        is_listed = ~sets.is_guest & (block["reach"].to_numpy() >= sizes)[sets.owner]
        listed = np.flatnonzero(is_listed[placement])
        forms = np.zeros((2, len(signatures)), bool)
        least = np.full(len(signatures), _SENTINEL_ID)
        forms[(listed >= len(sets.whole)).astype(int), number[listed]] = True
        np.minimum.at(least, number[listed], sizes[sets.owner[placement[listed]]])
        names = {
            name: pa.repeat(block[name][0], len(signatures))
            for name in ("block", "party")
        }
        return pa.table(
            {
                "signature": signatures,
                **names,
                **dict(zip(SIGNATURE_KINDS, forms)),
                "least": least,
            }
        )

    def probes(self, block: pa.Table, lists: pa.Table) -> pa.Table:
        """The lists to follow, each with the block's sets that must, given the other blocks in each.

        One unit finds equal segments. A second also finds those that are this one with a shingle
        more, which the index holds shortened, or with a shingle less.
        """
        sets, sizes = self.cut(block["text"].combine_chunks())
        signatures = np.append(sets.whole, sets.shortened)
        asker = sets.owner[_get_signature_placements(sets)]
        row = find_rows(signatures[:, None], lists["signature"].to_numpy()[:, None])
        wholes, shorteneds, least = (
            np.append(lists[name], 0)[row] for name in ("wholes", "shorteneds", "least")
        )
        beyond_reach = least > np.minimum(sizes, block["reach"].to_numpy())[asker]
        wholes[beyond_reach] = shorteneds[beyond_reach] = 0
        segments = len(sets.whole)
        equal = wholes[:segments]
        longer = shorteneds[:segments]
        shorter = wholes[segments:]
        units = allocate_segment_budget(
            sets, equal, longer + sum_by_group(sets.segment, shorter, segments)
        )

        finds_longer = (units == 2) & (longer > 0)
        chosen = np.append(
            (units > 0) & (equal > 0) | finds_longer,
            (units[sets.segment] == 2) & (shorter > 0),
        )
        asked = np.column_stack(
            [signatures, np.append(finds_longer, np.zeros(len(shorter), bool))]
        )
        followed, number = factorize_rows(asked[chosen])
        followers = block["doc_id"].to_numpy()[asker[chosen][np.argsort(number)]]
        return pa.table(
            {
                "doc_ids": pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(number)), followers
                ),
                "own_party": pa.repeat(block["party"][0], len(followed)),
                "signature": followed[:, 0],
                "finds_longer": followed[:, 1] > 0,
            }
        )

    def links(self, seated: pa.Table, from_larger: bool = True) -> Links:
        """Compare, word by word, each set that `visits` with each that `hosts`.

        With `from_larger`, a link counts only in the visit of its larger set, so it is reported once.
        """
        seated = seated.sort_by([("hosts", "descending")])
        hosts = np.count_nonzero(seated["hosts"])
        visitors = np.flatnonzero(seated["visits"])
        shingles, bounds = deduplicate_shingles(
            *Words.between_blanks(seated["text"].combine_chunks()).shingle_numbers(
                self.width
            )
        )
        own = shingles[: bounds[hosts]]
        holds = np.zeros((own.max() + 1, hosts), np.uint8)
        holds[own, get_parent_indices(bounds[: hosts + 1])] = 1
        intersection = np.zeros((len(visitors), hosts), np.int64)
        for row, visitor in zip(intersection, visitors):
            asked = shingles[bounds[visitor] : bounds[visitor + 1]]
            row[:] = holds[asked[asked < len(holds)]].sum(
                axis=0, dtype=np.min_scalar_type(len(asked))
            )

        ids = seated["doc_id"].to_numpy()
        sizes = np.diff(bounds)
        union = sizes[visitors, None] + sizes[:hosts] - intersection
        excess = sizes[visitors, None] - sizes[:hosts]
        is_larger = (excess > 0) | (excess == 0) & (ids[visitors, None] > ids[:hosts])
        counts = is_larger if from_larger else ids[visitors, None] != ids[:hosts]
        found = np.nonzero(counts & self.bands.are_similar(intersection, union))
        return Links(
            ids,
            seated["copies"].to_numpy(),
            visitors[found[0]],
            found[1],
            intersection[found],
            union[found],
        )


def counted(received: pa.Table) -> pa.Table:
    """Pass the tallies on, and take from them the segments that turn out to have other holders."""
    signature, ids, tag = parcels.deserialize_rows(received["parcel"].drop_null(), 3).T
    release_memory()
    holders_in_batch, is_guest = np.divmod(tag, 2)
    distinct, number = factorize_values(signature)
    holders = sum_by_group(number, holders_in_batch, len(distinct))[number]
    news = np.flatnonzero((holders > 1) & (holders_in_batch == 1))
    placements, placement = factorize_rows(np.column_stack([ids[news], is_guest[news]]))
    found = _build_tally_table(
        placements[:, 0], placements[:, 1] > 0, 0, -np.bincount(placement), 0
    )
    return pa.concat_tables([received.select(found.column_names).drop_null(), found])


def as_pairs(links: Links) -> pa.Table:
    """One row per link, with the smaller id first."""
    ends = np.sort([links.ids[links.visitor], links.ids[links.host]], axis=0)
    return pa.table(
        {
            "doc_id": ends[0],
            "other_id": ends[1],
            "intersection": links.intersection,
            "union": links.union,
        }
    )


def as_stars(links: Links) -> pa.Table:
    """One row per linked set: the smallest id that these links lead to, and the documents that they link it with."""
    ids, node = np.unique(links.ids, return_inverse=True)
    near = np.append(links.visitor, links.host)
    far = np.append(links.host, links.visitor)
    degree = sum_by_group(node[near], links.copies[far], len(ids))
    near = node[near]
    far = node[far]
    hub = np.arange(len(ids))
    while (hub[near] != hub[far]).any():
        np.minimum.at(hub, near, hub[far])
        hub = hub[hub]
    return pa.table({"doc_id": ids, "hub": ids[hub], "links": degree}).filter(
        degree > 0
    )


def _truncate_signatures(signatures: np.ndarray) -> np.ndarray:
    """What one counting task is told of signatures. A collision can only keep a set open needlessly."""
    return signatures & 0xFFFFFFFF


def _get_nonempty_segments(sets: SegmentedSets) -> tuple[np.ndarray, np.ndarray]:
    """The placement and the signature of each segment that has a shingle."""
    filled = np.flatnonzero(np.bincount(sets.segment))
    return get_parent_indices(sets.bounds)[filled], sets.whole[filled]


def _get_signature_placements(sets: SegmentedSets) -> np.ndarray:
    """The placement of each whole signature, and then of each shortened one."""
    of_segment = get_parent_indices(sets.bounds)
    return np.append(of_segment, of_segment[sets.segment])


def _build_tally_table(*columns: np.ndarray | int | bool) -> pa.Table:
    names = [field.split()[0] for field in TALLY_SCHEMA.split(",")]
    return pa.table(
        [np.array(column) for column in np.broadcast_arrays(*columns)], names
    )
