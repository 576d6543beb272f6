"""Block-level features for main text extraction: ancestor marks, text shape and position on the page.

Marks have no hard-coded meaning. Whether `sidebar` indicates boilerplate is a learned weight that
depends on where the mark appears: on the block, on an enclosing container, or on an article wrapper.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator

import numpy as np

from tallyhouse.llm.chain_crf import Features
from tallyhouse.llm.html_blocks import Block, Element

# Phrases typical of the boilerplate around articles.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights|copyright|cookies|privacy|subscribe|sign (in|up)|log ?in|sponsored|advertis"
)
_SHORT_CHARS, _PROSE_CHARS = 200, 60
_DOMINANT_SHARE = 0.85
# Cap on the distance from the preceding headline, in blocks.
_MAX_DISTANCE = 3


class Page:
    """Feature extractor for a page with at least one block. Ignores marks outside `known_marks`, if given."""

    def __init__(self, blocks: list[Block], known_marks: Container[str] | None = None):
        self.blocks = blocks
        # Maps each element enclosing a block to the nearest element with each mark. Parents are inserted first.
        self._marked: dict[Element | None, dict[str, Element]] = {None: {}}
        for block in blocks:
            for element in _iter_unvisited_path(block.element, self._marked):
                marks = {
                    mark: element
                    for mark in element.marks
                    if known_marks is None or mark in known_marks
                }
                self._marked[element] = self._marked[element.parent] | marks

        self._chars = [len(b.text) * (1 - b.link_share) for b in blocks]
        subtree_chars = Counter()
        has_headline = set()
        self._headlines = {
            i for i, block in enumerate(blocks) if "<h1" in self._marked[block.element]
        }
        self._by_box = Counter()
        for block, chars in zip(blocks, self._chars):
            subtree_chars[block.element] += chars
            self._by_box[block.box] += chars
            has_headline.add(self._marked[block.element].get("<h1"))
        for element in filter(None, reversed(self._marked)):
            subtree_chars[element.parent] += subtree_chars[element]
            if element in has_headline:
                has_headline.add(element.parent)
        # A wrapper contains nearly all of the page's text, or a headline and a substantial share of the text.
        share = {
            element: chars / max(subtree_chars[None], 1)
            for element, chars in subtree_chars.items()
        }
        self._wrappers = {
            node
            for node in share
            if share[node] >= (0.25 if node in has_headline else _DOMINANT_SHARE)
        }
        self._shapes = list(map(_shape_features, blocks))

    def features(self, with_places: bool = True) -> Features:
        """Return the features of each block that do not depend on the anchor block."""
        largest_box = max(self._by_box, key=self._by_box.get)
        first_prose = next(
            (
                block.box
                for block, chars in zip(self.blocks, self._chars)
                if chars >= _PROSE_CHARS
            ),
            None,
        )
        page_features, headline_gap = [], _MAX_DISTANCE
        for i, (block, shape) in enumerate(zip(self.blocks, self._shapes)):
            headline_gap = (
                0 if i in self._headlines else min(headline_gap + 1, _MAX_DISTANCE)
            )
            positional = [
                f"wordiest {block.box is largest_box}",
                f"first {block.box is first_prose}",
                f"headline {headline_gap}",
            ]
            features = positional if with_places else ["anywhere"]
            for mark, element in self._marked[block.element].items():
                distance = block.element.depth - element.depth
                is_wrapper = distance and mark[0] == "." and element in self._wrappers
                features += (
                    [f"wrapper {mark}"]
                    if is_wrapper
                    else [mark, f"{min(distance, 3)} below {mark}"]
                )
            page_features.append(features + shape)
        return page_features

    def heart(self, log_odds: list[float]) -> int:
        """Return the index of the anchor block, given each block's log-odds of being main text.

        The anchor is the largest contributor to the container with the most expected main text.
        """
        expected_chars = (np.array(self._chars) + 1) * np.exp(
            -np.logaddexp(0, np.negative(log_odds))
        )
        chars_by_box = Counter()
        for block, chars in zip(self.blocks, expected_chars.tolist()):
            chars_by_box[block.box] += chars
        return max(
            range(len(expected_chars)),
            key=lambda i: (chars_by_box[self.blocks[i].box], expected_chars[i]),
        )

    def features_around(self, anchor_idx: int) -> Features:
        """Return each block's features relative to the anchor block.

        Marks are distinguished by location: on the block's branch, on the anchor's branch, or on a common
        ancestor. A mark on both branches is not discriminative, e.g. when all paragraphs have the same wrappers.
        """
        anchor = self.blocks[anchor_idx]
        common_depths = {
            element: element.depth
            for element in _iter_unvisited_path(anchor.element, {None})
        }
        title_idx = max((i for i in self._headlines if i <= anchor_idx), default=None)
        anchor_marks = self._marked[anchor.element]
        page_features = []
        for i, (block, shape) in enumerate(zip(self.blocks, self._shapes)):
            for element in _iter_unvisited_path(block.element, common_depths):
                common_depths[element] = common_depths[element.parent]
            common_depth = common_depths[block.element]
            up, down = (
                min(max(b.box.depth - common_depth, 0), 2) for b in (anchor, block)
            )
            side = (
                "before" if i < anchor_idx else "after" if i > anchor_idx else "heart"
            )
            features = [
                f"up {up} down {down}",
                f"{side} up {up}",
                *(f"{name} apart {up + down > 0}" for name in shape),
            ]
            marks = self._marked[block.element]
            branch_marks = [
                mark
                for mark, node in anchor_marks.items()
                if anchor.box.depth >= node.depth > common_depth
            ]
            anchor_only = [
                mark
                for mark in branch_marks
                if mark not in marks or marks[mark].depth <= common_depth
            ]
            if branch_marks and not anchor_only:
                features[:2] = [
                    "wrapped alike",
                    f"wrapped alike {min(len(branch_marks), 4)}",
                ]
            for mark, element in marks.items():
                if (
                    mark in branch_marks
                    and element.depth > common_depth
                    and mark[0] != "<"
                ):
                    continue
                if element.depth > min(common_depth, block.box.depth):
                    features += [
                        f"own {mark}",
                        f"own {mark} beside {up > 0} headline {i in self._headlines}",
                    ]
                elif not up or element.depth == common_depth:
                    features.append(f"at fork {mark}" if up else f"shared {mark}")
            if i in self._headlines:
                features.append(f"title {i == title_idx}")
            page_features.append(
                features
                + [
                    f"outside {mark}{suffix}"
                    for mark in anchor_only
                    for suffix in ("", i in self._headlines)
                ]
            )
        return page_features


def _iter_unvisited_path(
    element: Element | None, visited: Container
) -> Iterator[Element]:
    """Iterate from just below the nearest visited ancestor down to the element itself."""
    path = []
    while element not in visited:
        path.append(element)
        element = element.parent
    return reversed(path)


def _shape_features(block: Block) -> list[str]:
    text = block.text
    shape = [
        f"words {min(text.count(' '), 63).bit_length()}",
        f"links {int(3 * block.link_share + 0.9)}",
        "ends sentence" if text[-1] in '.!?…。"”' else "ends open",
    ]
    if block.link_share > 0.5:
        shape.append(f"link {shape[-1]}")
    return (
        [*shape, "small print"]
        if len(text) < _SHORT_CHARS and _BOILERPLATE_PATTERN.search(text.lower())
        else shape
    )
