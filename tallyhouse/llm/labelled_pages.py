"""Loading and data augmentation for the small set of hand-labelled pages in `example_pages/`.

The pages are synthetic. A block is main content if it starts with `MAIN_CONTENT_MARKER`. Several pages are
adversarial: the article is in a wrapper named like a sidebar, or `<article>` is used for teasers and comments.
"""

import random
from collections.abc import Iterator
from dataclasses import replace
from importlib import resources
from itertools import groupby

from tallyhouse.llm.html_blocks import (
    Block,
    Element,
    extract_leaf_blocks,
    tokenize_name,
)

MAIN_CONTENT_MARKER = "¶"

LabelledPage = list[tuple[Block, bool]]

# Semantic HTML elements that identify the role of a page region. Older pages lack them.
_LANDMARKS = {
    f"<{tag}"
    for tag in "article aside dialog footer header main menu nav section".split()
}
_TEXT_TAGS = ["<p", "<div", "<li", "<h1", "<h2", "<h3"]
# Names commonly used for any kind of container.
_GENERIC_NAMES = "block body box column container content entry inner item main post row text wrapper".split()


def generate_labelled_pages(num_variations: int) -> Iterator[LabelledPage]:
    """Yield each original page, followed by variants with randomized boilerplate, text lengths and markup."""
    files = sorted(
        resources.files(__package__).joinpath("example_pages").iterdir(),
        key=lambda file: file.name,
    )
    html_pages = [file.read_text("utf-8") for file in files]
    rng = random.Random(0)
    marks = {
        mark
        for html in html_pages
        for element in _collect_elements(_parse_labelled_page(html))
        for mark in element.marks
    }
    name_tokens = sorted(mark for mark in marks if mark.startswith("."))
    for html in html_pages:
        yield _parse_labelled_page(html)
        for _ in range(num_variations):
            page = _drop_random_blocks(_parse_labelled_page(html), rng)
            for source_html in rng.sample(html_pages, rng.randint(0, 2)):
                page = _inject_boilerplate(page, _parse_labelled_page(source_html), rng)
            if page := _perturb_markup(page, name_tokens, rng):
                yield _vary_text_lengths(
                    _add_generic_names(_nest_main_blocks(page, rng), rng), rng
                )


def _parse_labelled_page(html: str) -> LabelledPage:
    blocks = extract_leaf_blocks(html)
    return [
        (
            replace(block, text=block.text.removeprefix(MAIN_CONTENT_MARKER)),
            block.text.startswith(MAIN_CONTENT_MARKER),
        )
        for block in blocks
    ]


def _iter_ancestors(block: Block) -> Iterator[Element]:
    element = block.element
    while element:
        yield element
        element = element.parent


def _collect_elements(
    page: LabelledPage, only_main: bool = False
) -> dict[Element, None]:
    return {
        element: None
        for block, is_main in page
        if is_main or not only_main
        for element in _iter_ancestors(block)
    }


def _drop_random_blocks(page: LabelledPage, rng: random.Random) -> LabelledPage:
    """Randomly drop boilerplate containers and keep all, some, one or none of the main content blocks."""
    main_ancestors = _collect_elements(page, True)
    drop_prob = rng.choice([0, 0.1, 0.4, 0.8])
    dropped = {
        element
        for element in _collect_elements(page)
        if element not in main_ancestors and rng.random() < drop_prob
    }
    main_indices = [idx for idx, (_, is_main) in enumerate(page) if is_main]
    sampled_indices = rng.sample(
        main_indices,
        rng.choice(
            [
                len(main_indices),
                len(main_indices),
                rng.randint(2, len(main_indices)),
                3,
                2,
                1,
                0,
            ]
        ),
    )
    if not sampled_indices:
        # With no main content left, a teaser would be indistinguishable from the article.
        dropped |= {
            element for element in _collect_elements(page) if element.tag == "article"
        }
    return [
        entry
        for idx, entry in enumerate(page)
        if (
            idx in sampled_indices
            if entry[1]
            else dropped.isdisjoint(_iter_ancestors(entry[0]))
        )
    ]


def _inject_boilerplate(
    page: LabelledPage, source_page: LabelledPage, rng: random.Random
) -> LabelledPage:
    """Insert boilerplate containers with informative markup from `source_page` before, inside or after the article."""
    source_ancestors = _collect_elements(source_page, True)
    main_ancestors = _collect_elements(page, True)

    def find_outermost_container(entry: tuple[Block, bool]) -> Element | None:
        return next(
            (
                ancestor
                for ancestor in _iter_ancestors(entry[0])
                if ancestor.parent in source_ancestors
            ),
            None,
        )

    containers = [
        (container, list(blocks))
        for container, blocks in groupby(source_page, find_outermost_container)
        if container and container not in source_ancestors
    ]
    containers = [
        (container, blocks)
        for container, blocks in containers
        if _has_informative_markup(container)
    ]
    for container, blocks in (
        rng.sample(containers, min(len(containers), 3)) if main_ancestors else ()
    ):
        sibling = rng.choice([element for element in main_ancestors if element.parent])
        sibling_indices = [
            idx
            for idx, (block, _) in enumerate(page)
            if sibling in _iter_ancestors(block)
        ]
        container.parent, depth_offset = None, sibling.depth - container.depth
        for element in _collect_elements(blocks):
            element.depth += depth_offset
        container.parent, insert_idx = sibling.parent, rng.choice(
            [sibling_indices[0], sibling_indices[-1] + 1]
        )
        injected = [
            (
                (
                    replace(block, box=container.parent)
                    if block.box in source_ancestors
                    else block
                ),
                False,
            )
            for block, _ in blocks
        ]
        page = page[:insert_idx] + injected + page[insert_idx:]
    return page


def _has_informative_markup(element: Element) -> bool:
    return any(
        mark in _LANDMARKS or mark == "<form" or not mark.startswith("<")
        for mark in element.marks
    )


def _perturb_markup(
    page: LabelledPage, name_tokens: list[str], rng: random.Random
) -> LabelledPage:
    """Randomly mask names and landmarks, swap text tags and rename wrappers.

    Prose-like boilerplate left with no informative markup is indistinguishable from main content, so it is dropped.
    """
    main_ancestors = _collect_elements(page, True)
    main_blocks = [block for block, is_main in page if is_main]

    def has_boilerplate_markup(block: Block) -> bool:
        return any(
            _has_informative_markup(element)
            for element in _iter_ancestors(block)
            if element not in main_ancestors
        )

    original_markup_flags = [has_boilerplate_markup(block) for block, _ in page]
    name_mask_prob, landmark_mask_prob = (
        rng.choices([0, 0, 0.4, 1], k=2) if main_blocks else (0, 0)
    )
    mask_prob_by_tag = dict.fromkeys(_LANDMARKS, landmark_mask_prob) | {
        "<p": rng.choice([0, 0, 0.5])
    }
    for element in _collect_elements(page):
        (tag, *names), is_boilerplate = element.marks, element not in main_ancestors
        names = [name for name in names if name.startswith(".") or rng.random() < 0.5]
        if is_boilerplate and tag in _TEXT_TAGS and rng.random() < 0.3:
            tag = rng.choice(_TEXT_TAGS)
        # Keep the names of a boilerplate element unless its tag already identifies it as boilerplate.
        if (
            not is_boilerplate or tag in _LANDMARKS - {"<article", "<section"}
        ) and rng.random() < name_mask_prob:
            names = []
        element.marks = (
            "<div" if rng.random() < mask_prob_by_tag.get(tag, 0) else tag,
            *names,
        )
    if main_blocks:
        _rename_wrappers(main_blocks, name_tokens, rng)
    return [
        (block, is_main)
        for (block, is_main), had_markup in zip(page, original_markup_flags)
        if is_main
        or block.link_share > 0.3
        or has_boilerplate_markup(block)
        or main_blocks
        and not had_markup
    ]


def _rename_wrappers(
    main_blocks: list[Block], name_tokens: list[str], rng: random.Random
) -> None:
    """Randomly retag the innermost wrappers as landmarks and add arbitrary name tokens to one unambiguous wrapper."""
    common_ancestors = [
        ancestor
        for ancestor in _iter_ancestors(main_blocks[0])
        if all(ancestor in _iter_ancestors(block) for block in main_blocks)
    ]
    inner, *outer = (
        ancestor
        for ancestor in common_ancestors
        if ancestor.depth <= main_blocks[0].box.depth
    )
    for wrapper, tag in zip(
        [inner, *outer][: len(outer)],
        rng.choice([[], [], ["<article"], ["<article", "<main"]]),
    ):
        wrapper.marks = (tag, *wrapper.marks[1:])
    if outer and rng.random() < 0.3:
        rng.choice(
            [inner, *outer] if inner.marks[0] == "<article" else outer
        ).marks += tuple(rng.sample(name_tokens, 3))


def _nest_main_blocks(page: LabelledPage, rng: random.Random) -> LabelledPage:
    """Randomly wrap main content blocks in their own plain `<div>` elements to mimic notes, listings and answers."""
    nest_prob = rng.choice([0, 0, 0.3])

    def nest_block(block: Block) -> Block:
        while block.element.parent is block.box and rng.random() < nest_prob:
            wrapper = Element("div", block.box, block.element.depth, ("<div",))
            block = replace(
                block,
                element=replace(block.element, parent=wrapper, depth=wrapper.depth + 1),
                box=wrapper,
            )
        return block

    return [
        (nest_block(block) if is_main else block, is_main) for block, is_main in page
    ]


def _add_generic_names(page: LabelledPage, rng: random.Random) -> LabelledPage:
    """Add generic names to both main content and boilerplate to avoid overfitting to their use in this small dataset."""
    add_prob = rng.choice([0, 0.15, 0.5])
    for element in _collect_elements(page):
        if element.parent and rng.random() < add_prob:
            element.marks += tokenize_name(
                "-".join(rng.sample(_GENERIC_NAMES, rng.randint(1, 2)))
            )
    return page


def _vary_text_lengths(page: LabelledPage, rng: random.Random) -> LabelledPage:
    """Randomly truncate or repeat block texts, using separate scale factors for main content and boilerplate."""
    scales_by_label = {
        True: rng.choice([[1], [1], [4], [0.1, 1, 4], [0.1, 0.3]]),
        False: rng.choice([[1], [1], [4], [0.1, 1, 3]]),
    }

    def resize_text(text: str, scale: float) -> str:
        words = text.split()
        return " ".join((words * 4)[-max(round(len(words) * scale), 1) :]).rstrip(
            "." if rng.random() < 0.15 else ""
        )

    return [
        (
            replace(
                block,
                text=resize_text(block.text, rng.choice(scales_by_label[is_main])),
            ),
            is_main,
        )
        for block, is_main in page
    ]
