"""Extract the main text of web pages by labelling their blocks with a conditional random field (CRF).

Each page is processed as a sequence of leaf blocks in two passes. The first model scores each block from its
ancestor tags, the words in their names and the shape of its text, locating the article's core (`heart`), where
the most main text is expected. The second uses the same features relative to that core, along with the labels of
adjacent blocks, and Viterbi decoding selects the main text. A misleading name on an ancestor of the whole article
is therefore harmless, while the same name counts against a container beside it. See `page_features` for the features.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.chain_crf import ChainModel, Features, fit_chain
from tallyhouse.llm.html_blocks import extract_leaf_blocks
from tallyhouse.llm.labelled_pages import LabelledPage, generate_labelled_pages
from tallyhouse.llm.page_features import Page
from tallyhouse.llm.tables import bounded_sample
from tallyhouse.llm.words import sanitize_text

_VARIATIONS = 100
# Target total weight of a small sample of user-supplied pages, relative to the built-in training set.
_BUILTIN_PAGE_WEIGHT = 0.25


@dataclass(frozen=True)
class Extractor:
    """A two-stage model: `heart` locates the article's core, and `around` labels blocks relative to it."""

    heart: ChainModel
    around: ChainModel


def fit_extractor(
    labelled: DataFrame | None = None,
    html_column: str = "html",
    main_text_column: str = "main_text",
    max_pages: int = 500,
    max_page_bytes: int = 256_000,
) -> Extractor:
    """Fit both models on the built-in hand-labelled pages, plus a sample of `labelled` if provided.

    Up to `max_pages` pages of at most `max_page_bytes` each are sampled by hash. Blocks that match
    a page's main text are labelled positive. Pages with null HTML or null main text are skipped,
    and an empty DataFrame has no effect. A small sample is oversampled so that it can override
    the built-in pages.
    """
    examples = list(generate_labelled_pages(_VARIATIONS))
    if labelled is not None:
        pages_df = labelled.select(
            sanitize_text(html_column).alias("html"),
            col(main_text_column).alias("text"),
        )
        pages_df = pages_df.filter(
            f"octet_length(html) <= {max_page_bytes} AND octet_length(text) <= {max_page_bytes}"
        )
        sample = bounded_sample(pages_df, max_pages, "html", "text").collect()
        if aligned := list(
            filter(None, (_align_block_labels(*page) for page in sample))
        ):
            examples += aligned * min(
                math.ceil(_BUILTIN_PAGE_WEIGHT * len(examples) / len(aligned)),
                _VARIATIONS,
            )
    pages = [Page([block for block, _ in example]) for example in examples]
    labels = [[is_main for _, is_main in example] for example in examples]
    # Drop positional features on every other page, so the model learns to predict from the remaining features alone.
    core_model = fit_chain(
        [
            (page.features(with_places=i % 2 == 0), labels[i])
            for i, page in enumerate(pages)
        ]
    )
    return Extractor(
        core_model,
        fit_chain(
            [
                (_build_context_features(page, core_model), page_labels)
                for page, page_labels in zip(pages, labels)
            ]
        ),
    )


def extract_main_text(
    pages: DataFrame, model: Extractor, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks from the full page that the model classifies as main text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a single space. HTML that is null, empty or has no main text yields an empty
    string, and malformed markup is parsed on a best-effort basis. Extraction is deterministic. An existing
    `text` column is replaced, and all other columns pass through. Nothing is shuffled.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in html], pa.string())

    return pages.withColumn("text", extract(sanitize_text(html_column)))


def main_text(html: str, model: Extractor) -> str:
    if not (blocks := extract_leaf_blocks(html)):
        return ""
    labels = model.around.best_labels(
        _build_context_features(Page(blocks, model.heart.weights), model.heart)
    )
    return " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def _build_context_features(page: Page, core_model: ChainModel) -> Features:
    return page.features_around(page.heart(core_model.scores(page.features())))


def _align_block_labels(html: str, text: str) -> LabelledPage:
    """Label each block of the page by whether it matches the next unconsumed span of `text`."""
    text = " ".join(text.split()) + " "
    offset = 0
    labelled_blocks = []
    for block in extract_leaf_blocks(html):
        labelled_blocks.append((block, text.startswith(block.text + " ", offset)))
        offset += (len(block.text) + 1) * labelled_blocks[-1][1]
    return labelled_blocks
