"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

A bidirectional LSTM reads a page's leaf blocks as feature vectors of tag paths and hashed words,
so each block is classified in the context of the whole page. No manual labels are needed. The model
trains on a bounded sample of pages, weakly labelled as article or boilerplate from their own
markup, and on synthetic pages generated from the sample's sentences.
"""

import math
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm import html_blocks
from tickwarden.llm.arrays import iter_chunk_slices
from tickwarden.llm.corpus import sanitize_text
from tickwarden.llm.html_blocks import Block, extract_block_features, leaf_blocks
from tickwarden.llm.html_layouts import NOTICES, generate_synthetic_page
from tickwarden.llm.lstm import Parameters, ForwardPass, TrainingSettings, fit_labeller
from tickwarden.llm.samples import SampleLimits, bounded_sample

_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ExtractorSettings:
    """``sample`` limits the real training pages; ``layouts`` is the number of synthetic pages."""

    sample: SampleLimits = SampleLimits(rows=300, text_bytes=16 << 20)
    layouts: int = 1200
    training: TrainingSettings = TrainingSettings()


@dataclass(frozen=True)
class BlockLabeller:
    parameters: Parameters

    def main_text(self, html: Column | str) -> Column:
        """Return the page's main content blocks in order, separated by blank lines.

        Character references are decoded and whitespace within a block is collapsed to one space.
        Null or empty HTML, and pages without main text, yield an empty string. Pages are parsed in
        full regardless of length or depth, and unclosed or stray tags are tolerated.
        """

        @F.arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            chunks = (
                pages[rows].to_pylist()
                for rows in iter_chunk_slices(pages, _CHUNK_BYTES)
            )
            return pa.array(
                [text for chunk in chunks for text in self.extract(chunk)], pa.string()
            )

        return extract(sanitize_text(html))

    def extract(self, pages: list[str]) -> list[str]:
        """Extract the main text from a small batch of pages in the current process."""
        blocks = [leaf_blocks(page) for page in pages]
        features = extract_block_features(blocks)
        predictions = features.holding(
            ForwardPass(self.parameters, features).logits > 0
        )
        return [
            "\n\n".join(block.text for block in compress(page, is_main.tolist()))
            for page, is_main in zip(blocks, predictions)
        ]


def train_block_labeller(
    pages: DataFrame, settings: ExtractorSettings = ExtractorSettings()
) -> BlockLabeller:
    """Train on a bounded sample of the ``html`` column; other columns are ignored.

    Duplicate pages count once. If the input is empty, training uses only synthetic pages.
    """
    unlabelled_df = pages.select(
        sanitize_text("html").alias("text"), F.lit(0).alias("label")
    )
    sample = bounded_sample(unlabelled_df, settings.sample)["text"].to_pylist()
    return fit_block_labeller(sample, settings)


def fit_block_labeller(sample: list[str], settings: ExtractorSettings) -> BlockLabeller:
    """Train on the pages in ``sample`` and on synthetic pages generated from their main text."""
    examples = [
        (page, _infer_labels_from_markup(page))
        for page in map(leaf_blocks, sample)
        if page
    ]
    texts = [
        block.text for page, labels in examples for block in compress(page, labels)
    ]
    examples += [
        generate_synthetic_page(texts or NOTICES, seed)
        for seed in range(settings.layouts)
    ]
    features = extract_block_features([page for page, _ in examples])
    labels = np.array([label for _, labels in examples for label in labels], np.float32)
    return BlockLabeller(fit_labeller(features, labels, settings.training))


def _infer_labels_from_markup(blocks: list[Block]) -> list[float]:
    """Label each block 1 for main text, 0 for boilerplate, or NaN if the markup is ambiguous."""
    has_article = any(block.element.zone == html_blocks.ARTICLE for block in blocks)

    def infer_label(block: Block) -> float:
        zone = block.element.zone
        leaf = block.element.leaf
        if zone == html_blocks.ARTICLE and 2 * block.linked_characters < len(
            block.text
        ):
            return 1.0
        if zone == html_blocks.ARTICLE_HEADER:
            return float(leaf in html_blocks.HEADING_TAGS)
        is_outside_article = (
            zone == html_blocks.UNMARKED and has_article and leaf != "h1"
        )
        return 0.0 if is_outside_article or zone == html_blocks.FURNITURE else math.nan

    return [infer_label(block) for block in blocks]
