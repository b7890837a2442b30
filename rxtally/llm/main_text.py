"""Extract the main text of web pages with a bidirectional LSTM that labels their leaf blocks.

See Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020.
No manual labels are needed. The labeller is trained on sampled pages with semantic markup and on
synthetic pages built from the sampled text. It then classifies every block of every page.
"""

import zlib
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxtally.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    reduce_rows,
)
from rxtally.llm.columns import map_texts, with_struct_fields
from rxtally.llm.html_blocks import (
    ARTICLE,
    CHROME,
    CONTENT,
    PATH_BITS,
    UNMARKED,
    Block,
    parse_leaf_blocks,
)
from rxtally.llm.layouts import SyntheticPageGenerator
from rxtally.llm.lstm import BiLSTM
from rxtally.llm.sampling import collect_training_sample
from rxtally.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

SAMPLE_PAGES = 300
SAMPLE_BYTES = 8 << 20

_MAIN_TEXT_SCHEMA = "text string, n_blocks bigint, n_kept bigint"
_TAG_SLOTS, _WORD_SLOTS, _HIDDEN = 24, 32, 16
_SYNTHETIC_PAGES = 1200
_TRAINING_STEPS = 300
_TRAINING_BLOCKS = 60
# Keep chunks small: a page can be nearly all tags, and each block needs a few kilobytes of vectors.
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies page blocks as main text or boilerplate using a trained network."""

    network: BiLSTM

    def extract(self, htmls: pa.Array) -> pa.StructArray:
        """Compute the `extract_main_text` output columns for a batch of pages."""
        pages = _parse_pages(htmls)
        features, offsets = build_block_features(pages)
        is_main = self.network.logits(features, offsets) > 0
        texts = [
            "\n".join(block.text for block in compress(blocks, is_main[start:]))
            for blocks, start in zip(pages, offsets.tolist())
        ]
        n_kept = reduce_rows(np.add, is_main, offsets)
        return to_struct_array(
            text=pa.array(texts, pa.string()), n_blocks=np.diff(offsets), n_kept=n_kept
        )


def fit_block_labeller(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, sample_bytes: int = SAMPLE_BYTES
) -> BlockLabeller:
    """Train a labeller on at most `sample_pages` and `sample_bytes` of `pages` (`page_id`, `html`).

    Null pages, empty pages and other columns are ignored, and duplicate pages count once. If the
    sample has no text, the labeller is trained only on synthetic pages of placeholder words.
    """
    html_df = pages.select("page_id", "html")
    sample = collect_training_sample(
        html_df, [html_df.select("page_id").dropna()], sample_pages, sample_bytes
    )
    real_pages = [
        _truncate_middle(blocks)
        for blocks in _parse_pages(sample["html"].combine_chunks())
        if blocks
    ]
    labels = [_labels_from_markup(blocks) for blocks in real_pages]
    texts = [
        block.text[:2000] for block in chain(*real_pages) if block.region != CHROME
    ]
    generator = SyntheticPageGenerator(
        texts or [" ".join(["word"] * n_words) + "." for n_words in range(5, 80)]
    )
    synthetic_pages = [generator.page() for _ in range(_SYNTHETIC_PAGES)]
    features, offsets = build_block_features(
        real_pages + [parse_leaf_blocks(page.html) for page in synthetic_pages]
    )
    network = BiLSTM(features.shape[1], _HIDDEN)
    targets = np.concatenate(labels + [page.labels for page in synthetic_pages])
    network.fit(features, offsets, targets, _TRAINING_STEPS)
    return BlockLabeller(network)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main text from each page's full `html`, without a shuffle. Adds:

    - `text`: the main blocks in page order, one per line, with character references decoded and
      whitespace collapsed to single spaces. A `<br>` ends a block, and an advert or hidden element
      within a sentence is labelled separately from it.
    - `n_blocks` and `n_kept`: the total number of blocks and the number labelled as main text.

    A null or empty page yields empty text. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows get identical results. Other columns are preserved unless they have the same name
    as an added column.
    """
    return with_struct_fields(
        pages, map_texts(labeller.extract, "html", _MAIN_TEXT_SCHEMA, _CHUNK_BYTES)
    )


def build_block_features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-block features (tag path, region, tag, hashed words, structure) and page offsets."""
    blocks, offsets = list(chain(*pages)), lengths_to_offsets(
        [len(blocks) for blocks in pages]
    )
    paths = b"".join(block.path.to_bytes(PATH_BITS // 8) for block in blocks)
    path_vectors = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, PATH_BITS)
    tag_buckets = [zlib.crc32(block.tag.encode()) % _TAG_SLOTS for block in blocks]
    words = TokenizedTexts(
        pa.array([block.text for block in blocks], pa.large_string()), NOT_ALPHANUMERIC
    )
    word_buckets = words.owners() * _WORD_SLOTS + (
        words.hashes() & _WORD_SLOTS - 1
    ).astype(np.intp)
    word_counts = np.bincount(
        word_buckets, minlength=len(blocks) * _WORD_SLOTS
    ).reshape(-1, _WORD_SLOTS)
    feature_groups = (
        path_vectors * np.float32(0.25),
        np.eye(4, dtype=np.float32)[[block.region for block in blocks]] * 2,
        np.eye(_TAG_SLOTS, dtype=np.float32)[tag_buckets],
        word_counts / (words.counts()[:, None] + 4),
        _structural_features(blocks, offsets),
    )
    return np.concatenate(feature_groups, axis=1, dtype=np.float32), offsets


def _structural_features(blocks: list[Block], offsets: np.ndarray) -> np.ndarray:
    """Compute each block's structural features.

    These are length, link density, final punctuation, DOM distance to each neighbour, and the share
    of non-link text held by the block and its siblings.
    """
    block_stats = [
        (
            len(b.text),
            b.link_share,
            b.text[-1] in ".!?。",
            b.depth,
            b.shared_depth,
            b.parent,
        )
        for b in blocks
    ]
    length, link_density, ends_sentence, depth, shared_depth, parent = np.reshape(
        block_stats, (-1, 6)
    ).T
    page_index = offsets_to_row_indices(offsets)
    non_link_chars = length * (1 - link_density)
    _, sibling_group = np.unique(
        page_index << 32 | parent.astype(np.int64), return_inverse=True
    )
    sibling_chars = np.bincount(sibling_group, non_link_chars)[sibling_group]
    features = (
        np.log(length.clip(1, 1000) / 50) / 2,
        link_density,
        ends_sentence,
        (depth - shared_depth).clip(0, 4) / 2,
        (depth - np.roll(shared_depth, -1)).clip(0, 4) / 2,
        sibling_chars / (np.bincount(page_index, non_link_chars)[page_index] + 1),
        sibling_chars
        / (reduce_rows(np.maximum, sibling_chars, offsets)[page_index] + 1),
    )
    return np.column_stack(features)


def _parse_pages(htmls: pa.Array) -> list[list[Block]]:
    encoded = htmls.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [
        parse_leaf_blocks(html.decode("utf-8-sig", errors="replace"))
        for html in encoded
    ]


def _truncate_middle(blocks: list[Block]) -> list[Block]:
    """Keep only the start and end of a long training page, where main text borders boilerplate."""
    half = _TRAINING_BLOCKS // 2
    return blocks if len(blocks) <= 2 * half else blocks[:half] + blocks[-half:]


def _labels_from_markup(blocks: list[Block]) -> list[float]:
    """Derive labels from semantic markup: 1 for main text, 0 for boilerplate, NaN if unknown."""
    has_marked_text = any(block.region in (ARTICLE, CONTENT) for block in blocks)
    label_by_region = {
        ARTICLE: 1,
        CHROME: 0,
        UNMARKED: 0 if has_marked_text else np.nan,
        CONTENT: np.nan,
    }
    return [label_by_region[block.region] for block in blocks]
