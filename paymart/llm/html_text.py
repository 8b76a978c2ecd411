"""Main content extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

The parser splits a page into lines, one per block. Each line's text-to-tag ratio is smoothed with
a Gaussian kernel, and two-means clustering finds the threshold above which a line is dense. The
main content is the dense region under the headline, falling back to the region with most of the
dense text. The selection extends to the element's boundaries to retain headings and short
paragraphs. Text marked up as boilerplate, such as menus and adverts, is treated as markup.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymart.llm.frames import Columns, sanitise_text, with_fields
from paymart.llm.html_lines import HEADING_TAGS, Element, Line, parse_page

# Minimum fraction of the dense text required of the main region, without and with the headline.
MAIN_SHARE, HEADLINED_SHARE = 0.6, 0.2
# Maximum number of lines, such as author and date, between a headline and its article.
MAX_BYLINES = 2


def extract_main_text(pages: DataFrame, sigma: float = 1.5) -> DataFrame:
    """Add a `text` column with the article blocks from the full `html`, in order, one per line.

    `sigma` is the smoothing width in lines. Character references are decoded, and whitespace within
    a block is collapsed to a single space. Runs row by row without a shuffle, so duplicate rows and
    null ids are preserved. Pages that are null, empty or have no content yield an empty string, and
    malformed HTML is parsed on a best-effort basis. An existing `text` column is replaced.
    """

    def extract_chunk(chunk: pa.Array) -> Columns:
        return [[extract_article(html, sigma) for html in chunk.to_pylist()]]

    return with_fields(pages, extract_chunk, [sanitise_text("html")], "text string")


def extract_article(html: str, sigma: float = 1.5) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    prose_lengths = np.array([line.prose for line in page.lines])
    if not prose_lengths.any():
        return ""
    ratios = prose_lengths / np.array([max(line.tags, 1) for line in page.lines])
    density = _smooth(np.log1p(ratios), sigma)
    threshold = min(_two_means_threshold(density), density[prose_lengths > 0].max())
    is_content = _mark_content_lines(
        page.regions, prose_lengths, density >= threshold, page.headline
    )
    line_indices = _prepend_headline(
        np.flatnonzero(is_content & (prose_lengths > 0)).tolist(), page.lines
    )
    return "\n".join(page.lines[i].text for i in line_indices)


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimises within-cluster variance."""
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    centred_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(centred_sums**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _mark_content_lines(
    regions: list[Element],
    prose_lengths: np.ndarray,
    is_dense: np.ndarray,
    headline_idx: int | None,
) -> np.ndarray:
    """Return a mask of the lines in the main region and in dense regions with its tag and class.

    `regions` must list inner elements before outer ones, with the whole page last.
    """
    dense_prefix_sums = [0, *np.cumsum(prose_lengths * is_dense).tolist()]
    block_prefix_sums = [0, *np.cumsum(prose_lengths > 0).tolist()]

    def get_dense_length(region: Element) -> int:
        return dense_prefix_sums[region.end] - dense_prefix_sums[region.start]

    def has_multiple_blocks(region: Element) -> bool:
        return block_prefix_sums[region.end] - block_prefix_sums[region.start] > 1

    def has_headline(region: Element) -> bool:
        return headline_idx is not None and region.start <= headline_idx < region.end

    def is_main_candidate(region: Element) -> bool:
        has_body = region.paragraphs > 1 or (
            region.tag == "article" and has_multiple_blocks(region)
        )
        min_share = HEADLINED_SHARE if has_headline(region) and has_body else MAIN_SHARE
        return get_dense_length(region) >= min_share * dense_prefix_sums[-1]

    candidates = sorted(
        filter(is_main_candidate, regions), key=lambda region: region.tag != "article"
    )
    preferred = (
        region
        for region in candidates
        if region.tag == "article" or has_multiple_blocks(region)
    )
    main = next(preferred, candidates[0])
    is_content = np.zeros(len(prose_lengths), bool)
    is_content[main.start : main.end] = True
    for region in regions:
        if region.end <= main.start or region.start >= main.end:
            has_same_style = (region.tag, region.css_class) == (
                main.tag,
                main.css_class,
            )
            if (
                has_same_style
                and get_dense_length(region)
                and (main.css_class or not has_headline(main))
            ):
                is_content[region.start : region.end] = True
        elif main.tag in ("body", "page") and not (
            get_dense_length(region) or has_headline(region)
        ):
            is_content[region.start : region.end] = False
    return is_content


def _prepend_headline(line_indices: list[int], lines: list[Line]) -> list[int]:
    """Prepend the h1 just above the selected lines, unless they already start with a heading."""
    if not line_indices or lines[line_indices[0]].block in HEADING_TAGS:
        return line_indices
    preceding_indices = (i for i in reversed(range(line_indices[0])) if lines[i].text)
    h1_indices = [
        i for i in islice(preceding_indices, MAX_BYLINES + 1) if lines[i].block == "h1"
    ]
    return h1_indices[:1] + line_indices
