"""Build size-bounded Wu-Manber search tables on executors from a benchmark of any size."""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhorizon.execution import materialize, ensure_parallelism
from workhorizon.llm import batches
from workhorizon.llm.wu_manber import TABLE_MERGE_OPS, Tables, bucket_keys, table_cells

# Tables of this size produce very few false positives for benchmarks of up to about 70 MB.
MAX_TABLE_BYTES = 96 << 20

# Each table's target bytes per pattern, and its share of the budget if the target does not fit.
_AMPLE_BYTES = Tables(32, 8)
_SHARES = Tables(1 / 3, 2 / 3)
_PAGE_BYTES = 1 << 18
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def build_benchmark_index(
    benchmark_df: DataFrame, ngram_size: int, max_table_bytes: int = MAX_TABLE_BYTES
) -> tuple[DataFrame, dict[int, Tables]]:
    """Return materialized n-grams (``bucket``, ``phrase``, ``item_id``) and search tables by width.

    Short items get separate tables because a table's shortest pattern limits its shift distance.
    """

    def generate_ngrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for item_ids, words, word_hashes, width, starts in _iter_patterns(
            record_batches, ngram_size
        ):
            columns = extract_ngrams(words, word_hashes, starts, width)
            yield pa.record_batch(
                {**columns, "item_id": item_ids.take(words.owners(starts))}
            )

    items_df = ensure_parallelism(
        benchmark_df.select(F.col("item_id").cast("string"), "text").filter(
            "text <> ''"
        )
    )
    schema = "width bigint, bucket bigint, phrase string, item_id string"
    ngrams_df = materialize(items_df.mapInArrow(generate_ngrams, schema))
    counts_by_width = dict(ngrams_df.groupBy("width").count().collect())
    budget_per_pattern = max_table_bytes / max(sum(counts_by_width.values()), 1)
    bytes_per_pattern = [
        min(target, share * budget_per_pattern)
        for target, share in zip(_AMPLE_BYTES, _SHARES)
    ]
    table_sizes = {
        width: Tables(*(max(int(count * size), 1) for size in bytes_per_pattern))
        for width, count in counts_by_width.items()
    }
    return ngrams_df.drop("width"), _build_merged_tables(
        items_df, ngram_size, table_sizes
    )


def tokenize_and_hash(texts: pa.Array) -> tuple[batches.TokenizedTexts, np.ndarray]:
    """Normalize and tokenize texts, returning the words and their hashes."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = batches.split_words(pa.array(normalized, pa.binary()).view(pa.string()))
    return words, batches.hash_words(words.values)


def extract_ngrams(
    words: batches.TokenizedTexts,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> dict:
    widths = np.full(len(starts), width, np.int64)
    phrases = batches.join_ngrams(words.values, starts, widths)
    return {
        "width": widths,
        "bucket": bucket_keys(word_hashes, starts, width),
        "phrase": phrases,
    }


def _iter_patterns(
    record_batches: Iterator[pa.RecordBatch], ngram_size: int
) -> Iterator[tuple]:
    """Yield ``(item_ids, words, word_hashes, width, starts)`` per batch slice and n-gram width."""
    for items in (
        batch[rows]
        for batch in record_batches
        for rows in batches.iter_slices(batch["text"])
    ):
        words, word_hashes = tokenize_and_hash(items["text"])
        widths = np.minimum(words.counts, ngram_size)
        for width in np.unique(widths[widths > 0]).tolist():
            starts = words.window_starts(width)
            starts = starts[widths[words.owners(starts)] == width]
            yield items["item_id"], words, word_hashes, width, starts


def _build_merged_tables(
    items_df: DataFrame, ngram_size: int, table_sizes: Mapping[int, Tables]
) -> dict[int, Tables]:
    """Build the search tables, merging cells by page on executors so each byte is collected once."""

    def generate_cells(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, word_hashes, width, starts in _iter_patterns(
            record_batches, ngram_size
        ):
            tables = table_cells(word_hashes, starts, width, table_sizes[width])
            for table_index, (positions, values) in enumerate(tables):
                cells = np.sort(positions.astype(np.int64) << 8 | values)
                cells = cells[np.diff(cells, prepend=-1) > 0]
                pages, page_starts = np.unique(
                    (cells >> 8) // _PAGE_BYTES, return_index=True
                )
                relative_cells = (cells % (_PAGE_BYTES << 8)).astype(np.int32)
                cells_by_page = pa.ListArray.from_arrays(
                    [*page_starts, len(cells)], relative_cells
                )
                keys = [
                    np.full(len(pages), width),
                    np.full(len(pages), table_index),
                    pages,
                ]
                yield pa.record_batch(
                    [*keys, cells_by_page], ["width", "table", "page", "cells"]
                )

    def merge_page(page: pa.Table) -> pa.Table:
        cells = page["cells"].combine_chunks().flatten().to_numpy()
        page_buffer = bytearray(_PAGE_BYTES)
        merge_op = TABLE_MERGE_OPS[page["table"][0].as_py()]
        merge_op.at(
            np.frombuffer(page_buffer, np.uint8), cells >> 8, cells.astype(np.uint8)
        )
        return page.slice(0, 1).set_column(3, "cells", [[bytes(page_buffer)]])

    key_schema = "width bigint, table bigint, page bigint"
    pages_df = (
        items_df.mapInArrow(generate_cells, f"{key_schema}, cells array<int>")
        .groupBy("width", "table", "page")
        .applyInArrow(merge_page, f"{key_schema}, cells binary")
    )
    merged_tables = {
        width: Tables(*(np.zeros(n, np.uint8) for n in sizes))
        for width, sizes in table_sizes.items()
    }
    for width, table_index, page, cells in pages_df.collect():
        target = merged_tables[width][table_index][page * _PAGE_BYTES :][:_PAGE_BYTES]
        target[:] = np.frombuffer(cells, np.uint8, len(target))
    return merged_tables
