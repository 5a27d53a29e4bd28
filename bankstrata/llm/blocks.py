"""Utilities for processing text on executors in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankstrata.functions.text import null_to_empty

MAX_BLOCK_BYTES = 4 << 20

# Overhead added to each row's text size, so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 256

# Spark buffers several off-heap copies of each Arrow batch, and the Python worker holds another.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 << 20


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Apply `map_fn` to blocks of whole texts, returning `doc_id` and the `output_ddl` columns.

    `map_fn` receives nulls as empty strings and invalid UTF-8 as U+FFFD. No shuffle is needed.
    If `BATCH_SETTING` is unset, it is set to `BATCH_BYTES` and left on the session, because Spark
    reads it only at execution time. Texts over the limit are never split.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    schema = StructType([texts.schema[0], *StructType.fromDDL(output_ddl)])
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(
                batch, pc.binary_length(batch["text"]), block_bytes
            ):
                result = pa.record_batch(
                    [block[0], *map_fn(block["text"])], names=column_names
                )
                yield from split_into_blocks(
                    result, pc.binary_length(block["text"]), MAX_BLOCK_BYTES // 4
                )
        # The worker is reused across tasks and would otherwise retain Arrow's unused pool memory.
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_batches, schema)


def split_into_blocks(
    rows: pa.RecordBatch | pa.Array, sizes: pa.Array, limit: int
) -> Iterator:
    """Yield evenly sized slices. A slice may exceed `limit`, by less than its first row's size."""
    if not len(rows):
        return
    end_offsets = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    block_ids = (end_offsets - 1) * -(-end_offsets[-1] // limit) // end_offsets[-1]
    boundaries = np.flatnonzero(np.diff(block_ids)) + 1
    for start, stop in pairwise([0, *boundaries, len(rows)]):
        yield rows.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and each string's offset into them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


class EncodedWords(NamedTuple):
    """Texts split on ASCII whitespace and dictionary-encoded to process each distinct word once.

    The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def concatenate(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        per_occurrence = per_word.take(self.codes)
        return to_list_array(
            per_occurrence.values, per_occurrence.offsets.to_numpy()[self.offsets]
        )


def split_words(texts: pa.Array) -> EncodedWords:
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = parts.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )
