"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each task splits a block of its partition into words and applies merges to all distinct words using
one pair occurrence index. Token ids match the `tokenizers` library without added special tokens.
That library is used only to normalise and pre-tokenize words outside Latin-1, so that results
follow its Unicode tables; it is never used for merging.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from bankstrata.llm.blocks import (
    split_into_blocks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from bankstrata.llm.pair_index import BORDER, MERGED_AWAY, MergeRules, PairIndex

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

# Bytes of text per pair index. Larger blocks re-encode fewer words but use more memory.
INDEX_BYTES = 6 << 20
DECODE_BATCH_TOKENS = 1 << 18

# The normalisation that a vocabulary file must declare.
NORMALISATION = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Matches characters outside printable Latin-1, where all Unicode versions and regex engines agree.
UNUSUAL_CHARACTER_PATTERN = "[^!-~¡-ÿ]"


def get_default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)


class Vocabulary:
    """A lowercase byte-level BPE vocabulary with end-of-word suffixes and no whitespace.

    `path` is a `tokenizers` file, read on the driver only. It defaults to `word_bpe_49k.json` in
    `$TOKENIZER_DIR`. Unsupported vocabulary types raise ValueError.
    """

    def __init__(self, path: str | None = None):
        path = path or get_default_vocabulary_path()
        spec = json.loads(Path(path).read_text("utf-8"))
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix")
        if (
            not word_suffix
            or (spec["normalizer"] or {}).get("normalizers") != NORMALISATION
        ):
            raise ValueError(
                f"{path} is not a lower-case BPE vocabulary with word ends"
            )
        self._pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._inner_bytes = np.array(
            [token_to_id[symbol] for symbol in _build_byte_symbols()]
        )
        self._final_bytes = np.array(
            [token_to_id[symbol + word_suffix] for symbol in _build_byte_symbols()]
        )
        rules = [
            (token_to_id[a], token_to_id[b], token_to_id[a + b])
            for a, b in spec["model"]["merges"]
        ]
        self._rules = MergeRules(np.array(rules, np.int64).reshape(-1, 3))
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self._specials).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        pre_tokens = split_words(self._spaced_pieces(words.vocabulary))
        return words.concatenate(
            pre_tokens.concatenate(self._piece_ids(pre_tokens.vocabulary))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            to_list_array(self._tokens.take(flat_ids[is_valid]), offsets), " "
        )

    def _spaced_pieces(self, words: pa.Array) -> pa.Array:
        """Normalise each word into space-separated pre-tokens, whose boundaries merges never cross."""
        special_pattern = "|".join(map(re.escape, self._specials)) or r"\b\B"
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)

        def pre_tokenize(word: str) -> Iterator[str]:
            for part in re.split(f"({special_pattern})", word):
                if part in self._specials:
                    yield part
                else:
                    splits = splitter.pre_tokenize_str(normalizer.normalize_str(part))
                    yield from (pre_token for pre_token, _ in splits)

        needs_fallback = pc.match_substring_regex(
            words, f"{UNUSUAL_CHARACTER_PATTERN}|{special_pattern}"
        )
        fallback_words = [
            " ".join(pre_tokenize(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        fast_path_words = pc.replace_substring_regex(
            pc.utf8_lower(words), self._pattern, r"\0 "
        )
        return pc.replace_with_mask(
            fast_path_words,
            needs_fallback,
            pa.array(fallback_words, fast_path_words.type),
        )

    def _piece_ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_bytes(pre_tokens)
        symbols = self._inner_bytes[data]
        last_byte_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_byte_indices] = self._final_bytes[data[last_byte_indices]]
        symbols = np.insert(symbols, offsets, BORDER)
        for token, token_id in self._specials.items():
            if (index := pre_tokens.index(token).as_py()) >= 0:
                start = offsets[index] + index + 1
                symbols[start : offsets[index + 1] + index + 1] = MERGED_AWAY
                symbols[start] = token_id
        PairIndex(symbols, self._rules).merge_all()
        symbols = symbols[symbols != MERGED_AWAY].astype(np.int32)
        boundaries = np.flatnonzero(symbols == BORDER)
        return to_list_array(
            np.delete(symbols, boundaries), boundaries - np.arange(len(boundaries))
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize documents, returning `doc_id` and token `ids` for each input row.

    Null, empty or blank text yields no tokens. Special tokens in the text map to their ids.
    Null `doc_id` values and duplicate rows are preserved, and text is never truncated.
    """
    return map_texts(
        docs, lambda texts: [vocabulary.encode(texts)], "ids array<int>", INDEX_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning `doc_id`, `ids` and the `decoded` text for each input row.

    The vocabulary declares no decoder, so tokens are joined with spaces, keeping end-of-word
    suffixes and special tokens. Null and unknown ids are skipped; a null list yields empty text.
    """
    ids_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(
                batch, batch["ids"].value_lengths(), DECODE_BATCH_TOKENS
            ):
                yield block.append_column("decoded", vocabulary.decode(block["ids"]))

    return ids_df.mapInArrow(
        decode_batches, StructType(list(ids_df.schema)).add("decoded", "string")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        blocks = split_into_blocks(ids, ids.value_lengths(), DECODE_BATCH_TOKENS)
        return [ids, pa.concat_arrays([vocabulary.decode(block) for block in blocks])]

    return map_texts(
        docs, encode_and_decode, "ids array<int>, decoded string", INDEX_BYTES
    )


def _build_byte_symbols() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onwards."""
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacement_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible_bytes else next(replacement_code_points))
        for byte in range(256)
    ]
