"""Compute exact BPE token ids and counts, skipping the merge step where possible.

Before the job starts, the tokenizer's merges are applied to every vocabulary string to build a
lookup table of those that encode as a single token, which most do. Tasks look up pre-tokens in that
table, run merges only on misses and cache the results. The ids match the ``tokenizers`` library
without added special tokens, truncation or padding; a special token in the text encodes as one id.

Each row is processed from its text alone, so null and duplicate ids need no special handling.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from glossmill.llm.batches import iter_chunks, to_utf8_bytes

ID_BYTES = 4
MAX_CACHE_ENTRIES = 400_000
# Larger chunks have a lower fraction of distinct words to encode.
CHUNK_BYTES = 16 << 20

# Preprocessing used by BPE tokenizers with an end-of-word suffix. It drops whitespace and never
# matches across it, so a word gets the same ids regardless of its context.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin except the dotted capital I. Character classes, case mapping and composition in
# this range are consistent across Unicode versions and libraries.
_LATIN_PATTERN = r"^[\x21-\x7e\xa1-\x{12f}\x{131}-\x{24f}]*$"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + offset for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, n_bytes (in UTF-8) and n_tokens for every row, without a shuffle."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            n_bytes = pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64())
            n_tokens = (
                pc.binary_length(encoder.encode(chunk["text"])).to_numpy() // ID_BYTES
            )
            columns = [chunk["doc_id"], n_bytes, pa.array(n_tokens, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    schema = "doc_id long, n_bytes long, n_tokens long"
    return docs.select("doc_id", "text").mapInArrow(count_partition, schema)


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the ``Encoder`` arguments, so executors do not need access to the file."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return spark.sparkContext.broadcast(
        (tokenizer.to_str(), build_single_token_lookup(tokenizer))
    )


def build_single_token_lookup(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that encodes as exactly one token to that token's id.

    Vocabulary membership is not enough: the merges may still split the string into several tokens.
    """
    word_suffix = tokenizer.model.end_of_word_suffix or ""
    pre_tokens = {entry.removesuffix(word_suffix) for entry in tokenizer.get_vocab()}
    tokenized = zip(pre_tokens, map(tokenizer.model.tokenize, pre_tokens))
    return {
        pre_token: tokens[0].id for pre_token, tokens in tokenized if len(tokens) == 1
    }


class Encoder:
    """Encodes UTF-8 texts as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, single_token_ids: dict[str, int]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        lookup = {
            pre_token: pack_ids([token_id])
            for pre_token, token_id in single_token_ids.items()
        }
        encode_pre_token = partial(_encode_pre_token, lookup, self._tokenizer.model)
        self._ids = lru_cache(MAX_CACHE_ENTRIES)(encode_pre_token)

        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError(
                "Added tokens that match the normalized text are not supported"
            )
        self._special = [token["content"] for token in added_tokens]
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_LEVEL_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self._special)
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if not self._is_wordwise:
            return self._encode_any(texts)
        return _encode_parts(
            pc.ascii_split_whitespace(texts.fill_null("")), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words, pre-tokenizing plain Latin ones in Arrow and the rest in ``tokenizers``."""
        is_plain = pc.match_substring_regex(words, _LATIN_PATTERN)
        for token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        plain_words = pc.utf8_lower(pc.if_else(is_plain, words, ""))
        delimited = pc.replace_substring_regex(plain_words, _PRE_TOKEN_PATTERN, r"\0 ")
        ids = _encode_parts(
            pc.ascii_split_whitespace(delimited), self._encode_pre_tokens
        )
        needs_fallback = pc.invert(is_plain)
        return pc.replace_with_mask(
            ids, needs_fallback, self._encode_any(words.filter(needs_fallback))
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.BinaryArray:
        byte_level_tokens = (
            (
                token
                if token.isascii()
                else token.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            for token in pre_tokens.to_numpy(zero_copy_only=False)
        )
        return pa.array(list(map(self._ids, byte_level_tokens)), pa.binary())

    def _encode_any(self, texts: pa.Array) -> pa.BinaryArray:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def encode_text(text: str) -> bytes:
            if any(token in text for token in self._special):
                return pack_ids(
                    self._tokenizer.encode(text, add_special_tokens=False).ids
                )
            text = normalizer.normalize_str(text) if normalizer else text
            pre_tokens = (
                [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )
            return b"".join(map(self._ids, pre_tokens))

        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        return pa.array(list(map(encode_text, decoded)), pa.binary())


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids into the binary format that ``Encoder`` returns."""
    return array("I", ids).tobytes()


def _encode_pre_token(lookup: dict[str, bytes], model: Model, pre_token: str) -> bytes:
    return lookup.get(pre_token) or pack_ids(
        [token.id for token in model.tokenize(pre_token)]
    )


def _encode_parts(parts: pa.ListArray, encode_fn: Callable) -> pa.BinaryArray:
    """Encode each distinct part once, then concatenate the ids within each list."""
    dict_array = parts.flatten().dictionary_encode()
    ids = encode_fn(dict_array.dictionary).take(dict_array.indices)
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), b"")
