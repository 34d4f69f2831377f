"""Batch text encoding with a tokenizer file, caching the token ids of each distinct word.

Encoders are broadcast. Only the tokenizer definition (a few megabytes) is serialised, and lookup tables are built
lazily, so a Python worker reuses its tables and word cache across tasks.
"""

import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logwake.llm.ragged import RaggedArray, is_whitespace, to_python_list
from logwake.options import OptionError

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_MAX_DEFINITION_BYTES = 64 * 2**20
_ID_BYTES = 4

# Maximum size of the word cache. It is cleared once the entries that did not fit exceed four times this size, so
# that it adapts when the corpus language changes.
_CACHE_BYTES = 32 * 2**20
_CACHE_RESET_OVERFLOW_BYTES = 4 * _CACHE_BYTES

# Short pieces are concatenated with a dedicated separator token to reduce the library's per-text overhead.
_SEPARATOR = "\x00"
_PIECES_PER_RUN = 64

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Normalizers that process each word independently, and a split pattern that never matches whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise OptionError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachingEncoder(ABC):
    """Splits texts into roughly word-sized pieces at boundaries no token can span, and caches their token ids."""

    def __init__(self, path: str) -> None:
        if Path(path).stat().st_size > _MAX_DEFINITION_BYTES:
            raise OptionError(f"{path} is too large for a tokenizer file")
        self.definition = Path(path).read_text(encoding="utf-8")
        self._begins_word, self._follows_word = _safe_split_boundaries(
            json.loads(self.definition)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the 32-bit token ids of each text. Special tokens in the text are recognised, but none are added."""
        text_bytes = RaggedArray.of_bytes(texts)
        split_offsets = self._cuts(text_bytes)
        pieces = (
            RaggedArray(text_bytes.values, split_offsets)
            .to_binary()
            .dictionary_encode()
        )
        ids = RaggedArray.of_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return RaggedArray(
            ids.values.view("<i4"),
            ids.offsets[np.searchsorted(split_offsets, text_bytes.offsets)]
            // _ID_BYTES,
        )

    @abstractmethod
    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        """Return the 32-bit token ids of each piece, bypassing the cache."""

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        """Return the byte offsets at which to split.

        These are the text boundaries, the last whitespace before each word, and periods or commas that follow an
        ASCII letter.
        """
        data = text_bytes.values
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(is_whitespace(data[:-1]))
        is_boundary[space_offsets] = self._begins_word[data[space_offsets + 1]]
        is_boundary[text_bytes.offsets - 1] = False
        for punctuation in self._follows_word:
            preceding_offsets = np.flatnonzero(data[1:] == punctuation)
            is_boundary[preceding_offsets + 1] = _IS_ASCII_LETTER[
                data[preceding_offsets]
            ]
        is_boundary[text_bytes.offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece as one binary value, encoding only the cache misses."""
        cache_indices = np.full(len(pieces) + 1, -1)
        # Build the hash table on the batch, the smaller side. Cached pieces not in the batch map to the last slot.
        cache_indices[pc.index_in(self._known, pieces).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))

        new_pieces = pieces.take(cache_misses)
        ids = self.encode_pieces(to_python_list(new_pieces.cast(pa.large_string())))
        packed_ids = RaggedArray(
            ids.values.view(np.uint8), _ID_BYTES * ids.offsets
        ).to_binary()
        lookup = pa.concat_arrays([self._known_ids, packed_ids])
        if self._known.nbytes + lookup.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_pieces]),
                lookup,
            )
        else:
            self._overflow += new_pieces.nbytes + packed_ids.nbytes
            if self._overflow > _CACHE_RESET_OVERFLOW_BYTES:
                self._forget()
        return lookup.take(cache_indices[:-1])

    def _forget(self) -> None:
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._overflow = 0


class HuggingFaceEncoder(CachingEncoder):
    """Runs any Hugging Face tokenizer file with the ``tokenizers`` library, without truncation or padding."""

    def encode_pieces(self, pieces: list[str]) -> RaggedArray:
        if not self._begins_word.any() or _SEPARATOR in "".join(pieces):
            return _encoded(self._tokenizer, pieces)
        joined_pieces = (
            _SEPARATOR.join(batch) + _SEPARATOR
            for batch in batched(pieces, _PIECES_PER_RUN)
        )
        ids = _encoded(self._run_tokenizer, joined_pieces).values
        is_separator = ids == self._run_tokenizer.token_to_id(_SEPARATOR)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _run_tokenizer(self) -> Tokenizer:
        return self._load(_SEPARATOR)

    def _load(self, *special_tokens: str) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(special_tokens))
        return tokenizer


def to_ragged_ids(rows: Iterable[list[int]]) -> RaggedArray:
    """Convert lists of token ids to a ragged int32 array."""
    ids, offsets = array("i"), [0]
    for row in rows:
        ids.fromlist(row)
        offsets.append(len(ids))
    return RaggedArray(np.frombuffer(ids, np.int32), np.array(offsets))


def uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer splits unmodified text with the standard byte-level BPE pattern."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _encoded(tokenizer: Tokenizer, texts: Iterable[str]) -> RaggedArray:
    return to_ragged_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )


def _safe_split_boundaries(definition: dict) -> tuple[np.ndarray, bytes]:
    """Determine where text can be split without changing its tokenization.

    Returns a mask of the byte values whose preceding whitespace is a safe boundary, and the punctuation that is a
    safe boundary after a letter. Unrecognised tokenizer types have no safe boundaries, so they receive whole texts.
    """
    added_tokens = definition.get("added_tokens") or []
    contents = [token["content"].encode() for token in added_tokens]
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in added_tokens
    )
    is_word_start = np.zeros(256, bool)
    if spans_words or not (
        uses_byte_level_pretokenizer(definition) or _drops_whitespace(definition)
    ):
        return is_word_start, b""
    is_word_start[0x21:] = True
    # Whitespace followed by more whitespace or by a special token is split differently.
    is_word_start[[*_SPACE_LEAD_BYTES, *(content[0] for content in contents)]] = False
    return is_word_start, b".,".translate(None, b"".join(contents))


def _drops_whitespace(definition: dict) -> bool:
    normalizer = definition.get("normalizer")
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizer_steps)
        and first_pre_tokenizer == _WORD_SPLITTER
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
    )
