"""Batch text encoding with the `tokenizers` library, tokenizing each distinct word only once."""

import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.words import IS_UPPER, NOT_SPACE, iter_text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for the per-worker token id cache (about 30 MB): number of words and bytes per word.
_REMEMBERED_WORDS = 700_000
_MAX_CACHED_CHUNK_BYTES = 32

# Uncached words are encoded in batches of this size, separated by a reserved delimiter token.
_WORDS_PER_CALL = 256
_DELIMITER = "\uffff"

_IS_ASCII_LETTER = IS_UPPER | np.roll(IS_UPPER, 32)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))

# Fall back to whole-text encoding if a tokenizer encodes this text differently word by word.
_PROBE_TEXT = (
    "It's  a probe,\n\n\tfor 12 345 wörds\u00a0 of Σ text . \r\n'Tis 中文 done!  "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after each word and before trailing punctuation; return chunks and per-text offsets."""
    content, offsets = arrays.unpack_binary(texts)
    in_word = NOT_SPACE.take(content)
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    # A tokenizer may treat a control character, or a character from a block containing Unicode
    # spaces, as whitespace attached to the next token, so do not split after one.
    last, second_last, third_last = (
        content.take(word_ends - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[word_ends] = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(content))
    is_boundary[punct_positions] = _IS_ASCII_LETTER.take(content[punct_positions - 1])
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.pack_binary(content, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


def _load_tokenizer(path: str) -> Tokenizer:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_ID_DTYPE)


class Encoder:
    """Caching encoder whose ids match whole-text tokenization without added special tokens."""

    def __init__(self, path: str) -> None:
        self._path = path
        self._dividing = _load_tokenizer(path)
        self._dividing.add_special_tokens([AddedToken(_DELIMITER, normalized=False)])
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        probe_ids, _ = arrays.unpack_binary(
            self._together(_split_into_chunks(pa.array([_PROBE_TEXT]))[0]),
            TOKEN_ID_DTYPE,
        )
        self._by_words = np.array_equal(probe_ids, _ids(self._dividing, _PROBE_TEXT))

    @cached_property
    def _plain(self) -> Tokenizer:
        return _load_tokenizer(self._path)

    def _singly(self, texts: pa.Array) -> pa.Array:
        """Encode each text separately and return the token ids as a binary column."""
        decoded = texts.cast(pa.string()).fill_null("").to_pylist()
        return pa.array(
            [_ids(self._plain, text).tobytes() for text in decoded], pa.binary()
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """Like `_singly`, but in one tokenizer call. Safe because tokens never span an added token."""
        delimited, _ = arrays.unpack_binary(
            pc.binary_join_element_wise(words, b"", _DELIMITER.encode())
        )
        text = delimited.tobytes().decode()
        if text.count(_DELIMITER) > len(words):
            return self._singly(words)
        ids = _ids(self._dividing, text)
        is_delimiter = ids == self._dividing.token_to_id(_DELIMITER)
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return arrays.pack_binary(ids[~is_delimiter], np.append(0, ends))

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Like `_singly` for distinct words, but encode only the cache misses."""
        word_indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        cached_ids = self._known["ids"].filter(word_indices.is_valid())
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        id_batches = [
            self._together(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        new_ids = pa.chunked_array(id_batches, pa.binary()).combine_chunks()

        if len(self._known) + len(new_words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known.slice(0, _REMEMBERED_WORDS * 2 // 3)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _MAX_CACHED_CHUNK_BYTES
        )
        new_entries = pa.table({"word": new_words, "ids": new_ids}).filter(is_cacheable)
        if len(new_entries):
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_miss))))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets, chunking a long text at word boundaries."""
        id_chunks = []
        offsets = np.zeros(len(texts) + 1, np.int64)
        for chunk in iter_text_chunks(texts, rb"(?<=[!-~])\s"):
            words, word_offsets = _split_into_chunks(chunk)
            dict_encoded = words.dictionary_encode()
            ids_per_word = self._remembered(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids, id_offsets = arrays.unpack_binary(ids_per_word, TOKEN_ID_DTYPE)
            id_chunks.append(ids)
            offsets += id_offsets[word_offsets]
        return np.concatenate(id_chunks), offsets

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text offsets."""
        if self._by_words:
            ids, offsets = self._word_by_word(texts)
        else:
            ids, offsets = arrays.unpack_binary(self._singly(texts), TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this worker's cached encoder. The tokenizer file must be at `path` on every executor."""
    return Encoder(path)
