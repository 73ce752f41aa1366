"""Batch text tokenization with the Hugging Face `tokenizers` library."""

import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbside.llm.arrays import from_lists, run_sums, to_lists
from curbside.llm.texts import chunks, release_memory, split_words

CACHE_BYTES = 64 * 2**20
# The library uses about 100 bytes per token, so encode in small chunks to bound memory.
_ENCODE_CHUNK_BYTES = 2**18
_PROBE_TEXT = "It's  a\nPROBE,\t1 2 \u0301e ' s. Of-Three?!\r\n"
_IS_LETTER, _IS_CAPITAL, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_letters, string.ascii_uppercase, string.punctuation)
)


class Encoder:
    """Encodes texts without adding special tokens. Null texts are treated as empty.

    Some tokenizers ignore case and whitespace, and encode each word independently with an
    end-of-word suffix on its last token. For those, token ids are cached per word, which is
    several times faster and produces the same ids.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        end_ids = [
            token_id
            for token, token_id in vocab.items()
            if token.endswith(suffix or "")
        ]
        self._ends_word[end_ids] = True
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._simplify = partial(
            _normalise_texts, special=[token.content.encode() for token in added]
        )
        probe = pa.array([_PROBE_TEXT])
        by_text, by_word = map(
            self._encode_each, (probe, split_words(self._simplify(probe))[0])
        )
        self._words_stand_alone = (
            bool(suffix) and by_text.flatten() == by_word.flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = texts.fill_null("").cast(pa.string())
        if not self._words_stand_alone:
            return from_lists(self._encode_each(texts))

        word_chunks = (
            split_words(self._simplify(texts[rows])) for rows in chunks(texts)
        )
        dict_chunks = [
            (words.dictionary_encode(), counts) for words, counts in word_chunks
        ]
        cache_indices = self._learn([words.dictionary for words, _ in dict_chunks])
        release_memory()
        ids, lengths = [], []
        for (words, word_counts), chunk_cache_indices in zip(
            dict_chunks, cache_indices
        ):
            chunk_ids, counts = from_lists(
                self._ids.take(chunk_cache_indices).take(words.indices)
            )
            ids.append(chunk_ids)
            lengths.append(run_sums(counts, word_counts))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, word_lists: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache any uncached words, and return each word's cache index."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget_words()
        batch = pc.dictionary_encode(pa.concat_arrays(word_lists))
        # Build the hash table on the batch, which is much smaller, and probe it with the cache.
        batch_indices = pc.index_in(self._words, batch.dictionary)
        indices = np.full(len(batch.dictionary), -1, np.int32)
        indices[batch_indices.drop_null()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        new_words = batch.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, *self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return np.split(
            indices[batch.indices], np.cumsum([len(words) for words in word_lists])[:-1]
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each word, one chunk at a time.

        Alphabetic words are encoded as one text and split at the end-of-word tokens, which halves
        the cost.
        """
        for rows in chunks(words, _ENCODE_CHUNK_BYTES):
            is_alpha = pc.utf8_is_alpha(words[rows]).to_numpy(zero_copy_only=False)
            joined = " ".join(words[rows].filter(is_alpha).to_pylist())
            ids, _ = from_lists(self._encode_each(pa.array([joined])))
            counts = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            if len(counts) != is_alpha.sum():
                yield self._encode_each(words[rows])
                continue
            parts = [
                self._encode_each(words[rows].filter(~is_alpha)),
                to_lists(ids, counts),
            ]
            yield pa.concat_arrays(parts).take(
                np.argsort(np.argsort(is_alpha, kind="stable"))
            )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for rows in chunks(texts, _ENCODE_CHUNK_BYTES):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            parts.append(to_lists(flat_ids, np.fromiter(map(len, ids), np.int64)))
        return pa.concat_arrays(parts)


def _normalise_texts(texts: pa.StringArray, special: list[bytes]) -> pa.StringArray:
    """Lowercase texts and insert a space between a letter and any punctuation that follows it.

    This reduces the number of distinct words. Only ASCII is modified, excluding uppercase letters
    that could precede a combining mark. If any text contains a `special` token, the whole batch is
    returned unchanged.
    """
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].copy()
    if any(token in data.tobytes() for token in special):
        return texts
    offsets = offsets - offsets[0]
    upper_indices = np.flatnonzero(_IS_CAPITAL[data[:-1]])
    data[upper_indices[data[upper_indices + 1] < 128]] += ord("a") - ord("A")
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    space_indices = punct_indices[_IS_LETTER[data[punct_indices - 1]]]
    offsets += np.searchsorted(space_indices, offsets)
    buffers = map(pa.py_buffer, (offsets, np.insert(data, space_indices, ord(" "))))
    return pa.StringArray.from_buffers(len(texts), *buffers)
