"""Text encoding with the tokenizers library, using a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zonepulse.llm.arrays import as_binary, to_byte_buffer, as_lists

MAX_KNOWN_WORDS = 1 << 19
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = "It's 12.5%,  they said... Naïve café,\n\n\tnew line. 東京 ΟΔΟΣ. end "


class WordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, without special tokens, padding or truncation.

    Most tokenizers never merge across the start of whitespace, or between a letter and a following comma or period.
    Texts are split at these boundaries, and the token ids of up to ``MAX_KNOWN_WORDS`` words are cached.
    If a probe text shows that the tokenizer lacks this property, the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._marks_words = bool(suffix)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._by_word = (
            self._encode_words(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._ask([_PROBE_TEXT])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        if self._by_word:
            return self._encode_words(texts)
        ids = self._ask(texts.to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ask(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            _TOKEN_IDS_TYPE,
        )

    def _ask_as_one_text(self, words: list[str]) -> pa.Array:
        """Encode ``words`` as one string and split the ids at end-of-word tokens. Twice as fast as word by word."""
        ids = self._ask(["".join(words)]).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            as_lists(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._ask(words)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        can_concat = (
            pc.match_substring_regex(words, r"^ \p{Latin}+$").to_numpy(
                zero_copy_only=False
            )
            & self._marks_words
        )
        encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for subset, encode_fn in (
            (words.filter(~can_concat), self._ask),
            (words.filter(can_concat), self._ask_as_one_text),
        ):
            encoded_chunks += [
                encode_fn(subset[i : i + _WORDS_PER_CALL].to_pylist())
                for i in range(0, len(subset), _WORDS_PER_CALL)
            ]
        return pa.concat_arrays(encoded_chunks).take(
            np.argsort(np.argsort(can_concat, kind="stable"))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, as_binary(data, boundaries)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [
                self._ids,
                self._look_up(dict_encoded.dictionary[n_cached:].cast(pa.string())),
            ]
        )
        ids = ids_by_word.take(dict_encoded.indices[n_cached:])
        # Frequent words tend to appear early, so keep the oldest entries when the cache overflows.
        cache_size = (
            len(ids_by_word)
            if len(ids_by_word) <= MAX_KNOWN_WORDS
            else MAX_KNOWN_WORDS // 2
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:cache_size],
            ids_by_word[:cache_size],
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_boundary = np.append(
        after_non_space & is_space | after_letter & is_punctuation, True
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
