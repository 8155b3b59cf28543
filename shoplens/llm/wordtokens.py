"""Whole-text encoding that tokenizes each distinct word once.

Tokenizers that drop white space and split words from punctuation give a word the
same ids wherever it stands.  Texts repeat their words, so encoding distinct words
and looking the rest up gives the ids of the whole text for a fraction of the work.
Texts where that may not hold - those that spell out a special token or use
combining marks, which can merge with their neighbours - are encoded as they are.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoplens.llm.texts import release_memory

MEMO_WORDS = 200_000
SLICE_BYTES = 4 << 20
SEPARATOR = "\x01"


class WordMemo:
    """Encodes Arrow arrays of texts word by word, remembering words; NULL counts as empty.

    Subclasses say which texts must be encoded whole, how texts split into words, and how
    words and whole texts are encoded.
    """

    whole_pattern = ""

    def __init__(self) -> None:
        self.memo: dict[str, bytes] = {}  # a word's ids, as 32-bit integers
        self.earlier: dict[str, bytes] = {}  # the memo before this one

    def split(self, texts: pa.Array) -> pa.Array:
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each word's ids begin (with the end of the last)."""
        raise NotImplementedError

    def encode_whole(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def _lookup(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words.

        A full memo becomes the earlier one, from which words move on when they are used
        again; so common words stay and rare ones are forgotten.
        """
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.earlier = {}, self.memo
        memo, earlier = self.memo, self.earlier
        new = []
        for word in words:
            if word not in memo:
                if word in earlier:
                    memo[word] = earlier.pop(word)
                else:
                    new.append(word)
        for at in range(0, len(new), 2000):
            some = new[at : at + 2000]
            ids, bounds = self.encode_words(some)
            data, bounds = ids.tobytes(), (4 * bounds).tolist()
            memo.update((word, data[a:b]) for word, a, b in zip(some, bounds, bounds[1:]))
        return [memo[w] for w in words]

    def shrink(self) -> None:
        """Forget rarely used words; called when a task ends, as the worker goes on to other work."""
        self.earlier = {}
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (with the end of the last)."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole_pattern).to_numpy(zero_copy_only=False)
        split = self.split(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts)
        words = split.flatten().dictionary_encode()
        pieces = self._lookup(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        begins = np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        ids = flat[np.repeat(begins[order] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        if not whole.any():
            return ids, bounds
        parts = [self.encode_whole(texts[i].as_py()) if whole[i] else ids[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


class WordEncoder(WordMemo):
    """For tokenizer files that drop white space and split words from punctuation."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole_pattern = "|".join([*special, r"\p{M}", SEPARATOR])
        self.mark = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids[0]

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encode_whole(f" {SEPARATOR} ".join(words))
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.concatenate([[0], marks - np.arange(len(marks)), [len(ids) - len(marks)]])

    def split(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"([\p{L}\p{N}])([!-/:-@\[-`{-~])", r"\1 \2")
        return pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
