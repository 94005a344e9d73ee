"""Token ids of whole texts, by a tokenizer of the ``tokenizers`` library.

Running text repeats most of its words, and merging a word's pieces is what costs time. So each Arrow
batch is split at single spaces, every distinct piece is encoded once, and the ids are put together
again by index. The ids equal those of encoding the whole text: both kinds of tokenizer used here (byte
level with leading spaces, and word ends with white space dropped) never form a token across such a
space. Texts where a space meets other white space are encoded whole, since a run of white space can
be one token.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_RUN = "[ ][ \\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

#: Words that are encoded in one string.
_TOGETHER = 300
#: Strings that the tokenizer gets in one call. It returns some hundred bytes for every token.
_AT_ONCE = 64
#: Words whose ids an encoder keeps, some 60 bytes each.
_REMEMBERED = 1_000_000


def read_model(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def portions(batches: Iterable[pa.RecordBatch], column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in smaller batches of about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        bounds = np.flatnonzero(np.diff(ends // size, prepend=0, append=-1))
        for start, end in zip([0, *bounds], [*bounds, len(ends)]):
            if start < end:
                yield batch.slice(start, end - start)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def runs(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths lie one after the other."""
    return np.cumsum(lengths) - lengths


class Encoder:
    """Encodes Arrow arrays of texts and ends every document with ``end_id``.

    Meant to be broadcast: a Python worker then loads the tokenizer once, and the ids of up to
    ``_REMEMBERED`` words serve all its tasks.
    """

    def __init__(self, model: str, end_id: int):
        self.model = model
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.end_id = end_id
        # what separates words in one string and always becomes one id of its own
        for self.mark in ("\n", " \x01"):
            x, (ids, _) = self._encode(["x"])[0], self._encode(["x" + self.mark])
            if len(ids) == len(x) + 1:
                break
        else:
            raise ValueError("this tokenizer has no id that can separate words")
        self.mark_id = ids[-1]
        self.words, self.word_ids, self.word_lengths = pa.array([], pa.string()), ids[:0], np.empty(0, np.int64)

    def __reduce__(self):
        return type(self), (self.model, self.end_id)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, lengths = [np.empty(0, np.int32)], np.empty(len(texts), np.int64)
        for i in range(0, len(texts), _AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]
            lengths[i:i + _AT_ONCE] = [len(own) for own in ids]
            found.append(np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids))))
        return np.concatenate(found), lengths

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words that each follow a space, as far as possible from earlier batches."""
        place = pc.index_in(words, value_set=self.words)
        new = words.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.words) + np.arange(len(new))
        ids, lengths = self._encode_new_words(new)
        ids, lengths = np.concatenate([self.word_ids, ids]), np.concatenate([self.word_lengths, lengths])
        if len(lengths) <= _REMEMBERED:
            self.words, self.word_ids, self.word_lengths = pa.concat_arrays([self.words, new.cast(pa.string())]), ids, lengths
        return gather(ids, runs(lengths)[place], lengths[place]), lengths[place]

    def _encode_new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Many words to a string: a call per word costs more than its ids."""
        marked = pc.binary_join_element_wise(" ", words, self.mark, "")
        bounds = pa.array([*range(0, len(words), _TOGETHER), len(words)], pa.int32())
        ids, _ = self._encode(pc.binary_join(pa.ListArray.from_arrays(bounds, marked), "").to_pylist())
        ends = np.flatnonzero(ids == self.mark_id)
        return ids[ids != self.mark_id], np.diff(ends, prepend=-1) - 1

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces that each follow a space. A comma or full stop after a letter is a token of its own."""
        tailed = pc.match_substring_regex(pieces, "[A-Za-z][.,]$")
        cores = pc.if_else(tailed, pc.utf8_slice_codeunits(pieces, 0, -1), pieces).dictionary_encode()
        plain = pc.match_substring_regex(cores.dictionary, "^[^\\x{0}-\\x{20}]+$")
        rest = cores.dictionary.filter(pc.invert(plain)).to_pylist()
        plain = plain.to_numpy(zero_copy_only=False)
        (ids, lengths), (more, more_lengths) = (self._encode_words(cores.dictionary.filter(pa.array(plain))),
                                                self._encode([" " + x for x in rest] + [",", "."]))
        ids, lengths = np.concatenate([ids, more]), np.concatenate([lengths, more_lengths])
        place = np.empty(len(plain), np.int64)
        place[plain], place[~plain] = np.arange(plain.sum()), plain.sum() + np.arange(len(rest))
        comma = len(lengths) - 2
        tail = np.where(pc.ends_with(pieces, ",").to_numpy(zero_copy_only=False), comma, comma + 1)
        parts = np.stack([place[cores.indices.to_numpy()], np.where(tailed.to_numpy(zero_copy_only=False), tail, -1)], 1)
        sizes = np.where(parts >= 0, lengths[parts], 0).sum(1)
        order = parts[parts >= 0]
        return gather(ids, runs(lengths)[order], lengths[order]), sizes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _SPACE_RUN).to_numpy(zero_copy_only=False).astype(bool)
        pieces = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        flat = pieces.flatten().dictionary_encode()
        codes = flat.indices.to_numpy().astype(np.int64)
        counts = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = runs(counts)
        # distinct pieces after a space, then the first piece of each text, then texts encoded whole
        known, (ids, lengths) = len(flat.dictionary), self._encode_pieces(flat.dictionary)
        more, more_lengths = self._encode(flat.dictionary.take(flat.indices.take(pa.array(firsts))).to_pylist()
                                          + texts.filter(pa.array(whole)).to_pylist())
        ids, lengths = np.concatenate([ids, more]), np.concatenate([lengths, more_lengths])
        codes[firsts] = known + np.arange(len(firsts))

        per_text = np.ones(len(texts), np.int64)
        per_text[~whole] = counts
        order = np.empty(int(per_text.sum()), np.int64)
        is_whole = np.repeat(whole, per_text)
        order[~is_whole] = codes
        order[is_whole] = known + len(firsts) + np.arange(int(whole.sum()))
        lengths_in_order = lengths[order]
        found = gather(ids, runs(lengths)[order], lengths_in_order)
        sizes = np.add.reduceat(lengths_in_order, runs(per_text)) if len(texts) else per_text
        return np.insert(found, np.cumsum(sizes), self.end_id), sizes + 1
