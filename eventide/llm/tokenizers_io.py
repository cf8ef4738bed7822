"""Fast exact use of a tokenizer from the tokenizers library inside tasks.

Tokenizers that split text before merging never join a word with the space or
line break in front of the next one. A text can therefore be cut before runs of
spaces and line breaks and the parts encoded on their own. Words repeat, so
their ids are remembered; a text that cannot be cut this way is encoded whole.
"""

from __future__ import annotations

import os
import posixpath
import threading
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Remembered words per Python worker; about 200 bytes each. Beyond FREE_WORDS
# only words that come again are kept; a byte for each of MET_SLOTS hashes tells them.
MEMO_WORDS = 1_400_000
FREE_WORDS = 800_000
MET_SLOTS = 1 << 23
IDLE_SECONDS = 2.0
# New words in one call of the tokenizer.
_JOINT_WORDS = 100

# ASCII marks that never belong to the word before them; an apostrophe may.
_END_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Send the tokenizer file's text (a few MB) to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _solid(char: str) -> bool:
    """A letter, digit, mark of punctuation or symbol: never white space and
    never joined to a space before it."""
    return char.isalnum() or unicodedata.category(char)[0] in "LNPS"


class WordEncoder:
    """Encodes texts by their words; ``of_ids`` makes the remembered value of
    one part, such as its ids as bytes or their number."""

    def __init__(self, definition: str, of_ids):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in added.values()]
        # A token that is read anywhere and takes nothing from the text around it.
        plain = (i for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized))
        self.between = next(plain, None)
        self.of_ids = of_ids
        self.memo: dict[str, object] = {}
        self.met = bytearray(MET_SLOTS)

    def whole(self, text: str):
        return self.of_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def values_of(self, words: list[str]) -> list:
        """Values of words that hold no special string, each as if encoded on
        its own. Many are encoded at a time, with a special token after each."""
        encode = lambda texts: [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if words and self.between is not None:
            token = self.tokenizer.id_to_token(self.between)
            joint = encode([token.join(words[i : i + _JOINT_WORDS]) + token for i in range(0, len(words), _JOINT_WORDS)])
            ids = np.concatenate([np.array(x, "<u4") for x in joint])
            ends = np.flatnonzero(ids == self.between).tolist()
            if len(ends) == len(words):
                return [self.of_ids(ids[a:b]) for a, b in zip([0, *(e + 1 for e in ends)], ends)]
        return [self.of_ids(x) for x in encode(words)]

    def learn(self, parts: list[str]) -> dict[str, object]:
        """Values of new parts, without those that must not stand alone. Marks
        that end a word are split from it, so each word is encoded once."""
        memo, todo, ends = self.memo, {}, {}
        for part in parts:
            word = part.lstrip(" \n")
            # Only the start or end of a text leaves a part without a word.
            if not word or word.isalnum():
                todo[part] = None
            elif _solid(word[0]) and _solid(word[-1]):
                stem = part.rstrip(_END_MARKS)
                # Lower-casing may end a letter in a combining mark, which joins the marks after it.
                if len(stem) < len(part) and stem[-1:].lower()[-1:].isalnum():
                    ends[part] = stem, part[len(stem):]
                else:
                    todo[part] = None
        todo.update((x, None) for pair in ends.values() for x in pair if x not in memo)
        found = dict(zip(todo, self.values_of(list(todo))))
        value = lambda x: found[x] if x in found else memo[x]
        found.update([(part, value(stem) + value(marks)) for part, (stem, marks) in ends.items()])
        return found

    def remember(self, new: dict[str, object]) -> None:
        """Keep values of new words, later only of words met before, until the
        memory is full."""
        if len(self.memo) + len(new) <= FREE_WORDS:
            self.memo.update(new)
            return
        if len(self.memo) + len(new) > MEMO_WORDS:
            return
        met, last = self.met, MET_SLOTS - 1
        for word, value in new.items():
            slot = hash(word) & last
            if met[slot]:
                self.memo[word] = value
            else:
                met[slot] = 1

    def encode(self, texts: list[str], join) -> list:
        """``join`` of the values of each text's parts: what stands between the
        starts of its runs of spaces and line breaks."""
        cut = ["" if "\0" in t or any(x in t for x in self.special) else t for t in texts]
        column = pa.array(cut, pa.large_string())
        for found, put in ((" ", "\0 "), ("\n", "\0\n"), (" \0", " "), ("\n\0", "\n")):
            column = pc.replace_substring(column, found, put)
        parts = pc.split_pattern(column, "\0")
        coded = parts.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        words = pc.binary_join(different, pa.scalar("\0", pa.large_string()))[0].as_py().split("\0")
        values = list(map(self.memo.get, words))
        gaps = [i for i, value in enumerate(values) if value is None]
        new = self.learn([words[i] for i in gaps])
        self.remember(new)
        for i in gaps:
            values[i] = new.get(words[i])
        known = np.array(values, object)
        codes, ends = np.asarray(coded.indices), np.cumsum(pc.list_value_length(parts)).tolist()
        out = []
        for text, kept, a, b in zip(texts, cut, [0, *ends], ends):
            found = known[codes[a:b]].tolist()
            alone = len(kept) == len(text) and None not in found
            out.append(join(found if alone else [self.whole(text)]))
        return out


_kept: dict[tuple, WordEncoder] = {}
_idle: list[threading.Timer] = []
_lock = threading.Lock()


@contextmanager
def word_encoder(definition: str, of_ids) -> Iterator[WordEncoder]:
    """The encoder of this Python worker, with the words of its earlier tasks.
    A worker that does other work for IDLE_SECONDS gives their memory back.
    What Arrow set aside for cutting texts goes back after every task: only the
    thread that used it can free it, and the worker may never encode again."""
    with _lock:
        for timer in _idle:
            timer.cancel()
        _idle.clear()
        encoder = _kept.pop((definition, of_ids), None)
        _kept.clear()
    encoder = encoder or WordEncoder(definition, of_ids)
    try:
        yield encoder
    finally:
        pa.default_memory_pool().release_unused()
        with _lock:
            _kept[definition, of_ids] = encoder
            timer = threading.Timer(IDLE_SECONDS, _kept.clear)
            timer.daemon = True
            timer.start()
            _idle.append(timer)


def ids_as_bytes(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()
