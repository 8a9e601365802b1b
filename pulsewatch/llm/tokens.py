"""Whole texts to token ids with a `tokenizers` vocabulary, in Python workers."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

#: A run of blanks and line ends, and what follows it up to the next one.
_RUNS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: Strings in which several white-space characters may be one token.
_WIDE_SPACE = ("  ", " \n", "\n\n\n", "\n\n ")
#: Runs that a worker remembers, about 150 bytes each, before it forgets those not met lately.
_REMEMBERED = 600_000
#: Texts that are cut into runs at a time.
_CUT_AT_ONCE = 50
#: Marks the key of a run that is not one blank and a word; no remembered run holds this character.
_AS_IT_IS = "\r"


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary `name` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The file's content, which jobs send to their workers (its size does not follow the data)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ByteLevelEncoder:
    """Ids of whole texts, as the tokenizer gives them, as little-endian unsigned 32-bit bytes.

    A byte-level vocabulary never joins a character with white space behind it, so
    a text's ids are those of its runs of white space and word, one after another.
    Runs repeat, and are looked up instead of encoded again. Texts with white space
    other than blanks and line ends, or with the string of a special token (which
    gets that token's id), are encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import numpy as np
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        pieces = self._tokenizer.get_vocab()
        #: Bytes of each id: a byte-level vocabulary writes one character for each byte.
        self._width = np.zeros(max(pieces.values()) + 1, np.int64)
        self._width[list(pieces.values())] = [len(p) for p in pieces]
        #: True for ids that begin with a blank.
        self.after_blank = np.zeros(len(self._width), bool)
        self.after_blank[[i for p, i in pieces.items() if p.startswith("\u0120")]] = True
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _ids(self, text: str):
        import numpy as np

        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keys(self, text: str) -> list[str] | None:
        """The runs of a text, each without its blank if it has just one; None if it can't be cut."""
        if _OTHER_SPACE.search(text) or any(s in text for s in self._special):
            return None
        if text.endswith((" ", "\n\n")) or any(s in text for s in _WIDE_SPACE):
            return [_AS_IT_IS + run for run in _RUNS.findall(text)]
        keys = text.replace("\n", " \n").split(" ")
        if keys[0]:
            keys[0] = _AS_IT_IS + keys[0]
        return keys

    def _learn(self, keys: set[str]) -> None:
        """Encode runs not seen before: those that begin with white space and end in a word at one go."""
        import numpy as np

        known, older = self._known, self._older
        met = keys & older.keys()
        known.update((key, older[key]) for key in met)
        joined, runs = [], []
        for key in keys - met:
            run = key[1:] if key[0] == _AS_IT_IS else key if key[0] == "\n" else " " + key
            if run[0] in " \n" and run[-1] not in " \n":
                joined.append(key)
                runs.append(run)
            else:
                known[key] = self._ids(run).tobytes()
        if joined:
            ids = self._ids("".join(runs))
            ends = np.cumsum([len(r.encode()) for r in runs])
            stops = (4 * (np.searchsorted(np.cumsum(self._width[ids]), ends) + 1)).tolist()
            content = ids.tobytes()
            known.update((k, content[a:b]) for k, a, b in zip(joined, [0, *stops], stops))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Few texts at a time are cut into runs, which take many times a text's memory."""
        return [ids for k in range(0, len(texts), _CUT_AT_ONCE) for ids in self._encode(texts[k : k + _CUT_AT_ONCE])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._keys(text) for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known, self._older = {"": b""}, self._known
        self._learn(set().union(*(keys for keys in cut if keys)).difference(self._known))
        look_up = self._known.__getitem__
        return [
            self._ids(text).tobytes() if keys is None else b"".join(map(look_up, keys)) for text, keys in zip(texts, cut)
        ]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ByteLevelEncoder:
    """One encoder for each worker process, which keeps what it remembers from task to task."""
    return ByteLevelEncoder(vocabulary)


def with_first_merges(vocabulary: str, merges: int) -> str:
    """The vocabulary cut down to single bytes and its first merges, which make up all longer pieces."""
    content = json.loads(vocabulary)
    model = content["model"]
    model["merges"] = model["merges"][:merges]
    model["vocab"] = {piece: i for piece, i in model["vocab"].items() if i < 256 + merges}
    return json.dumps(content | {"added_tokens": []})
