"""Token ids of whole texts, encoded inside Spark tasks.

White space never joins two tokens in the vocabularies used here, so a batch is
cut at blanks and line ends, each distinct piece is encoded once, and the ids
are put together again in text order.  The result is the one that encoding the
whole text gives.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
_PIECES_PER_CALL = 20_000
_PIECES_KEPT = 400_000
_SLICE_BYTES = 4 << 20
#: Western European letters and then perhaps signs: nothing to compose, and one cut at most.
_WORD_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text: from ``path``, or from ``word_bpe_49k.json``
    in the folder that the environment variable TOKENIZER_DIR names.  It is of
    fixed size (a few MB) and travels to the tasks with their code."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


@functools.lru_cache(maxsize=2)
def _tokenizer(json_text: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(json_text)


@functools.lru_cache(maxsize=2)
def _letters(json_text: str) -> dict[int, str]:
    """How the vocabulary writes letters beyond ASCII."""
    split = _tokenizer(json_text).pre_tokenizer.pre_tokenize_str
    return {ord(letter): split(letter)[0][0] for letter in map(chr, range(0xDF, 0x100)) if letter.isalpha()}


@functools.lru_cache(maxsize=2)
def _known_pieces(json_text: str) -> dict[str, bytes]:
    """Ids of pieces met before by this Python process; emptied when full."""
    return {}


def _piece_ids(pieces: list[str], json_text: str) -> list[bytes]:
    known = _known_pieces(json_text)
    if len(known) > _PIECES_KEPT:
        known.clear()
    tokenizer = _tokenizer(json_text)
    model, letters = tokenizer.model, _letters(json_text)

    def part_ids(text: str) -> bytes:
        found = known.get(text)
        if found is None:
            coded = text if text.isascii() else text.translate(letters)
            found = known[text] = array("I", [t.id for t in model.tokenize(coded)]).tobytes()
        return found

    ids: list[bytes | None] = []
    for piece in pieces:
        found = _WORD_AND_SIGNS.fullmatch(piece)
        if found:
            word, signs = found.groups()
            ids.append(part_ids(word.lower()) + part_ids(signs) if signs else part_ids(word.lower()))
        else:
            ids.append(known.get(piece))
    rest = [at for at, one in enumerate(ids) if one is None]
    for at in range(0, len(rest), _PIECES_PER_CALL):
        part = rest[at:at + _PIECES_PER_CALL]
        coded = tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
        for i, one in zip(part, coded, strict=True):
            ids[i] = known[pieces[i]] = array("I", one.ids).tobytes()
    return ids


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


def encode(texts: pa.Array, json_text: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the batch in one array, and each text's number of ids.

    Every text ends with ``end_id``; a null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    found, first = [(np.zeros(0, np.uint32), np.zeros(0, np.int64))], 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, "right")))
        found.append(_encode_slice(texts.slice(first, last - first), json_text, end_id))
        first = last
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _encode_slice(texts: pa.Array, json_text: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = pieces.flatten().dictionary_encode()
    ids = _piece_ids(coded.dictionary.to_pylist(), json_text) + [array("I", [end_id]).tobytes()]
    flat = np.frombuffer(b"".join(ids), np.uint32)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // flat.itemsize
    starts = np.cumsum(sizes) - sizes

    bounds = np.asarray(pieces.offsets, dtype=np.int64)
    codes = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
                      bounds[1:] - bounds[0], len(ids) - 1)
    piece_ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    text_ends = piece_ends[bounds[1:] - bounds[0] + np.arange(1, len(texts) + 1)]
    return ragged_take(flat, starts[codes], sizes[codes]), np.diff(text_ends, prepend=0)
