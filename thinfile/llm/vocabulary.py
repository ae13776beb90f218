"""Load a byte-level BPE vocabulary in the tokenizers library's JSON format and pre-tokenize text."""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from thinfile.llm.batches import to_binary_array, to_list_array, flatten_bytes

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

# This byte never occurs in valid UTF-8, so it can prefix the ID of an added token in a pre-token.
ADDED_TOKEN_MARKER = b"\xff"

# Normalizer and pre-tokenizer config of a tokenizer that lowercases text and drops whitespace between words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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

# Latin, basic Cyrillic, dashes and quotes: already normalized, with stable casing and categories in all Unicode versions.
# Excludes the apostrophe used in contractions, two space characters, and the dotted I (two characters when lowercased).
PLAIN_WORD_PATTERN = (
    r"^[!-&(-~\x{A1}-\x{012F}\x{0131}-\x{02FF}\x{0400}-\x{0481}\x{2010}-\x{2027}]*$"
)


def byte_symbols() -> list[str]:
    """Return the byte-to-character mapping: printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """The data needed for BPE encoding and decoding. Its size depends on the vocabulary file, not the corpus."""

    tokens: list[str | None]  # indexed by token ID
    merges: np.ndarray  # (left ID, right ID, merged ID), indexed by merge rank
    byte_ids: (
        np.ndarray
    )  # token ID per byte: row 0 within a pre-token, row 1 at the end of one
    added: dict[str, int]
    steps: (
        str  # tokenizer JSON without the model: normalizer, pre-tokenizer and decoder
    )
    by_words: bool
    has_decoder: bool

    def splitter(self) -> Callable[[str], list[bytes]]:
        """Return a function that splits text into pre-tokens using this vocabulary's normalizer and pre-tokenizer.

        BPE merges apply only within a pre-token.
        """
        tokenizer = Tokenizer.from_str(self.steps)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        to_bytes = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
        added_regex = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})"
        )

        def pre_tokenize(text: str) -> list[bytes]:
            pre_tokens = []
            for position, part in enumerate(added_regex.split(text)):
                if position % 2:
                    pre_tokens.append(b"%b%d" % (ADDED_TOKEN_MARKER, self.added[part]))
                elif part:
                    splits = tokenizer.pre_tokenizer.pre_tokenize_str(normalize(part))
                    pre_tokens += [
                        token.translate(to_bytes).encode("latin-1")
                        for token, _ in splits
                        if token
                    ]
            return pre_tokens

        return pre_tokenize


def split_plain_words(words: pa.Array) -> pa.ListArray:
    """Pre-tokenize a batch of words that match `PLAIN_WORD_PATTERN`.

    Each word is split into runs of letters, single digits, and runs of other characters.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(words))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), "<u2")
    categories = "".join(
        unicodedata.category(chr(code))[0]
        for code in range(code_points.max(initial=0) + 1)
    )
    classes = np.frombuffer(re.sub("[^LN]", " ", categories).encode(), np.uint8)[
        code_points
    ]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[np.flatnonzero(data >> 6 != 0b10)] = (classes != np.roll(classes, 1)) | (
        classes == ord("N")
    )
    is_start[offsets] = True
    split_offsets = np.flatnonzero(is_start)
    return to_list_array(
        to_binary_array(data, split_offsets), split_offsets.searchsorted(offsets)
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary file, defaulting to `DEFAULT_VOCABULARY_FILE` in the TOKENIZER_DIR directory.

    Only the submitting machine needs the file. Unsupported options that would change token IDs raise a ValueError.
    """
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        ).read_bytes()
    )
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported += [
        flag for flag in flags if any(token[flag] for token in added_tokens)
    ]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or unsupported
    ):
        raise ValueError(
            f"Only plain byte-level BPE is supported; this is {model['type']} with {unsupported}"
        )

    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {token_id: token for token, token_id in (ids | added_ids).items()}
    merge_rank_by_id = np.full(max(id_to_token) + 1, -1)
    np.maximum.at(merge_rank_by_id, merges[:, 2], np.arange(len(merges)))
    if (merge_rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise ValueError("A merge is ranked before one that makes its parts")

    overrides = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
        "post_processor": None,
    }
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = config["pre_tokenizer"].get("pretokenizers")
    return Vocabulary(
        tokens=[id_to_token.get(token_id) for token_id in range(len(merge_rank_by_id))],
        merges=merges,
        byte_ids=np.array(
            [[ids[symbol + end] for symbol in byte_symbols()] for end in ("", suffix)],
            np.int32,
        ),
        added=added_ids,
        steps=json.dumps(config | overrides),
        by_words=normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_SPLITTERS,
        has_decoder=config["decoder"] is not None,
    )
