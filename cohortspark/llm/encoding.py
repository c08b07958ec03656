"""Text encoding that produces the same token ids as the ``tokenizers`` library."""

import json
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
# The characters with Unicode's White_Space property.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The ByteLevel pre-tokenizer splits on this pattern, and also before the last character of any
# non-trailing whitespace run. Applying that split beforehand avoids a lookahead in the pattern,
# whose backtracking is slow and overflows on long runs.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
PENULTIMATE_SPACE_PATTERN = re.compile(
    f"[{WHITE_SPACE}](?=[{WHITE_SPACE}][^{WHITE_SPACE}])"
)
# Bytes that the ByteLevel pre-tokenizer maps to the character with the same code point.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_LATIN_PATTERN = re.compile("[^\x00-ɏ]")


class TextEncoder:
    """Encodes text with a ``tokenizers`` file, without adding special tokens or truncating.

    Plain byte-level BPE is delegated to ``tiktoken``, which produces the same ids much faster. The
    encoder falls back to ``tokenizers`` where the two could differ: for texts that contain an added
    token, or characters that the libraries' Unicode versions may categorize differently.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._fast = _as_tiktoken(self._tokenizer)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        if (
            self._fast
            and not any(map(text.__contains__, self._added))
            and _is_unicode_stable(text)
        ):
            ids = [
                self._fast.encode_to_numpy(part, disallowed_special=())
                for part in _parts(text)
            ]
            return np.concatenate(ids, dtype=TOKEN_ID_DTYPE)
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def _parts(text: str) -> list[str]:
    offsets = [
        0,
        *(match.end() for match in PENULTIMATE_SPACE_PATTERN.finditer(text)),
        len(text),
    ]
    return [text[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _as_tiktoken(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to ``tiktoken``, or return None unless merging by rank is provably equivalent."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        != (True, False)
        or any(model[option] for option in unsupported_options)
    ):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
    }
    merged = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    ids_ascending = all(
        vocab[first] < vocab[second] for first, second in zip(merged, merged[1:])
    )
    all_reachable = all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
    if (
        not (ids_ascending and all_reachable and char_to_byte.keys() <= vocab.keys())
        or model["ignore_merges"]
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged)
    }
    # Never emitted. With no special tokens, tiktoken's scan for them would stop at every character.
    placeholder_tokens = {"<|unused|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=placeholder_tokens,
    )


def _is_unicode_stable(text: str) -> bool:
    """Return whether Unicode versions since 3.2 agree on the text's letters, digits and spaces."""
    if text.isascii():
        return True
    for char in set(NON_LATIN_PATTERN.findall(text)):
        old_category = unicodedata.ucd_3_2_0.category(char)
        new_category = unicodedata.category(char)
        if (
            new_category == "Cn"
            or old_category[0] != new_category[0]
            and {old_category[0], new_category[0]} & set("LNZ")
        ):
            return False
    return True
