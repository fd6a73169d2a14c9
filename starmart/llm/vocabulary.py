"""Load public tokenizer files and apply their BPE merge rules."""

import base64
import json
import os
from dataclasses import dataclass
from itertools import pairwise, repeat
from pathlib import Path

# Default split pattern for byte-level tokenizers that do not define their own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for tokenizers that drop whitespace and use an end-of-word suffix instead.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# In token strings these bytes map to themselves; the rest map to code points from U+0100 in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(_NON_PRINTABLE_BYTES, start=0x100)
}

_NFC_NORMALIZER = {"type": "NFC"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_NO_MERGE = 1 << 29


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def read_tiktoken_tokens(path: Path | str) -> list[bytes]:
    """Read the tokens of a `.tiktoken` rank file as byte strings."""
    lines = Path(path).read_bytes().splitlines()
    return [
        token for line in lines if line and (token := base64.b64decode(line.split()[0]))
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Token lists are indexed by token id, `products` by merge rank."""

    spellings: list[str]
    contents: list[bytes]
    specials: dict[str, int]
    ranks: dict[tuple[int, int], int]
    products: list[int]
    byte_ids: list[int]
    last_byte_ids: list[int]
    word_end: str
    pattern: str
    composes: bool
    lowers: bool
    decodes_bytes: bool

    @classmethod
    def read(cls, path: Path | str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, raising `ValueError` for unsupported options."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pattern = _pattern(config)
        normalizers = _get_normalizers(config)
        _check_supported(config, pattern, normalizers)
        word_suffix = model.get("end_of_word_suffix") or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | special_tokens
        token_strings = sorted(ids, key=ids.get)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        return cls(
            spellings=token_strings,
            contents=[
                (
                    s.encode()
                    if s in special_tokens
                    else bytes(map(_CHAR_TO_BYTE.get, s.removesuffix(word_suffix)))
                )
                for s in token_strings
            ],
            specials=special_tokens,
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            products=[ids[left + right] for left, right in merges],
            byte_ids=[ids[char] for char in alphabet],
            last_byte_ids=[ids[char + word_suffix] for char in alphabet],
            word_end=word_suffix,
            pattern=pattern,
            composes=_NFC_NORMALIZER in normalizers,
            lowers=_LOWERCASE_NORMALIZER in normalizers,
            decodes_bytes=config["decoder"] is not None,
        )

    def merge(self, data: bytes, ends_word: bool = True) -> list[int]:
        """Tokenize a short, non-empty byte string by merging pairs by rank, leftmost first."""
        ids = [self.byte_ids[byte] for byte in data]
        if ends_word:
            ids[-1] = self.last_byte_ids[data[-1]]
        get_rank = self.ranks.get
        merged_ids = self.products
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            del ranks[index], ids[index]
            ids[index] = token = merged_ids[min_rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token, ids[index + 1]), _NO_MERGE)
        return ids


def _get_normalizers(config: dict) -> list[dict]:
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _pattern(config: dict) -> str | None:
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    return None


def _check_supported(
    config: dict, pattern: str | None, normalizers: list[dict]
) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    # Collapsing whitespace is a no-op when the split pattern drops it anyway.
    allowed_normalizers = (
        [_NFC_NORMALIZER, _WHITESPACE_NORMALIZER, _LOWERCASE_NORMALIZER]
        if pattern == WORD_PATTERN
        else [_NFC_NORMALIZER, _LOWERCASE_NORMALIZER]
    )
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model["type"] == "BPE" and not any(map(model.get, model_options)),
        "pre-tokenizer": pattern in (BYTE_LEVEL_PATTERN, WORD_PATTERN),
        "normalizer": normalizers
        == [step for step in allowed_normalizers if step in normalizers],
        "added tokens": not any(
            token[option] for token in added_tokens for option in token_options
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        name for name, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer: {', '.join(unsupported)}")
