"""Load a byte-level BPE tokenizer file into lookup arrays for encoding and decoding."""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from modelyard.llm.pair_index import Merges
from modelyard.plans.sizing import TooLargeError

MAX_DEFINITION_BYTES = 64 * 2**20

# Byte-level tokenizers map printable bytes to themselves and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHER_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
BYTE_OF_CHARACTER = {0x100 + index: byte for index, byte in enumerate(OTHER_BYTES)}

LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer_definition(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file. Raises ValueError if it uses features ``Vocabulary`` does not support."""
    return spark.sparkContext.broadcast(_read_definition(Path(tokenizer_path)))


def vocabulary_size(tokenizer_path: str) -> int:
    return load_vocabulary(_read_definition(Path(tokenizer_path))).size


def _read_definition(path: Path) -> str:
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise TooLargeError(f"{path} has more than {MAX_DEFINITION_BYTES:,} bytes")
    definition = path.read_text(encoding="utf-8")
    if unsupported := _unsupported_features(json.loads(definition)):
        raise ValueError(
            f"{path} needs {', '.join(unsupported)}, which this encoder does not offer"
        )
    return definition


def _unsupported_features(definition: dict) -> list[str]:
    model = definition["model"]
    pre_tokenizer_json = json.dumps(definition["pre_tokenizer"])
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    feature_checks = {
        "a model other than BPE": model["type"] != "BPE",
        "an alphabet other than bytes": '"ByteLevel"' not in pre_tokenizer_json,
        "an added prefix space": '"add_prefix_space": true' in pre_tokenizer_json,
        "a decoder other than ByteLevel": definition["decoder"]
        and definition["decoder"]["type"] != "ByteLevel",
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            option: any(token[option] for token in definition["added_tokens"])
            for option in token_options
        },
    }
    return [feature for feature, is_required in feature_checks.items() if is_required]


def _token_to_bytes(spelling: str) -> bytes:
    """Convert a token to its raw bytes. Added tokens outside the byte-level alphabet fall back to UTF-8."""
    try:
        return spelling.translate(BYTE_OF_CHARACTER).encode("latin-1")
    except UnicodeEncodeError:
        return spelling.encode()


class Vocabulary:
    """Tokens, merges and pre-tokenisation rules. Truncation, padding and post-processing settings are ignored."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        self.added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.added).items()
        }
        self.size = max(id_to_token) + 1

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            self.size,
        )

        alphabet = [
            chr(0x100 + OTHER_BYTES.index(byte) if byte in OTHER_BYTES else byte)
            for byte in range(256)
        ]
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        # Without a decoder, decoding returns the raw token strings separated by spaces.
        self.separator = b"" if definition["decoder"] else b" "
        decode = _token_to_bytes if definition["decoder"] else str.encode
        decoded = [
            decode(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(self.size + 1)
        ]
        self.shown = pa.array(decoded, pa.large_binary())

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(definition | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def words_of(self, text: str) -> list[bytes]:
        """Normalise text and split it into words. Added tokens are prefixed with 0xFF, which never occurs in UTF-8."""
        words = []
        for index, part in enumerate(self._added_pattern.split(text)):
            if index % 2:
                words.append(b"\xff" + part.encode())
            else:
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._split(self._normalize(part))
                ]
        return words

    def added_ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's token ID if it is an added token, otherwise -1."""
        prefixed_tokens = pa.array(
            [b"\xff" + token.encode() for token in self.added], words.type
        )
        return np.array([*self.added.values(), -1])[
            pc.index_in(words, prefixed_tokens).fill_null(-1).to_numpy()
        ]


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Parse a tokenizer definition, caching the result per worker."""
    return Vocabulary(json.loads(definition))
