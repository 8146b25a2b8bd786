"""Reading byte-level BPE vocabularies from the JSON files of the tokenizers library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id mapping, merges in priority order, and special tokens, which are matched as whole strings."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special_tokens: dict[bytes, int]


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the default file in ``TOKENIZER_DIR``. The file is only read on the driver."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def read_vocabulary(path: str) -> Vocabulary:
    """Raises ``ValueError`` for a file whose settings would tokenize otherwise than plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # Tokenizer files store visible Latin-1 bytes as is and map the rest to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(escaped_bytes, 0x100))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        },
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        {token.encode(): token_id for token, token_id in special_tokens.items()},
    )
