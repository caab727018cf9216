"""Locate and load tokenizer files for the `tokenizers` library."""

import os
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a local JSON file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    The file is only needed on the submitting machine. Truncation and padding are disabled.
    """
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace is only a delimiter, so words can be encoded independently."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample_text = " It's  a\tsmall,\n\nplain\vtest 1\f2 .\r"
    return encode(sample_text) == [
        token for word in sample_text.split() for token in encode(word)
    ]
