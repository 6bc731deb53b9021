"""Cuts text where a byte-level tokenizer always cuts it.

Its split pattern attaches one space to the word behind it, so a single space or
line feed between two non-blank characters always ends a pre-token. Pieces cut there
can be tokenized once per distinct piece instead of once per occurrence."""

from __future__ import annotations

import os
import re

_CUT = re.compile(r"(?<=\S)(?=[ ]\S)")
#: All white space but blanks and line feeds.
_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: `path`, or the 50k byte-level one in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces(text: str) -> list[str]:
    """Pieces that join up to the text again and tokenize independently."""
    if not text:
        return []
    single = len(text.split()) == text.count(" ") + text.count("\n") + 1
    if single and "\0" not in text and not any(c in text for c in _OTHER_SPACE):
        # All white space is a single blank or line feed: no run can reach over a cut.
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    return _CUT.split(text)
