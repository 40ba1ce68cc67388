"""The ChatML template, with escaping to prevent special token injection.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Special
tokens begin with ``<|``, so escaping inserts a backslash between any ``<`` and ``|`` separated by
zero or more backslashes. The rest of the text is unchanged. Roles are percent-encoded.
"""

import re
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
AFTER_ROLE = AFTER_TURN = "\n"

_TURN_PATTERN = f"(?s){re.escape(TURN_START)}(.*?){AFTER_ROLE}(.*?){re.escape(TURN_END)}{AFTER_TURN}"


def escape_turn_texts(texts: pa.Array) -> pa.Array:
    """Escape sequences in the texts that could be mistaken for special tokens."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def role_line(role: str) -> str:
    """Return the percent-encoded role line that goes between ``TURN_START`` and the text."""
    return quote(role, safe=" ") + AFTER_ROLE


def unescape_turn_text(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_turn_texts``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(chatml: Column) -> Column:
    """Parse a ChatML string into the original ``role`` and ``text`` of each turn."""

    def decode_turn(role: Column, text: Column) -> Column:
        return F.struct(
            F.url_decode(role).alias("role"), unescape_turn_text(text).alias("text")
        )

    roles, texts = (
        F.regexp_extract_all(chatml, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(roles, texts, decode_turn)
