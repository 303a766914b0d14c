"""Column expressions shared by the operators: strict typing, JSON, text and cursors."""

from hostlake.functions.ints import strict_int64
from hostlake.functions.json import variant_int, variant_string, with_single_object, with_strings
from hostlake.functions.text import bytes_to_text, decode_message
from hostlake.functions.cursor import cursor_seq, cursor_sid

__all__ = [
    "strict_int64",
    "with_single_object",
    "with_strings",
    "variant_int",
    "variant_string",
    "bytes_to_text",
    "decode_message",
    "cursor_seq",
    "cursor_sid",
]
