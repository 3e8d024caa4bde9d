"""Column expressions shared by the jobs."""

from editstream.functions.addresses import is_ip_address
from editstream.functions.edit_line import EDIT_LINE_PATTERN, edit_line_groups, size_value, with_edit_line_groups
from editstream.functions.envelope import ERROR_STATUSES, KNOWN_ENVELOPE_KEYS, STATUSES
from editstream.functions.flags import edit_flags
from editstream.functions.render import count_line, edit_text_line
from editstream.functions.text import decode_utf8, encode_utf8

__all__ = [
    "EDIT_LINE_PATTERN",
    "KNOWN_ENVELOPE_KEYS",
    "count_line",
    "decode_utf8",
    "edit_flags",
    "edit_line_groups",
    "with_edit_line_groups",
    "size_value",
    "edit_text_line",
    "encode_utf8",
    "ERROR_STATUSES",
    "STATUSES",
    "is_ip_address",
]
