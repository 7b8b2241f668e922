"""CSV dialect used for every feed file and export.

RFC 4180 quoting (a doubled quote escapes a quote), a header line, and no
whitespace trimming. NULL is written as an empty field and the empty string as
``""``; reading keeps that distinction by treating only unquoted empty fields as
NULL.
"""

# Read as NULL only what no writer emits as a value: unquoted empty fields are
# mapped to this marker by the parser and then to NULL.
_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
