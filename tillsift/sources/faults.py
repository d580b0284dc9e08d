"""Error codes for rejected CSV files, with messages that explain how to fix each error."""

from tillsift.functions import csv_text
from tillsift.schema import REQUIRED_COLUMNS

EMPTY = "empty"
ENCODING = "encoding"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
NOT_NUMERIC = "not_numeric"

ERROR_MESSAGES = {
    EMPTY: "The file has no data lines; export it again",
    ENCODING: "The file is not valid UTF-8; save it as UTF-8",
    MALFORMED: "A line has more fields than the header; quote text that contains commas",
    MISSING_COLUMNS: f"A required column is absent; name them {', '.join(REQUIRED_COLUMNS)}",
    NOT_NUMERIC: "An amount is not a number; write it in digits or leave it empty",
}

# Maps each file-level error caused by a specific line to its line-level error code.
LINE_ERROR_CODES = {
    ENCODING: csv_text.ENCODING,
    MALFORMED: csv_text.EXTRA_FIELDS,
    NOT_NUMERIC: csv_text.NOT_NUMERIC,
}
