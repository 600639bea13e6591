"""Column expressions for text: tokens, lines, words, full-width folding.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one run of ASCII white space: space, tab, LF, VT, FF, CR.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Java regex for one line break: CRLF, CR or LF.
LINE_BREAK = "\\r\\n|\\r|\\n"
# Characters stripped by ASCII-space trimming.
ASCII_SPACE_CHARS = " \t\n\u000b\f\r"

# Full-width digits and Latin letters (U+FF10-FF19, U+FF21-FF3A, U+FF41-FF5A)
# and the ASCII characters they fold to (letters folded to lower case).
FULLWIDTH_CHARS = (
    "".join(chr(c) for c in range(0xFF10, 0xFF1A))
    + "".join(chr(c) for c in range(0xFF21, 0xFF3B))
    + "".join(chr(c) for c in range(0xFF41, 0xFF5B))
)
FULLWIDTH_ASCII = "0123456789" + "abcdefghijklmnopqrstuvwxyz" * 2

# SQL text of the tokenizer: lower case, split at ASCII white-space runs, drop
# empty pieces; a null text has no tokens. Used by the saved model pipelines.
TOKENS_SQL = (
    "filter(split(lower(coalesce({c}, '')), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'), t -> t != '')"
)


def tokens(text: Column | str, keep_empty: bool = False) -> Column:
    """Lower-cased tokens split at runs of ASCII white space; empty pieces dropped, null gives [].

    With ``keep_empty`` the text is split at every single white-space
    character instead, keeping leading and inner empty tokens but dropping
    trailing ones (the classic Java ``split`` rule, under which "" gives [""]).
    """
    c = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(c, F.lit("")))
    if not keep_empty:
        return F.filter(F.split(lowered, ASCII_SPACE_RUN), lambda t: t != "")
    parts = F.split(lowered, "[ \\t\\n\\x0B\\f\\r]")
    last = F.aggregate(
        F.transform(parts, lambda t, i: F.when(t != "", i + 1).otherwise(F.lit(0))), F.lit(0), lambda a, x: F.greatest(a, x)
    )
    kept = F.when(last > 0, F.slice(parts, 1, last)).otherwise(F.array().cast("array<string>"))
    return F.when(c.isNull(), F.array().cast("array<string>")).when(lowered == "", F.array(F.lit(""))).otherwise(kept)


def lines(text: Column | str) -> Column:
    """Pieces of a text between LF, CRLF or CR.

    A final empty piece after a trailing break is not a line; an empty text is
    one empty line; a null text is null.
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(c, LINE_BREAK)
    return F.when(c.rlike("[\\r\\n]\\z"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def space_words(line: Column | str) -> Column:
    """Pieces of a line between single U+0020 spaces, empty pieces dropped."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(c, " "), lambda w: w != "")


def text_words(text: Column | str) -> Column:
    """Words of a whole text: split into lines, then at single spaces; empties dropped."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, "\\r\\n|\\r|\\n| "), lambda w: w != "")


def fold_text(text: Column | str) -> Column:
    """Lower-case a text and map full-width digits and Latin letters to ASCII."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.lower(c), FULLWIDTH_CHARS, FULLWIDTH_ASCII)


def trim_ascii(c: Column) -> Column:
    """Trim leading and trailing ASCII white space (space, tab, LF, VT, FF, CR)."""
    return F.regexp_replace(c, "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$", "")
