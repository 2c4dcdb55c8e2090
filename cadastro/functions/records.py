"""Column expressions that turn raw candidate-file records into fields.

The candidate files use a semicolon-separated dialect with three quirks
that Spark's CSV reader cannot express at once: a field that *starts* with
a double quote is quoted (``;`` and line breaks inside are literal and
``""`` is one quote), a backslash anywhere escapes the next character, and
spaces at the start of a field are skipped.  The whole dialect is handled
here with JVM regular expressions, so parsing stays inside Spark's
generated code and never round-trips through Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character set of the raw files.
RAW_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class Dialect:
    """How a file writes its records: one ASCII character each for separator and quote, and its charset."""

    separator: str = ";"
    quote: str = '"'
    charset: str = RAW_CHARSET

    def pattern(self, template: str) -> str:
        """A pattern written for ``;`` and ``"`` with this dialect's characters in their place."""
        codes = {";": f"\\x{ord(self.separator):02x}", '"': f"\\x{ord(self.quote):02x}"}
        return "".join(codes.get(c, c) for c in template)


CANDIDATE_DIALECT = Dialect()

# One field, anchored to the end of the previous one (\G).  Leading spaces are
# skipped outside the capture.  A field that starts with a quote is a quoted
# part (""-doubled quotes, backslash escapes, literal ';' and line breaks)
# closed by a lone quote, or by the end of the text; right after the closing
# quote one character is taken as it is (even a backslash), and the rest of
# the field is unquoted text, in which quotes are literal and a backslash
# escapes the next character (a backslash at the very end escapes the line
# end and gives a line feed).  Every field must be followed by ';';
# field_bodies appends one terminator so the last field has it too.  The
# patterns are unrolled loops with possessive quantifiers, so a plain field
# is one character-class run and matching stays linear on long fields.
_ESCAPE = r'\\(?:(?!;\z)[\s\S]|(?=;\z))'
_UNQUOTED = r'[^;\\]*+(?:' + _ESCAPE + r'[^;\\]*+)*+'
_QUOTED_TEXT = r'[^"\\;]*+(?:(?:""|' + _ESCAPE + r'|;(?!\z))[^"\\;]*+)*+'
_FIELD_TOKEN = (
    r'\G *+('
    r'"' + _QUOTED_TEXT + r'(?:"(?:[^;]' + _UNQUOTED + r')?|(?=;\z))'
    r'|' + _UNQUOTED +
    r');'
)

# A quoted field body: group 1 is the text between the quotes, group 2 the
# character right after the closing quote, group 3 the rest of the field.
_QUOTED_BODY = r'^"((?:[^"\\]++|""|\\[\s\S]|\\\z)*+)(?:"|\z)([\s\S]?)([\s\S]*+)\z'

# Text ending in an odd run of backslashes: its last backslash escapes the
# line end, which stands for a line feed.
_LONE_TRAILING_BACKSLASH = r'(?<!\\)(?:\\\\)*+\\\z'


def decode_latin1(raw: Column) -> Column:
    """Decode record bytes written in ISO-8859-1 into a string."""
    return F.decode(raw, RAW_CHARSET)


def strip_line_end(text: Column) -> Column:
    """Drop one final carriage return, the line end of CRLF files."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


# One line of a file, read from the start of a record, that its line feed does
# not end: the last field is an open quoted part, or unquoted text whose last
# backslash escapes the line feed.
_WHOLE_QUOTED = r'"[^"\\]*+(?:(?:""|\\[\s\S])[^"\\]*+)*+'
_WHOLE_UNQUOTED = r'[^;\\]*+(?:\\[\s\S][^;\\]*+)*+'
_WHOLE_FIELD = r' *+(?:' + _WHOLE_QUOTED + r'"(?:[^;]' + _WHOLE_UNQUOTED + r')?+|(?!")' + _WHOLE_UNQUOTED + r')'
_OPEN_QUOTE = r'\A(?:' + _WHOLE_FIELD + r';)*+ *+' + _WHOLE_QUOTED + r'\\?\z'
_OPEN_ESCAPE = r'\A(?:' + _WHOLE_FIELD + r';)*+' + _WHOLE_FIELD + r'\\\z'

# Where a line of a file starts: at a record's start, inside a quoted part, or inside unquoted text.
AT_RECORD, IN_QUOTES, IN_TEXT = 0, 1, 2


def line_end_states(line: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """:func:`line_end_state` for each place where a line may start, as an array."""
    states = (AT_RECORD, IN_QUOTES, IN_TEXT)
    text = strip_line_end(line)
    # Wherever a plainly quoted line starts, its first field is over at the first
    # quoted separator, unless the first value is empty or holds a separator itself.
    closed = F.locate(dialect.quote, text, 2)
    separated = F.locate(dialect.separator, text)
    simple_start = (closed > 2) & ((separated == 0) | (separated > closed))
    settled = simple_start & is_plain(joined_values(text, dialect), dialect)
    return F.when(settled, F.array(*[F.lit(AT_RECORD)] * len(states))).otherwise(
        F.array(*[line_end_state(line, s, dialect) for s in states])
    )


def line_end_state(line: Column, start: int, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Where the next line starts, given where this one (decoded, without its line feed) does."""
    # Text that leads to the state, put before the line, makes it read as from a record's start.
    lead = {AT_RECORD: "", IN_QUOTES: dialect.quote, IN_TEXT: "x"}[start]
    text = F.concat(F.lit(lead), line) if lead else line
    return (
        F.when(text.rlike(dialect.pattern(_OPEN_QUOTE)), IN_QUOTES)
        .when(text.rlike(dialect.pattern(_OPEN_ESCAPE)), IN_TEXT)
        .otherwise(AT_RECORD)
    )


def _escape_line_end(text: Column) -> Column:
    return F.when(text.rlike(_LONE_TRAILING_BACKSLASH), F.concat(text, F.lit("\n"))).otherwise(text)


def unescape_field(body: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Value of one field body as cut by :func:`split_fields`.

    Inside the quoted part ``""`` becomes ``"`` and ``\\x`` becomes ``x``;
    the character right after the closing quote is kept as it is, and in the
    rest only the backslash escape applies.
    """
    quote, quoted_body = dialect.quote, dialect.pattern(_QUOTED_BODY)
    inner = _escape_line_end(F.regexp_extract(body, quoted_body, 1))
    after_quote = F.regexp_extract(body, quoted_body, 2)
    rest = _escape_line_end(F.regexp_extract(body, quoted_body, 3))
    quoted = F.concat(
        F.regexp_replace(inner, dialect.pattern(r'"(")|\\([\s\S])'), "$1$2"),
        after_quote,
        F.regexp_replace(rest, r"\\([\s\S])", "$1"),
    )
    plain = F.regexp_replace(_escape_line_end(body), r"\\([\s\S])", "$1")
    # Most fields are either plainly quoted ("text" without inner quotes or
    # backslashes) or plain text; plain string searches settle those without
    # running a regular expression.
    no_backslash = F.locate("\\", body) == 0
    simply_quoted = (
        body.startswith(quote)
        & (F.length(body) >= 2)
        & (F.locate(quote, body, 2) == F.length(body))
        & no_backslash
    )
    return (
        F.when(simply_quoted, F.substring(body, F.lit(2), F.length(body) - 2))
        .when(~body.startswith(quote) & no_backslash, body)
        .when(body.startswith(quote), quoted)
        .otherwise(plain)
    )


def joined_values(text: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """The fields of a plainly quoted record joined by backslashes, for
    :func:`is_plain` and :func:`plain_values`.

    Such a record is nothing but quoted fields without quotes or backslashes
    in them, as almost all are.  String searches tell this much faster than a
    regular expression.  NULL, or a text with quotes left in it, for others."""
    quote = F.lit(dialect.quote)
    separator = F.lit(dialect.quote + dialect.separator + dialect.quote)
    enclosed = text.startswith(quote) & text.endswith(quote) & (F.length(text) >= 2) & ~text.contains("\\")
    return F.when(enclosed, F.replace(F.substring(text, F.lit(2), F.length(text) - 2), separator, F.lit("\\")))


def is_plain(joined: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Whether :func:`joined_values` come from a plainly quoted record."""
    return F.coalesce(~joined.contains(F.lit(dialect.quote)), F.lit(False))


def plain_values(joined: Column, count: int = 0) -> Column:
    """The fields in :func:`joined_values`; with ``count``, those after the
    first ``count`` stay together in one more element."""
    # Splitting at a single escaped character needs no regular expression.
    return F.split(joined, r"\\", count + 1 if count else -1)


def _cut_or(text: Column, dialect: Dialect, otherwise: Column) -> Column:
    """The fields of a plainly quoted record; ``otherwise`` for all other records."""
    joined = joined_values(text, dialect)
    return F.when(is_plain(joined, dialect), plain_values(joined)).otherwise(otherwise)


def _field_tokens(text: Column, dialect: Dialect) -> Column:
    tokens = F.regexp_extract_all(
        F.concat(text, F.lit(dialect.separator)), F.lit(dialect.pattern(_FIELD_TOKEN)), 1
    )
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(tokens)


def field_bodies(text: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Bodies of every field of a record, for :func:`unescape_field`.

    ``text`` is one decoded record without its line end.  Bodies are still
    quoted and escaped, except in plainly quoted records, whose fields come
    as their values; unescaping leaves those as they are.  A blank record
    gives an empty list.
    """
    return _cut_or(text, dialect, _field_tokens(text, dialect))


def split_fields(text: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Every field of a decoded record, unquoted and unescaped.

    Empty fields are ``''``, never NULL; a blank record gives ``[]``.
    """
    unescaped = F.transform(_field_tokens(text, dialect), lambda body: unescape_field(body, dialect))
    return _cut_or(text, dialect, unescaped)


def record_fields(raw: Column, dialect: Dialect = CANDIDATE_DIALECT) -> Column:
    """Fields of one raw record (bytes without the line feed)."""
    return split_fields(strip_line_end(F.decode(raw, dialect.charset)), dialect)


def field_at(fields: Column, position: int) -> Column:
    """Field at a 1-based position; NULL when the record is too short or the
    position is below 1."""
    if position < 1:
        return F.lit(None).cast("string")
    return F.get(fields, position - 1)
