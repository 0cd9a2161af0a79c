"""CSV text as Spark Column expressions.

Landed files are small CSV documents: comma separated, fields optionally in
double quotes, a quote inside a quoted field doubled, line breaks allowed
inside quotes, ``\\n`` line ends and a header line first.  These expressions
split such a document into records and a record into fields entirely inside
the JVM (regular expressions over the text), so parsing runs in generated code
on the executors that hold the files, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One record: quoted sections (which may hold line breaks), an unterminated
# quoted section running to the end of the text, or any character other than
# a quote or a line break, up to the end of the line.  All repeats are
# possessive: they never back up, so the length of a text costs no stack.
RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+(?:"|\z))*+'
# One field after its leading comma: quoted or plain.
FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
# A well-formed record: every field plain text or one properly quoted section.
WELL_FORMED = r'^(?:"(?:[^"]++|"")*+"|[^,"]*+)(?:,(?:"(?:[^"]++|"")*+"|[^,"]*+))*+\z'


def split_records(body: Column) -> Column:
    """Array of the record texts of a CSV document, header included.

    A final line end does not start an extra empty record.
    """
    # Each record is matched together with the line end before it, so no
    # match is ever empty and the regex engine never skips a character.
    trimmed = F.regexp_replace(body, r"\n\z", "")
    quoted = F.regexp_extract_all(F.concat(F.lit("\n"), trimmed), F.lit(f"\\n({RECORD})"), 1)
    return F.when(body.contains('"'), quoted).otherwise(F.split(trimmed, "\n", -1))


def split_fields(record: Column) -> Column:
    """Array of the raw field texts of one record (quotes still in place).

    A comma is put in front so that every field is matched with the comma
    before it; empty fields are then never zero-length matches.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1)


def is_well_formed(record: Column) -> Column:
    """True when every field is either plain text or one properly quoted section."""
    return record.rlike(WELL_FORMED)


def fields_of(record: Column) -> Column:
    """Array of the field values of one record, or NULL when its quotes are misplaced."""
    quoted = F.when(is_well_formed(record), F.transform(split_fields(record), unquote))
    # Most records have no quotes at all: every comma then ends a field.
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"\z', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
