"""Column expressions for parsing raw lines of a tab-separated log file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Matches a field and its trailing tab. A field is quoted, and may contain tabs, only if it starts with a double quote.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^\t]*+|[^\t]*+)\t'


def has_content(line: Column) -> Column:
    """Check whether a line contains anything besides spaces, tabs and a trailing carriage return."""
    return line.isNotNull() & ~line.rlike(r"\A[ \t]*+\r?\z")


def strip_byte_order_mark(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.array_size(
        F.when(_has_quoted_field(line), _split_quoted_fields(line)).otherwise(
            F.split(line, "\t")
        )
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    line = F.when(
        line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)
    unquoted = F.transform(_split_quoted_fields(line), unquote)
    return F.when(_has_quoted_field(line), unquoted).otherwise(F.split(line, "\t"))


def _has_quoted_field(line: Column) -> Column:
    return line.startswith('"') | line.contains('\t"')


def _split_quoted_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit("\t")), F.lit(_FIELD_PATTERN), 1)
