"""CSV files stored as one row per physical line.

A file is the ``raw`` bytes of its rows in ``line_no`` order.  Parsing
stays row-local after two small per-file lookups (encoding, header): the
per-file tables have one row per file and are joined back by
``file_id``; Spark broadcasts them when they are small and otherwise
sort-merge joins with adaptive skew splitting, so a file holding a large
share of all lines does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import NA_TOKENS

# One CSV field: a double-quoted field (inner quotes doubled) that ends at a
# comma or the end of the line, or else any run of non-comma characters.
# The look-behind anchors every match at the start of the line or after a
# comma, so commas inside quotes never start a field.  Possessive repeats keep
# a field of any length from using up the regex engine's stack.
CSV_FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'

PRODUCT_HEADER = "Producto_Descripcion"
CUSTOMER_HEADER = "Cliente_Descripcion"


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: 'UTF-8' when all its bytes are valid UTF-8, else 'ISO-8859-1'.

    A multi-byte UTF-8 character never contains a line-feed byte, so a file
    is valid exactly when each of its lines is; the check is a partial
    aggregate (``bool_and``) per file.
    """
    valid = F.bool_and(F.is_valid_utf8(F.col("raw").cast("string")))
    return (lines.groupBy("file_id").agg(valid.alias("_utf8"))
            .select("file_id", F.when(F.col("_utf8"), F.lit("UTF-8"))
                    .otherwise(F.lit("ISO-8859-1")).alias("encoding")))


def strip_terminator(text: Column) -> Column:
    """Drop a final line feed and a carriage return just before it."""
    return F.regexp_replace(text, r"\r?\n\z", "")


def decode_lines(lines: DataFrame, encoding: str | None = None) -> DataFrame:
    """Decode every line of every file, each file wholly in one encoding.

    With ``encoding`` given, all files are decoded with it; otherwise each
    file is UTF-8 when valid and ISO-8859-1 when not (see
    :func:`file_encodings`).  Keeps every input column except ``raw`` and
    adds ``encoding`` and ``text``.
    """
    keep = [c for c in lines.columns if c != "raw"]
    if encoding is not None:
        return lines.select(*keep, F.lit(encoding).alias("encoding"),
                            strip_terminator(F.decode("raw", encoding)).alias("text"))
    text = (F.when(F.col("encoding") == "UTF-8", F.decode("raw", "UTF-8"))
            .otherwise(F.decode("raw", "ISO-8859-1")))
    return (lines.join(file_encodings(lines), "file_id")
            .select(*keep, "encoding", strip_terminator(text).alias("text")))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def split_fields(text: Column) -> Column:
    """CSV fields of one line, unquoted; an empty line has one empty field."""
    fields = F.regexp_extract_all(text, F.lit(CSV_FIELD_PATTERN), 0)
    fields = F.when(F.size(fields) == 0, F.array(F.lit(""))).otherwise(fields)
    return F.transform(fields, unquote)


def null_na_tokens(fields: Column) -> Column:
    """Replace NA-token fields by null."""
    return F.transform(fields, lambda x: F.when(~x.isin(NA_TOKENS), x))


def parse_lines(decoded: DataFrame) -> DataFrame:
    """Add ``fields``: the unquoted text fields of each decoded line."""
    return decoded.withColumn("fields", split_fields(F.col("text")))


def headers(parsed: DataFrame) -> DataFrame:
    """One row per file: its header fields, the 1-based key positions (0 if
    absent) and ``first``, true at each field whose text does not occur
    earlier in the header.  Computed once per file, never per record.
    """
    return (parsed.where(F.col("line_no") == 0)
            .select("file_id", F.col("fields").alias("header"))
            .withColumn("product_pos", F.array_position("header", PRODUCT_HEADER).cast("int"))
            .withColumn("customer_pos", F.array_position("header", CUSTOMER_HEADER).cast("int"))
            .withColumn("first", F.transform("header", lambda x, i: (F.array_position("header", x) - 1) == i)))


def has_keys() -> Column:
    return (F.col("product_pos") > 0) & (F.col("customer_pos") > 0)


def field_at(fields: Column, pos: Column) -> Column:
    """1-based field access, null when the position is 0 or beyond the line."""
    return F.when(pos > 0, F.try_element_at(fields, pos))
