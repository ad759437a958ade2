"""Landed CSV release files of price quotes.

Release files are landed as one row per text line: ``(file_name, line_no, line)``.
A file is accepted only when line 1 is exactly the 16 quote column names in
order; a reordered header is an error and is never bound by position. In an
accepted file, empty lines and ``#`` tag rows are skipped, and every other line
must be CSV with exactly 16 fields that parse as their column types, or it is
quarantined with its file, line number and text.

Parsing is done with JVM regular expressions and ``try_*`` casts, so it stays
inside whole-stage code generation. Whether a file is accepted is decided by a
per-file aggregate over line 1 only, which is joined back; no task ever holds a
whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestline.schemas import PRICE_COLUMNS, PRICES_SCHEMA

HEADER = ",".join(PRICE_COLUMNS)

# One CSV field: double-quoted text with doubled quotes inside, or bare text
# without commas or quotes. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_ROW_OF_16 = rf"^{_FIELD}(?:,{_FIELD}){{15}}\z"
# Applied to "," + line, so that every field match starts by consuming a comma
# and an empty first field is never an empty match.
_FIELDS = r',("(?:[^"]++|"")*+"|[^,"]*+)'

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _unquote(field: Column) -> Column:
    """Field text without its quotes, doubled quotes undone."""
    return F.when(
        field.startswith('"'),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """One field's text as a value of the column's type; NULL if it does not parse."""
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def _typed_list(texts: list[Column], dtype: T.DataType) -> Column:
    return F.transform(F.array(*texts), lambda text: _typed(text, dtype))


def _fields(line: Column) -> Column:
    """The texts of a line's fields, or NULL if it is not CSV.

    Most lines have no quotes and are cut at their commas, which takes a small
    part of the time that matching quoted fields does.
    """
    quoted = F.when(line.rlike(_ROW_OF_16), F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), 1), _unquote))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def parse_release_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse data lines, whatever their file's header.

    Adds ``kind`` ('skip' for empty and tag lines, 'row' for lines of 16 fields,
    else 'bad'), ``valid`` (the line yields a row) and the 16 typed quote columns.
    Line 1 of every file gets kind 'header'.

    Fields and typed values are each produced once, inside one-row generators.
    Filters and checks on them stay above and do not parse a line again. Columns of
    one type are parsed by one function over an array: with code for each column,
    Spark's generated method exceeds the size up to which the JVM compiles it.
    """
    line = F.col("line")
    special = F.when(F.col("line_no") == 1, F.lit("header")).when((F.length(line) == 0) | line.startswith("#"), F.lit("skip"))
    cut = lines.select("file_name", "line_no", "line", special.alias("special"), F.explode(F.array(F.when(special.isNull(), _fields(line)))).alias("fields"))
    is_row = F.size("fields") == len(PRICE_COLUMNS)
    texts = F.when(is_row, F.transform("fields", lambda text: F.nullif(text, F.lit(""))))
    row = cut.select("file_name", "line_no", "line", F.coalesce("special", F.when(is_row, F.lit("row")), F.lit("bad")).alias("kind"),
                     F.explode(F.array(texts)).alias("texts"))
    typed, columns, valid = {}, {}, F.col("kind") == "row"
    for i, field in enumerate(PRICES_SCHEMA.fields):
        text = columns[field.name] = F.col("texts")[i]
        if not isinstance(field.dataType, T.StringType):
            same = typed.setdefault(field.dataType, [])
            columns[field.name] = F.col(f"parsed.{field.dataType.typeName()}")[len(same)]
            valid = valid & (text.isNull() | columns[field.name].isNotNull())
            same.append(text)
    parsed = row.select("*", F.explode(F.array(F.struct(*[
        _typed_list(same, dtype).alias(dtype.typeName()) for dtype, same in typed.items()]))).alias("parsed"))
    return parsed.select("file_name", "line_no", "line", "kind", F.coalesce(valid, F.lit(False)).alias("valid"),
                         *[value.alias(name) for name, value in columns.items()])


def file_status(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``accepted`` (line 1 is the exact header).

    Only line 1 of each file is read, so this table has one small row per
    file however large the files are.
    """
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.max(F.col("line") == F.lit(HEADER)).alias("accepted"))
    )


def keep_accepted(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` that belong to accepted files.

    The table of accepted files has one short row per file. Spark measures it
    while running and broadcasts it if it is small; else it splits the
    partitions of files with very many lines.
    """
    return lines.join(file_status(lines).where("accepted").select("file_name"), "file_name", "left_semi")


def scan_prices_csv(lines: DataFrame) -> DataFrame:
    """Typed quote rows from accepted release files, keyed by (file_name, line_no).

    Repeated lines yield repeated rows. Lines of rejected files, skipped lines
    and quarantined lines yield nothing.
    """
    parsed = parse_release_lines(keep_accepted(lines))
    return parsed.where("valid").select("file_name", "line_no", *PRICE_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines of accepted files: file_name, line_no and the raw line."""
    parsed = parse_release_lines(keep_accepted(lines))
    return parsed.where((F.col("kind") != "header") & (F.col("kind") != "skip") & ~F.col("valid")).select(
        "file_name", "line_no", "line"
    )


def split_parsed_lines(parsed: DataFrame, audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quote rows and quarantined lines from one stored ``parse_release_lines`` result and its stored audit.

    Spark knows the size of the stored audit, one short row per file. Unless there
    are very many files it sends them to every task, and no line is shuffled.
    """
    in_accepted = parsed.join(audit.where("status = 'accepted'").select("file_name"), "file_name", "left_semi")
    rows = in_accepted.where("valid").select("file_name", "line_no", *PRICE_COLUMNS)
    bad = in_accepted.where(((F.col("kind") == "row") | (F.col("kind") == "bad")) & ~F.col("valid")).select(
        "file_name", "line_no", "line")
    return rows, bad


def release_file_audit(lines: DataFrame) -> DataFrame:
    """Per release file: status, line count and how its data lines were handled.

    ``status`` is 'accepted' or 'rejected'. For an accepted file
    ``rows_accepted + rows_quarantined + lines_skipped = n_lines - 1``; for a
    rejected one the three counts are 0. A single partial aggregate per file,
    so a very large file is counted in parallel.
    """
    return audit_parsed_lines(parse_release_lines(lines))


def audit_parsed_lines(parsed: DataFrame) -> DataFrame:
    """``release_file_audit`` of lines that are parsed already."""
    data = F.col("kind") != "header"
    counts = (
        parsed.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(HEADER))).alias("ok"),
            F.count(F.when(data & F.col("valid"), 1)).alias("n_rows"),
            F.count(F.when(data & (F.col("kind") != "skip") & ~F.col("valid"), 1)).alias("n_bad"),
            F.count(F.when(F.col("kind") == "skip", 1)).alias("n_skip"),
        )
    )
    accepted = F.coalesce(F.col("ok"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    return counts.select(
        "file_name",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.when(accepted, F.col("n_rows")).otherwise(zero).cast("bigint").alias("rows_accepted"),
        F.when(accepted, F.col("n_bad")).otherwise(zero).cast("bigint").alias("rows_quarantined"),
        F.when(accepted, F.col("n_skip")).otherwise(zero).cast("bigint").alias("lines_skipped"),
    )


def read_release_files(spark, path: str) -> DataFrame:
    """Landed CSV release files under ``path`` as ``(file_name, line_no, line)`` rows.

    ``file_name`` is the file's path. Files are read line by line in ordinary
    splits, so a large file is read by many tasks. Line numbers are rebuilt
    without gathering a file anywhere: each split numbers its own rows, a small
    per-(file, split) table of row counts gives every split its offset within
    its file, and that table is joined back.
    """
    file = F.col("_metadata.file_path")
    return number_lines(spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        file.alias("file_name"), file.alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def number_lines(raw: DataFrame) -> DataFrame:
    """Lines as Spark's text reader returns them, as ``(file_name, line_no, line)``.

    ``raw`` has ``file_name``, ``line``, and the ``path`` and ``block`` (start of
    the split) that each line was read from. Lines end with a line feed; a
    carriage return before it belongs to the line break.
    """
    # one short row per split, which the reader has listed as well: sent to every task, so lines stay where they were read
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    blocks = raw.groupBy("path", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("path", "block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return raw.join(F.broadcast(offsets), ["path", "block"]).select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


# Reference SQL (DuckDB) over a view ``price_feed_lines``: the same reading
# rules stated with RE2 patterns and DuckDB casts, used by the tests.
def _typed_sql(i: int, dtype: T.DataType) -> tuple[str, str]:
    f = f"f[{i + 1}]"
    if isinstance(dtype, T.DateType):
        value = f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') " \
                f"THEN CAST(try_strptime({f}, '%Y-%m-%d') AS DATE) END"
    elif isinstance(dtype, T.LongType):
        value = f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
    elif isinstance(dtype, T.DoubleType):
        value = f"CASE WHEN regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') " \
                f"THEN TRY_CAST({f} AS DOUBLE) END"
    else:
        value = f
    return value, f"({f} IS NULL OR ({value}) IS NOT NULL)"


_SQL_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_SQL_TYPED = [_typed_sql(i, fld.dataType) for i, fld in enumerate(PRICES_SCHEMA.fields)]

RELEASE_LINES_CTES = f"""
release_files AS (
    SELECT file_name, count(*) AS n_lines, coalesce(bool_or(line_no = 1 AND line = '{HEADER}'), false) AS ok
    FROM price_feed_lines GROUP BY file_name
),
release_data AS (
    SELECT file_name, line_no, line,
           line = '' OR starts_with(line, '#') AS skip,
           regexp_full_match(line, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD})){{15}}') AS shaped,
           list_transform(regexp_extract_all(',' || line, ',({_SQL_FIELD})', 1),
                          lambda x: nullif(CASE WHEN starts_with(x, '"')
                                                THEN replace(substring(x, 2, length(x) - 2), '""', '"')
                                                ELSE x END, '')) AS f
    FROM price_feed_lines WHERE line_no > 1
),
release_typed AS (
    SELECT file_name, line_no, line, skip,
           NOT skip AND shaped AND len(f) = 16 AND {" AND ".join(ok for _, ok in _SQL_TYPED)} AS valid,
           {", ".join(f"{v} AS {fld.name}" for (v, _), fld in zip(_SQL_TYPED, PRICES_SCHEMA.fields))}
    FROM release_data
),
scanned_quotes AS (
    SELECT t.file_name, t.line_no, {", ".join(f"t.{c}" for c in PRICE_COLUMNS)}
    FROM release_typed t JOIN release_files r ON t.file_name = r.file_name
    WHERE r.ok AND t.valid
)"""

SCAN_PRICES_CSV_SQL = f"WITH {RELEASE_LINES_CTES}\nSELECT * FROM scanned_quotes"

RELEASE_FILE_AUDIT_SQL = f"""WITH {RELEASE_LINES_CTES},
counts AS (
    SELECT file_name, count(*) FILTER (WHERE valid) AS n_rows,
           count(*) FILTER (WHERE NOT skip AND NOT valid) AS n_bad, count(*) FILTER (WHERE skip) AS n_skip
    FROM release_typed GROUP BY file_name
)
SELECT r.file_name, CASE WHEN r.ok THEN 'accepted' ELSE 'rejected' END AS status, r.n_lines,
       CASE WHEN r.ok THEN coalesce(c.n_rows, 0) ELSE 0 END AS rows_accepted,
       CASE WHEN r.ok THEN coalesce(c.n_bad, 0) ELSE 0 END AS rows_quarantined,
       CASE WHEN r.ok THEN coalesce(c.n_skip, 0) ELSE 0 END AS lines_skipped
FROM release_files r LEFT JOIN counts c ON r.file_name = c.file_name"""
