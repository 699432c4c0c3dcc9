"""Survey CSV feed: landed lines → typed survey staging rows.

Each landed file is its lines in line order; a quoted field may span several. The first
non-empty record is the header; columns are picked by header name, so files may order them freely or
carry extra columns. Fields follow RFC 4180 quoting and are split on the
executors with JVM string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_integer_text, parse_decimal
from ..functions.text import blank_to_null, strip_whitespace
from ..operators.joins import sorted_join

# Survey header → staging column and its decimal (precision, scale); None for
# the rank (an integer) and the two text columns.
SURVEY_COLUMNS = [
    ("Happiness Rank", "rank_geral", None),
    ("Country", "country_name", None),
    ("Region", "region", None),
    ("Happiness Score", "happiness_score", (6, 3)),
    ("Standard Error", "standard_error", (8, 5)),
    ("Economy (GDP per Capita)", "gdp_per_capita", (6, 3)),
    ("Family", "social_support", (6, 3)),
    ("Health (Life Expectancy)", "life_expectancy", (6, 3)),
    ("Freedom", "freedom", (6, 3)),
    ("Generosity", "generosity", (6, 3)),
    ("Trust (Government Corruption)", "corruption_percept", (6, 3)),
    ("Dystopia Residual", "dystopia_residual", (6, 5)),
]

MEASURES = [(header, name, ps) for header, name, ps in SURVEY_COLUMNS if ps]
STAGED_COLUMNS = [name for _, name, _ in SURVEY_COLUMNS]

# A comma outside double quotes (RFC 4180: quotes inside a quoted field are
# doubled, so every separator is followed by an even number of quotes).
_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


LINES_PER_BLOCK = 10_000


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(text: Column) -> Column:
    """A CSV line's fields, unquoted, parsed on the executors."""
    return F.transform(F.split(text, _SEPARATOR), _unquote)


def csv_records(lines: DataFrame) -> DataFrame:
    """The CSV records of each landed file: (file_path, line_no, text), where ``line_no`` is the
    line a record starts on.

    A line goes on with the record before it when an odd number of quotes stands before
    the line in its file: a quoted field is open then and holds the line break. Quotes
    are counted per block of lines first, and blocks then learn from the few counts of the
    blocks before them, so a large file is many tasks' work.
    """
    in_block = Window.partitionBy("file_path", "block").orderBy("line_no")
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.select("file_path", "line_no", "line", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"),
                           (quotes % 2).alias("odd")).withColumn(
        "before", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)

    def last_line(parity: int) -> Column:
        return F.max(F.when(F.col("before") == parity, F.col("line_no")))

    blocks = counted.groupBy("file_path", "block").agg(
        F.sum("odd").alias("odd"), last_line(0).alias("last_even"), last_line(1).alias("last_odd"))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("odd").over(earlier_blocks), F.lit(0)) % 2)
    last_start = F.when(F.col("open") == 0, F.col("last_even")).otherwise(F.col("last_odd"))
    blocks = blocks.withColumn("last_start", last_start).select(
        "file_path", "block", "open", F.max("last_start").over(earlier_blocks).alias("carried"))
    starts = F.when(F.col("before") == F.col("open"), F.col("line_no"))
    first = F.coalesce(F.max(starts).over(in_block), F.col("carried"))
    parts = sorted_join(counted, blocks, ["file_path", "block"]).select("file_path", first.alias("first"), "line_no", "line")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    return parts.groupBy("file_path", F.col("first").alias("line_no")).agg(text.alias("text"))


def _headers_and_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file_path, header_line, header) of each file and (file_path, line_no, text) of all its
    records, the header's included. A carriage return that ends a record belongs to the line
    break; blank records are skipped."""
    text = csv_records(lines).select(
        "file_path", "line_no", F.regexp_replace("text", r"\r\z", "").alias("text"),
    ).filter(strip_whitespace("text") != "")
    headers = text.groupBy("file_path").agg(F.min(F.struct("line_no", "text")).alias("h"))
    return headers.select("file_path", F.col("h.line_no").alias("header_line"),
                          _fields(F.col("h.text")).alias("header")), text


def survey_rows(lines: DataFrame) -> DataFrame:
    """Split landed lines into header and records, both as field arrays.

    Returns (file_path, line_no, header, fields): one row per record; header
    is its file's header as written.
    """
    headers, text = _headers_and_records(lines)
    records = text.join(headers, "file_path").filter(F.col("line_no") != F.col("header_line"))
    return records.select("file_path", "line_no", "header", _fields(F.col("text")).alias("fields"))


def _field(header: str) -> Column:
    pos = F.array_position("names", header)
    return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))


def raw_survey_fields(lines: DataFrame) -> DataFrame:
    """Records with each known column's raw text, picked by header name."""
    rows = survey_rows(lines).withColumn(
        "names", F.transform("header", lambda h: strip_whitespace(h)))
    return rows.select(
        "file_path", "line_no", "header",
        *[_field(header).alias(name) for header, name, _ in SURVEY_COLUMNS])


def stage_survey(lines: DataFrame, *keep: str) -> DataFrame:
    """Typed survey staging rows: the 12 staging columns, after those to ``keep``
    of file_path and line_no.

    Text loses outer white space and empty text is NULL. Measures are rounded
    half away from zero to their column scale; a blank measure is NULL.
    """
    raw = raw_survey_fields(lines)
    return raw.select(*keep, *_typed_columns())


def _typed_columns() -> list[Column]:
    cols = [blank_to_null("rank_geral").try_cast("int").alias("rank_geral"),
            blank_to_null("country_name").alias("country_name"),
            blank_to_null("region").alias("region")]
    for _, name, (p, s) in MEASURES:
        cols.append(parse_decimal(blank_to_null(name), p, s).alias(name))
    return cols


def survey_violations(lines: DataFrame) -> DataFrame:
    """Records that must fail the staging run: a blank or non-integer rank,
    or a non-blank measure that is not a number or too large for its column.

    Returns (file_path, line_no, column_name, value).
    """
    raw = raw_survey_fields(lines)
    problems = [F.when(~F.coalesce(is_integer_text(blank_to_null("rank_geral")), F.lit(False)),
                       F.struct(F.lit("rank_geral").alias("column_name"),
                                F.col("rank_geral").alias("value")))]
    for _, name, (p, s) in MEASURES:
        text = blank_to_null(name)
        problems.append(F.when(text.isNotNull() & parse_decimal(text, p, s).isNull(),
                               F.struct(F.lit(name).alias("column_name"),
                                        F.col(name).alias("value"))))
    return (raw.select("file_path", "line_no",
                       F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
            .select("file_path", "line_no", "p.column_name", "p.value"))


def survey_file_profile(lines: DataFrame) -> DataFrame:
    """Per file, also one without records: header as written, record count and blank
    region/measure fields. Returns (file_path, header, records, blank_fields)."""
    headers, _ = _headers_and_records(lines)
    blank_cols = ["region"] + [name for _, name, _ in MEASURES]
    blanks = sum((F.when(blank_to_null(c).isNull(), 1).otherwise(0) for c in blank_cols), F.lit(0))
    counts = raw_survey_fields(lines).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.sum(blanks).alias("blank_fields"))
    return headers.select("file_path", "header").join(counts, "file_path", "left").na.fill(0, ["records", "blank_fields"])
