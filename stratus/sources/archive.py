"""Station archive files: scanning, parsing, rejects and loading into the hourly table.

An archive data file is a headerless CSV of 13 fields per line: wsid, year, month, day,
hour (zero-padded), temperature, dewpoint, pressure, wind direction, wind speed, sky
code, one-hour and six-hour precipitation. Parsing is a plain comma split (no
quoting); extra fields are ignored. A line is rejected when it has fewer than 13
fields or when an integer or decimal field does not parse; there are no range checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.partitioning import spread
from stratus.operators.series import latest_per_key
from stratus.schemas import READING_COLUMNS, READING_KEY
from stratus.sources.text import numbered_lines

DATA_SUFFIX = ".csv.gz"

# CSV position, column and kind of each field of an archive line.
ARCHIVE_FIELDS = [
    (0, "wsid", "text"),
    (1, "year", "int"),
    (2, "month", "int"),
    (3, "day", "int"),
    (4, "hour", "int"),
    (5, "temperature", "decimal"),
    (6, "dewpoint", "decimal"),
    (7, "pressure", "decimal"),
    (8, "wind_direction", "int"),
    (9, "wind_speed", "decimal"),
    (10, "sky_condition", "int"),
    (11, "one_hour_precip", "decimal"),
    (12, "six_hour_precip", "decimal"),
]
MIN_FIELDS = 13

# Optional sign and digits (zero padding allowed), with spaces around.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A finite decimal: digits with an optional fraction and exponent, with spaces around.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def scan_archive(spark: SparkSession, folder: str, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Lines of the files directly inside ``folder`` whose name ends with ``suffix``.

    Returns ``file_name, line_no, line`` with exact 1-based line numbers, read line by
    line (no limit on file size); gzip files are decompressed by the text source.
    """
    return numbered_lines(spark, folder, glob=f"*{suffix}")


def data_lines(lines: DataFrame, suffix: str = DATA_SUFFIX) -> DataFrame:
    """Lines of archive data files only (names ending with ``suffix``, case-sensitive)."""
    return lines.where(F.col("file_name").endswith(suffix))


def _clean(line: Column, line_no: Column) -> Column:
    no_cr = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.when((line_no == 1) & no_cr.startswith("\ufeff"), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed reading columns of each line plus ``reason``: null when accepted, else why not.

    Fields are validated with patterns before any cast, because a cast alone would
    accept forms such as '1d' or 'NaN'.
    """
    fields = F.split(F.col("_clean"), ",", -1)
    staged = spread(lines).withColumn("_clean", _clean(F.col("line"), F.col("line_no"))).withColumn("_f", fields)
    checks: list[Column] = []
    values: list[Column] = []
    for pos, name, kind in ARCHIVE_FIELDS:
        raw = F.get(F.col("_f"), pos)
        if kind == "text":
            values.append(raw.alias(name))
            continue
        if kind == "int":
            value = F.expr(f"try_cast(trim(get(_f, {pos})) as int)")
            checks.append(F.when(~raw.rlike(INTEGER_PATTERN), F.lit(f"field {pos} ({name}) is not an integer")))
            checks.append(F.when(value.isNull(), F.lit(f"field {pos} ({name}) is out of range")))
        else:
            value = F.expr(f"try_cast(trim(get(_f, {pos})) as double)")
            checks.append(F.when(~raw.rlike(DECIMAL_PATTERN), F.lit(f"field {pos} ({name}) is not a decimal")))
            checks.append(
                F.when(value.isNull() | F.isnan(value) | (F.abs(value) == float("inf")),
                       F.lit(f"field {pos} ({name}) is not finite"))
            )
        values.append(value.alias(name))
    reason = F.when(F.size("_f") < MIN_FIELDS, F.lit(f"fewer than {MIN_FIELDS} fields")).otherwise(
        F.coalesce(*checks)
    )
    row = F.struct(
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        *values,
        F.lit("").alias("sky_condition_text"),
        reason.alias("reason"),
    )
    # One split per line: the typed row leaves through a one-row generator, so a later
    # filter on ``reason`` is not pushed below it to split and cast the line again.
    return staged.select(F.inline(F.array(row)))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Every accepted line of the data files, typed, with its file name and line number."""
    parsed = parse_lines(data_lines(lines))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *READING_COLUMNS)


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected line of the data files, exactly as stored, with a reason."""
    parsed = parse_lines(data_lines(lines))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def archive_readings(lines: DataFrame) -> DataFrame:
    """One reading per key from the accepted line with the greatest (file_name, line_no)."""
    return latest_per_key(accepted_lines(lines), READING_KEY, ["file_name", "line_no"]).select(*READING_COLUMNS)


def archive_arrival(file_name: Column, line_no: Column) -> Column:
    """Arrival order of an archive line in the hourly table (bulk tier, file then line)."""
    return F.struct(
        F.lit(0).alias("tier"),
        F.lit(None).cast("timestamp").alias("at"),
        file_name.alias("source"),
        F.lit(None).cast("int").alias("part"),
        line_no.cast("long").alias("pos"),
    )
