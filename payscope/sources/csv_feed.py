"""Parsing raw CSV score feeds stored as text lines.

``card_csv_lines`` holds one row per line of each feed file:
``(file_id, line_no, line)``.  Line 1 of a file is its header.  Parsing is a
set of column expressions (split, trim, regular-expression checks, casts),
so it runs inside Spark's generated code; each file's header reaches its
lines through a join on ``file_id``.

Rules:

* A trailing carriage return is removed from every line.
* Blank lines and lines equal to the header are ignored.
* A data line is valid when it splits on commas into as many fields as the
  header and every field, after trimming spaces and one pair of surrounding
  double quotes, is a finite number in plain or exponent notation; ``Class``
  must be 0 or 1.
* A header lacking ``Time``, ``V1``-``V28`` or ``Amount`` makes every line
  of its file invalid.
* Invalid lines are kept in a quarantine table with a reason:
  ``header``, ``field_count`` or ``bad_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.sources.tables import CARD_COLUMNS

REQUIRED = [c for c in CARD_COLUMNS if c != "Class"]
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _field(x: Column) -> Column:
    """A field with spaces trimmed and one pair of surrounding double quotes removed."""
    t = F.trim(x)
    return F.trim(F.when(t.rlike(r'^".*"$') & (F.length(t) >= 2), F.regexp_extract(t, r'^"(.*)"$', 1)).otherwise(t))


def _is_finite_number(s: Column) -> Column:
    v = s.try_cast("double")
    return s.rlike(NUMBER) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse outcome.

    Adds ``kind`` (``header``, ``ignored``, ``valid`` or ``invalid``),
    ``reason`` for invalid lines, and ``values``: the parsed doubles in the
    order of the file's header, with ``names`` that header.
    """
    clean = lines.withColumn("_text", F.regexp_replace("line", "\r$", ""))
    headers = clean.filter(F.col("line_no") == 1).select(
        "file_id", F.col("_text").alias("_header")
    )
    staged = clean.join(headers, "file_id", "left")
    names = F.transform(F.split(F.col("_header"), ",", -1), lambda x: F.trim(x))
    staged = staged.withColumn("names", names)
    # A file whose first line is missing names no columns at all.
    missing_required = F.col("names").isNull() | (F.size(
        F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(F.col("names"), c))
    ) > 0)
    fields = F.transform(F.split(F.col("_text"), ",", -1), _field)
    staged = staged.withColumn("_fields", fields)
    all_numbers = F.forall(F.col("_fields"), _is_finite_number)
    staged = staged.withColumn(
        "values", F.transform(F.col("_fields"), lambda x: x.try_cast("double"))
    )
    class_pos = F.array_position(F.col("names"), "Class")
    class_ok = (class_pos == 0) | F.element_at(F.col("values"), F.greatest(class_pos, F.lit(1)).cast("int")).isin(
        0.0, 1.0
    )
    is_header = F.col("line_no") == 1
    ignored = (F.trim(F.col("_text")) == "") | (F.col("_text") == F.col("_header"))
    reason = (
        F.when(missing_required, "header")
        .when(F.size("_fields") != F.size("names"), "field_count")
        .when(~all_numbers | ~class_ok, "bad_value")
    )
    kind = (
        F.when(is_header, "header")
        .when(ignored, "ignored")
        .when(reason.isNull(), "valid")
        .otherwise("invalid")
    )
    staged = staged.withColumn("kind", kind).withColumn(
        "reason", F.when(F.col("kind") == "invalid", reason)
    )
    return staged.drop("_text", "_fields", "_header")


def typed_rows(classified: DataFrame) -> DataFrame:
    """Valid lines as typed card rows keyed by ``(file_id, line_no)``; Class NULL when the file lacks it."""
    valid = classified.filter(F.col("kind") == "valid")
    cols = []
    for c in CARD_COLUMNS:
        pos = F.array_position(F.col("names"), c).cast("int")
        val = F.when(pos > 0, F.element_at(F.col("values"), F.greatest(pos, F.lit(1))))
        cols.append((val.cast("int") if c == "Class" else val.cast("double")).alias(c))
    return valid.select("file_id", "line_no", *cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected data lines with the stored text unchanged and the reason."""
    bad = classified.filter(F.col("kind") == "invalid")
    return bad.select("file_id", "line_no", "line", "reason")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header column names."""
    first = lines.filter(F.col("line_no") == 1)
    text = F.regexp_replace("line", "\r$", "")
    return first.select("file_id", F.transform(F.split(text, ",", -1), lambda x: F.trim(x)).alias("names"))
