"""Per-movie rating files: a '<movie_id>:' header line, then 'user,rating,YYYY-MM-DD' lines.

Each input row is one file (file_name, content). Lines are exploded with their
position, so every line keeps a stable key (file_name, line_no) for keyed draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r?\n"


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, movie_id, line_no, line) for every non-empty line after the header."""
    # the header is read before lines are dealt out, so that a file's content isn't searched again for every line
    read = files.select(
        "file_name",
        F.regexp_extract(F.col("content"), r"^\s*(\d+)\s*:", 1).alias("_header_id"),
        F.split(F.col("content"), LINE_BREAK).alias("_lines"),
    )
    lines = read.select("file_name", "_header_id", F.posexplode("_lines").alias("line_no", "line"))
    body = lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
    return body.select(
        "file_name",
        F.expr("try_cast(_header_id AS BIGINT)").alias("movie_id"),
        F.col("line_no").cast("int"),
        "line",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a `reason` (NULL for well-formed lines) for each rating line."""
    parts = F.split(F.col("line"), ",", -1)
    user_txt, rating_txt, date_txt = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    user = F.when(user_txt.rlike(r"^-?\d{1,18}$"), user_txt.try_cast("long"))
    rating = F.when(rating_txt.rlike(r"^\d{1,2}$"), rating_txt.cast("int"))
    date = F.when(date_txt.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_txt, "yyyy-MM-dd"))
    reason = (
        F.when(F.size(parts) != 3, F.lit("expected 3 fields"))
        .when(user.isNull(), F.lit("user is not an integer"))
        .when(rating.isNull() | ~rating.between(1, 5), F.lit("rating is not an integer 1 to 5"))
        .when(date.isNull(), F.lit("invalid date"))
        .when(F.col("movie_id").isNull(), F.lit("file has no movie header"))
    )
    return lines.select(
        "file_name", "line_no", "line", "movie_id",
        user.alias("user_id"), rating.alias("rating"), date.alias("rated_on"), reason.alias("reason"),
    )


def parse_rating_files(files: DataFrame) -> DataFrame:
    """All rating lines, parsed; `reason` is NULL exactly for well-formed lines."""
    return parse_lines(file_lines(files))
