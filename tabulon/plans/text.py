"""Text corpus reports: line counts, token totals and word frequencies.

Lines are split at single separator characters with the JVM ``String.split``
rules (``tabulon.functions.text.split_tokens``).  Totals never build a
per-token table: they sum the sizes of the token arrays, so a total is one
scan and a one-row aggregate.  Frequencies explode the tokens and count them
with a partial aggregate on the map side, so a token that makes up a large
share of the corpus (the empty token, a stop word) is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.text import split_tokens
from tabulon.operators.ranking import top_per_group, top_rows
from tabulon.plans.common import finish
from tabulon.sources.lines import read_unnumbered_lines
from tabulon.sources.tables import Tables

# DuckDB form of the space split, for the reference SQL below.
_SPACE_TOKENS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
_HYPHEN_TOKENS_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, '-') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, '-'), '-') END"
)

# Reference SQL (DuckDB): number of lines.
LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM text_lines"

# Reference SQL (DuckDB): space-separated token total.
SPACE_WORD_TOTAL_SQL = f"SELECT coalesce(sum(len({_SPACE_TOKENS_SQL})), 0)::BIGINT AS total_words FROM text_lines"

# Reference SQL (DuckDB): hyphen-separated token total.
HYPHEN_WORD_TOTAL_SQL = f"SELECT coalesce(sum(len({_HYPHEN_TOKENS_SQL})), 0)::BIGINT AS total_words FROM text_lines"

# Reference SQL (DuckDB): frequency of each space-separated token.
WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({_SPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""

# Reference SQL (DuckDB): one row per token with its position.
TOKENIZE_LINES_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT file_name, line_no, {_SPACE_TOKENS_SQL} AS t FROM text_lines)
"""

# Reference SQL (DuckDB): per-file line and token totals.
WORD_TOTALS_PER_FILE_SQL = f"""
SELECT file_name, count(*) AS line_count,
       sum(len({_SPACE_TOKENS_SQL}))::BIGINT AS space_tokens,
       sum(len({_HYPHEN_TOKENS_SQL}))::BIGINT AS hyphen_tokens
FROM text_lines GROUP BY file_name
"""

# Reference SQL (DuckDB): the 100 most frequent tokens.
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM ({WORD_FREQUENCIES_SQL})
ORDER BY word_count DESC, word LIMIT 100
"""

# Reference SQL (DuckDB): files containing each token and its occurrences.
WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_name) AS file_count, count(*) AS word_count
FROM (SELECT file_name, unnest({_SPACE_TOKENS_SQL}) AS word FROM text_lines)
GROUP BY word
"""


# Words listed for each file as its keywords.
KEYWORDS = 10

# Reference SQL (DuckDB): the ten words that characterise each file best.
FILE_KEYWORDS_SQL = """
WITH w AS (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM text_lines),
c AS (SELECT file_name, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT word, count(*) AS holders FROM c GROUP BY word),
s AS (SELECT file_name, c.word, occurrences,
             round(occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / holders), 6) AS score
      FROM c JOIN f ON c.word = f.word),
k AS (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank, word, occurrences, score
      FROM s WHERE score > 0)
SELECT * FROM k WHERE rank <= 10
"""


def line_count(lines: DataFrame) -> DataFrame:
    """Number of lines, blank lines included; 0 for no input."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def word_total(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Number of ``sep``-separated tokens over all lines, empty tokens included; 0 for no input."""
    return lines.agg(
        F.coalesce(F.sum(F.size(split_tokens("line", sep))), F.lit(0)).cast("bigint").alias("total_words")
    )


def tokens(lines: DataFrame, sep: str = " ", *keep: str) -> DataFrame:
    """One row per token (column ``word``), with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(split_tokens("line", sep)).alias("word"))


def word_frequencies(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Occurrences of each token over all lines (``word, word_count``); case and punctuation kept."""
    return tokens(lines, sep).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def tokenize_lines(lines: DataFrame, sep: str = " ") -> DataFrame:
    """One row per token: ``file_name, line_no, position`` (0-based) and ``token``."""
    return lines.select(
        "file_name", "line_no", F.posexplode(split_tokens("line", sep)).alias("position", "token")
    ).select("file_name", "line_no", F.col("position").cast("int"), "token")


def word_totals_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, space-separated tokens and hyphen-separated tokens."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.size(split_tokens("line", " "))).cast("bigint").alias("space_tokens"),
        F.sum(F.size(split_tokens("line", "-"))).cast("bigint").alias("hyphen_tokens"),
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked 1..k; ties go to the smaller token.

    The limit is applied as a top-k (each task keeps its k best), and the
    ranks are numbered over those k rows only.
    """
    best = top_rows(word_frequencies(lines), [F.desc("word_count"), F.asc("word")], k)
    rank = F.row_number().over(Window.orderBy(F.desc("word_count"), F.asc("word")))
    return best.select(rank.cast("int").alias("rank"), "word", "word_count")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per token: the number of files containing it and its total occurrences.

    Counted in two steps, first per (token, file) and then per token, so
    that distinct files are counted without a distinct aggregate.
    """
    per_file = tokens(lines, " ", "file_name").groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("n").cast("bigint").alias("word_count")
    )


def file_keywords(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words that characterise each file best: frequent in it, found in few others.

    The score is occurrences times ln(files / files with the word), so a word
    found in every file never appears.  Equal scores go to the smaller word.
    """
    per_file = tokens(lines, " ", "file_name").where("word != ''").groupBy("file_name", "word").agg(
        F.count("*").alias("occurrences")
    )
    spread = per_file.groupBy("word").agg(F.count("*").alias("holders"))
    files = lines.select("file_name").distinct().agg(F.count("*").alias("files"))
    rare = spread.crossJoin(F.broadcast(files)).where("holders < files")  # ``files`` is one row
    score = F.round(F.col("occurrences") * F.ln(F.col("files") / F.col("holders")), 6).alias("score")
    scored = per_file.join(rare, "word").select("file_name", "word", "occurrences", score).where("score > 0")
    return top_per_group(scored, ["file_name"], [F.desc("score"), F.asc("word")], k, "rank").select(
        "file_name", "rank", "word", "occurrences", "score"
    )


def line_count_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Number of lines of plain text files, read in parallel as lines."""
    return line_count(read_unnumbered_lines(spark, paths))


def word_frequencies_of_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Word frequencies of plain text files."""
    return word_frequencies(read_unnumbered_lines(spark, paths))


# Jobs over a folder of raw tables -------------------------------------------------------


def text_line_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines, blank lines included; 0 for no input."""
    return line_count(Tables(spark, tables_dir).text_lines)


def text_word_frequencies_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word frequencies of the corpus; with ``output_dir`` also written as ``word_frequencies``."""
    return finish(word_frequencies(Tables(spark, tables_dir).text_lines), output_dir, "word_frequencies")


def text_hyphen_word_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ``sep``-separated tokens over all lines, empty tokens included; 0 for no input."""
    return word_total(Tables(spark, tables_dir).text_lines, "-")


def text_space_word_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ``sep``-separated tokens over all lines, empty tokens included; 0 for no input."""
    return word_total(Tables(spark, tables_dir).text_lines, " ")


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: ``file_name, line_no, position`` (0-based) and ``token``."""
    return tokenize_lines(Tables(spark, tables_dir).text_lines)


def word_totals_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, space-separated tokens and hyphen-separated tokens."""
    return word_totals_per_file(Tables(spark, tables_dir).text_lines)


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent tokens, ranked 1..k; ties go to the smaller token."""
    return top_words(Tables(spark, tables_dir).text_lines)


def word_document_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: the number of files containing it and its total occurrences."""
    return word_document_frequency(Tables(spark, tables_dir).text_lines)


def file_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that characterise each text file best."""
    return file_keywords(Tables(spark, tables_dir).text_lines)
