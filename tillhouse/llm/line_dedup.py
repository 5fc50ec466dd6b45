"""Deduplicate sequences of lines across a corpus, keeping the first occurrence of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.documents import join_results, row_key, select_texts
from tillhouse.llm.expressions import evaluate_once, index_range
from tillhouse.llm.grouping import find_duplicates
from tillhouse.sources.tables import set_aside

_PADDING = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and list the zero-based line numbers in ``removed_lines``.

    Sliding windows of ``window_lines`` consecutive lines are compared, ignoring blank lines and leading or
    trailing whitespace. The first occurrence of a window, ordered by ``doc_id`` and then position, is kept.
    All lines spanned by a later occurrence are removed, even within the same document.

    - Null, empty and short texts have no windows and are unchanged. Long texts are searched in full.
    - If all lines are removed, the row is kept with empty text.
    - Rows with the same ``doc_id`` and text count as one document and get the same result. Different texts
      with the same id are ordered by hash, and a null ``doc_id`` sorts first.
    - Other columns pass through, except an existing ``removed_lines``. Empty input returns no rows.
    """
    if window_lines < 1:
        raise SettingsError("A window needs at least one line")
    windows = select_texts(docs).select(
        row_key("text"), F.inline(_hash_line_windows(F.col("text"), window_lines))
    )
    occurrences = set_aside(
        windows.select(
            "hash", "check", F.struct("row_key.*", "start", "end").alias("place")
        ),
        "windows",
    )
    duplicates = (
        find_duplicates(occurrences, ["hash", "check"], "place")
        .filter("place <> first")
        .select("place.*")
    )
    duplicate_lines = duplicates.selectExpr(
        "struct(doc_id, content) as row_key", "explode(sequence(start, end)) as line"
    )
    removals = duplicate_lines.groupBy("row_key").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )

    text = F.col("text").cast("string")
    removed = F.col("removed_lines")
    return join_results(docs, row_key("text"), removals).withColumns(
        {
            "text": F.when(removed.isNull(), text).otherwise(
                _remove_lines(text, removed)
            ),
            "removed_lines": F.coalesce(removed, F.array().cast("array<int>")),
        }
    )


def _hash_line_windows(text: Column, size: int) -> Column:
    """Return each window's 128-bit hash, as two 64-bit halves, and its first and last line numbers."""

    def to_numbered_line(line: Column, number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_PADDING)).alias("line"), number.alias("number")
        )

    def hash_window(lines: Column, start: Column) -> Column:
        entries = [F.get(lines, start + offset) for offset in range(size)]
        contents = [entry["line"] for entry in entries]
        return F.struct(
            F.xxhash64(*contents).alias("hash"),
            F.xxhash64(F.lit(size), *contents).alias("check"),
            entries[0]["number"].alias("start"),
            entries[-1]["number"].alias("end"),
        )

    non_blank = F.filter(
        F.transform(F.split(text, "\n"), to_numbered_line),
        lambda entry: entry["line"] != "",
    )
    return evaluate_once(
        non_blank,
        lambda lines: F.transform(
            index_range(F.size(lines) - size + 1), lambda i: hash_window(lines, i)
        ),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), line_numbers),
            lambda i: F.get(lines, i),
        )

    return F.array_join(evaluate_once(F.split(text, "\n"), filter_lines), "\n")
