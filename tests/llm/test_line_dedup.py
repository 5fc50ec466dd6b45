import random

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.line_dedup import remove_repeated_lines


def brute_force(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            content = tuple(lines[index].strip() for index in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        result.append((doc_id, "\n".join(remaining_lines), sorted(removed)))
    return result


def test_random_and_very_long_texts_match_brute_force(spark):
    rng = random.Random(0)
    lines = [*"abcdefg", " a", "b\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    rows.append((999, "\n".join(f"line {index % 30_000}" for index in range(40_000))))
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == brute_force(rows)


def test_merges_overlapping_windows_and_keeps_shorter_duplicates(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "b\nc\nd"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [rows[0], (2, "x\ny"), rows[2], (4, "")]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (None, "x\ny\nz"),
        (4, "x\ny\nz\nw"),
        (4, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeated_lines(docs.selectExpr("*", "7 as Removed_Lines"))
    assert (
        result_df.columns == [*docs.columns, "removed_lines"]
        and result_df.first()[CONFLICTING_COLUMNS[0]] == "other"
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[4],
        *rows[:4],
        (4, "other"),
        (4, "w"),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
