"""Text normalization. Whitespace means Unicode whitespace unless stated otherwise."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space, which is what (?U)\s matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Caseless characters, plus additional Latin and Cyrillic letters with one-to-one case mappings.
_SIMPLE_CASE = r"[\p{Lo}\p{P}\p{Z}\p{Nd}\p{No}\p{Sm}\p{Sc}[\p{So}&&[^\u24b6-\u24e9]]\u0132-\u0148\u014a-\u017e\u0400-\u045f]"
# Temporary word delimiter for ``initcap``; safe to remove as long as the input contains no NUL.
_WORD_BREAK = "\0 "


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    # Most text has only single ASCII spaces, and checking is far cheaper than rewriting. Rewriting also fixes bad UTF-8.
    may_need_cleanup = text.rlike(r"[^ -~](?U)(?<=[\s\ufffd])") | text.contains("  ")
    return F.trim(
        F.when(may_need_cleanup, F.regexp_replace(text, r"(?U)\s+", " ")).otherwise(
            text
        )
    )


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    starts_with_visible_ascii = (text >= "!") & (text < "\x7f")
    return text.isNull() | ~(starts_with_visible_ascii | text.rlike(r"(?U)\S"))


def default_if_blank(text: Column | str, default: str) -> Column:
    """Trim ASCII spaces, returning ``default`` if the result is null or empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(default)


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``BAKER'S 3d`` becomes ``Baker'S 3D``.

    ``initcap`` only treats spaces as word boundaries, so a temporary delimiter is inserted
    before runs that follow any other character. Only letters change, and the operation
    is idempotent.
    """
    delimited = F.regexp_replace(text, r"[^\p{L} ](?=\p{L})", f"$0{_WORD_BREAK}")
    fast_path = F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))
    has_simple_casing = text.rlike(rf"\A(?:[\x01-\u012f]++|{_SIMPLE_CASE})*+\z")
    return F.when(has_simple_casing, fast_path).otherwise(_title_case_each_run(text))


def _title_case_each_run(text: Column) -> Column:
    """Title-case run by run: the slow path for case mappings that alter symbols or add combining marks."""

    def capitalize_run(run: Column) -> Column:
        normalized = F.regexp_replace(run, "(?<!^)İ", "i")
        capitalized = F.initcap(normalized)
        is_stable = ~capitalized.rlike(r"\P{L}") & (
            F.initcap(capitalized) == capitalized
        )
        return (
            F.when(~run.rlike(r"^\p{L}"), run)
            .when(is_stable, capitalized)
            .otherwise(F.lower(normalized))
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0), capitalize_run
        ),
        "",
    )


def fold_case(text: Column | str) -> Column:
    """Case-fold text for case-insensitive comparison, also matching ``ß`` with ``SS`` and ``İ`` with ``i``."""
    return F.replace(F.lower(F.upper(F.lower(text))), F.lit("i\u0307"), F.lit("i"))


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return true where the text contains any of ``keywords`` as a case-insensitive substring."""
    upper = F.upper(text)
    return reduce(
        operator.or_,
        (upper.contains(keyword.upper()) for keyword in keywords),
        F.lit(False),
    )


def first_contained(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return the first of ``keywords`` that the text contains, ignoring case, or null if none match."""
    upper = F.upper(text)
    return F.coalesce(
        *(F.when(upper.contains(keyword.upper()), keyword) for keyword in keywords)
    )


def header_name(text: Column) -> Column:
    """Normalize a column header: ``' Invoice  No'`` becomes ``invoice_no``."""
    return F.lower(F.translate(squeeze(text), " ", "_"))
