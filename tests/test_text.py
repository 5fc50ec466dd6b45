"""Tests for text normalization, checked against Python's string methods on deliberately messy synthetic input."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate
from tillhouse.functions.sales import NON_COMMERCIAL_WORDS, is_non_commercial
from tillhouse.functions.text import (
    WHITE_SPACE,
    default_if_blank,
    first_contained,
    fold_case,
    header_name,
    is_blank,
    squeeze,
    strip,
    title_case,
)


def random_texts(alphabet: str) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 12])))
        for _ in range(2000)
    ]


def test_whitespace_matches_unicode_definition():
    # Python also treats four ASCII separators as whitespace; Unicode does not.
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    ) - set("\x1c\x1d\x1e\x1f")


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (strip, str.strip),
        (squeeze, lambda text: " ".join(text.split())),
        (is_blank, lambda text: not text.strip()),
    ],
    ids=["strip", "squeeze", "is_blank"],
)
def test_whitespace_handling(spark, expression, expected):
    texts = (
        random_texts("ab!é\u200b    " + WHITE_SPACE)
        + random_texts("a  ")
        + [" x " * 5000]
    )
    assert evaluate(spark, expression, texts) == {
        text: expected(text) for text in texts
    }


def test_title_case_changes_only_letters_and_is_idempotent(spark):
    expected = {
        "İZMİR": "İzmir",
        "MKⅡ ⓐⒷ": "MkⅡ ⓐⒷ",
        "ΟΔΟΣ 3δ": "Οδος 3Δ",
        "ǰA ŉA": "ǰa ŉa",
    }
    assert evaluate(spark, title_case, expected) == expected
    cased_letters = [
        letter for letter in map(chr, range(0x2D00)) if letter.lower() != letter.upper()
    ]
    first_pass = evaluate(
        spark, title_case, [f"{letter}a b{letter}c" for letter in cased_letters]
    ).values()
    assert evaluate(spark, title_case, first_pass) == {
        text: text for text in first_pass
    }


@pytest.mark.parametrize(
    "spellings",
    [("Türkiye", "TÜRKİYE", "TÜRKIYE"), ("Großland", "GROSSLAND", "GROẞLAND")],
)
def test_fold_case_normalizes_case_variants(spark, spellings):
    assert len(set(evaluate(spark, fold_case, spellings).values())) == 1


def test_title_case_capitalizes_each_run_of_letters(spark):
    texts = random_texts("abABéÉжЖ  3'-(.") + ["BAKER'S 3d café", "long-WORD " * 2000]
    assert evaluate(spark, title_case, texts) == {text: text.title() for text in texts}


def test_uncased_letters_are_not_word_boundaries(spark):
    assert evaluate(spark, title_case, ["茶POT", "茶 POT", None]) == {
        "茶POT": "茶pot",
        "茶 POT": "茶 Pot",
        None: None,
    }


def test_title_case_uses_fallback_only_for_special_casing(spark, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.functions.text._title_case_each_run",
        lambda text: F.lit("run by run"),
    )
    fast_path_cases = {
        "TEA-POT 茶": "Tea-Pot 茶",
        "BAKER’S™ 5€": "Baker’S™ 5€",
        "ŁÓDŹ/ЧАЙ": "Łódź/Чай",
    }
    expected = fast_path_cases | dict.fromkeys(
        ["İZMİR", "MKⅡ", "ⓐ", "ŉA", "A\0 B"], "run by run"
    )
    assert evaluate(spark, title_case, expected) == expected


def test_squeeze_replaces_invalid_utf8(spark):
    invalid_utf8 = F.unhex(F.lit("41FF")).cast("string")
    assert spark.range(1).select(F.hex(squeeze(invalid_utf8))).first() == ("41EFBFBD",)


def test_default_if_blank_replaces_only_null_empty_or_spaces(spark):
    expected = {
        None: "Unknown",
        "": "Unknown",
        "  ": "Unknown",
        "\t": "\t",
        " Mug ": "Mug",
    }
    assert (
        evaluate(spark, lambda text: default_if_blank(text, "Unknown"), expected)
        == expected
    )


def test_header_names(spark):
    expected = {" Invoice \xa0No\t": "invoice_no", "StockCode": "stockcode", "": ""}
    assert evaluate(spark, header_name, expected) == expected


def test_non_commercial_keywords_match_substrings(spark):
    expected = {
        "Dotcom Postage": True,
        "Checked Napkin": True,
        "?": True,
        "??": False,
        "N/A": False,
        "Mug": False,
    }
    assert evaluate(spark, is_non_commercial, expected) == expected


def test_first_contained_matches_in_keyword_order(spark):
    expected = {"damaged gift sample": "SAMPLE", "Mug": None}
    assert (
        evaluate(
            spark, lambda text: first_contained(text, NON_COMMERCIAL_WORDS), expected
        )
        == expected
    )
