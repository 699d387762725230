"""Tests for field path functions, type labels and PII keyword matching."""

import random

import pytest
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from lakecensus.functions import paths
from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import literal
from lakecensus.functions.types import type_label
from lakecensus.operators.frames import constant_frame
from tests import brute_force as slow


def apply(spark, column, field_paths):
    df = constant_frame(spark, ([path] for path in field_paths), field_path="string")
    return dict(df.select("field_path", column).collect())


PATH_FUNCTIONS = {
    paths.source_element: {".a.b": "a.b", "a.b": "a.b", "..a": ".a", "": ""},
    paths.attribute: {".a.B ": "B ", "a": "a", ".a.": "", "": ""},
    paths.holder: {".a.b.c": "b", ".a": "", "a": "", "a.b\n": "a"},
    paths.term: {".x.firstName": "firstname", "FIRST_ NAME": "firstname", ".x._": ""},
    paths.words: {".paxList.HTTPCode2x": ["pax", "list", "httpcode", "x"], ".氏名": []},
    paths.path_pattern: {
        ".m.C123456x.n": ".m.*.n",
        "123456..12345": "*..12345",
        ".a": ".a",
    },
    paths.self_and_ancestors: {".a.b": ["", ".a", ".a.b"], "a.": ["a", "a."]},
}


@pytest.mark.parametrize("function", PATH_FUNCTIONS)
def test_path_function(spark, function):
    expected = PATH_FUNCTIONS[function]
    assert apply(spark, function("field_path"), expected) == expected


def test_type_labels_are_untruncated_and_always_nullable():
    fares_type = MapType(StringType(), DecimalType(12, 2), False)
    dtype = (
        StructType()
        .add("a b", ArrayType(ByteType(), False), False)
        .add("fares", fares_type)
    )
    assert type_label(dtype) == (
        "StructType(StructField(a b,ArrayType(ByteType,true),true), "
        "StructField(fares,MapType(StringType,DecimalType(12,2),true),true))"
    )


def test_sql_literals_preserve_arbitrary_text(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "a\nb\t\0",
        "100%_",
        "😀",
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_keyword_lists_are_normalised_and_deduplicated():
    parsed = Keywords.parse(" First,,LAST , first,", "PRÉ", None)
    assert parsed == Keywords(("first", "last"), ("pré",), ())


def test_default_keywords_flag_pii_paths(spark):
    pair_matches = [
        ".secondName",
        ".dob",
        ".birthDate",
        ".containerName",
        ".passName.age",
        "EMAIL",
    ]
    parent_matches = [".phone.number", ".phone.home.num", "PHONE.NUM"]
    non_matches = [
        ".phoneNumber",
        ".x.phoneNum",
        ".phone.number.kind",
        ".phone.ext",
        ".name",
        "",
        ".",
    ]
    non_matches += [".contactPhone.mobile", ".passport.age"]
    expected = dict.fromkeys(pair_matches + parent_matches, "Y") | dict.fromkeys(
        non_matches, "N"
    )
    assert apply(spark, DEFAULT_KEYWORDS.path_flag(), expected) == expected


def test_only_strings_ints_and_bigints_are_classified(spark):
    labels = [
        "StringType",
        "IntegerType",
        "LongType",
        "DateType",
        "ArrayType(StringType,true)",
    ]
    rows = [(".dob", label) for label in labels]
    fields_df = constant_frame(spark, rows, field_path="string", data_type="string")
    flags = [
        row[0] for row in fields_df.select(DEFAULT_KEYWORDS.field_flag()).collect()
    ]
    assert flags == ["Y", "Y", "Y", "-", "-"]


@pytest.mark.parametrize(
    "keywords",
    [
        Keywords.parse("a%,(b", "c*,_", "ab"),
        Keywords.parse("", ".c,b", "a.,.b"),
        Keywords.parse("a", None, "b"),
        Keywords(),
    ],
)
def test_keywords_match_literally(spark, keywords):
    rng = random.Random(1)
    field_paths = {
        "".join(rng.choices("aAbc..%(*_", k=rng.randrange(9))) for _ in range(2000)
    }
    expected = {path: slow.is_personal(path, keywords) for path in field_paths}
    assert apply(spark, keywords.is_personal(), field_paths) == expected
    assert {path: keywords.matches(path) for path in field_paths} == expected


def test_keyword_matching_at_word_starts(spark):
    word_start_paths = [".firstName", ".FIRST_NAME", ".eMail", ".x2dob", "phone.num"]
    word_start_paths += [".conference.numbers"]
    mid_word_paths = [
        ".secondName",
        ".adobeBuild",
        ".firstname",
        ".FIRSTNAME",
        ".telephone.num",
    ]
    expected = dict.fromkeys(word_start_paths, True) | dict.fromkeys(
        mid_word_paths, False
    )
    assert (
        apply(spark, DEFAULT_KEYWORDS.is_personal_at_word_starts(), expected)
        == expected
    )
