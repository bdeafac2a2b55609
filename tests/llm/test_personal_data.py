"""Tests for PII replacement. All names, addresses and numbers are synthetic."""

import hashlib
import hmac
import re

import pytest
from pyspark.sql.functions import lit

from syllabase.llm import personal_data, queries
from syllabase.llm.personal_data import (
    GIVEN_NAMES,
    assign_surrogates,
    replace_personal_data,
)
from tests.llm.support import collect_by_id, documents, create_df, read_texts

TEXTS = [
    "mail jo.12@example.org or JO.12@EXAMPLE.ORG, not al.34@example.org.",
    "+1 (202) 555-0143 | 202.555.0143 | 4111 1111 1111 1111 | 4111111111111111"
    " | 192.0.2.17 | 000-12-3456",
    "Dr. Anna Weber met John. Later Weber left, as Anna does.",
    "Ольга Петрова и Иван Петров",
    "Version 2.0 of 2024-03-01 cost 1,200.50, or 1.2.3.4.5 in Weber's Annals.",
]


@pytest.fixture(scope="module")
def replaced(spark):
    return collect_by_id(
        replace_personal_data(documents(spark, TEXTS), "made-up secret")
    )


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_email_surrogates_preserve_format_and_match_case_insensitively(replaced):
    first, uppercase, other = re.findall(r"\S+@\w+\.(?:org|ORG)", replaced[0].text)
    assert shape(replaced[0].text) == shape(TEXTS[0])
    assert (
        first == uppercase.lower() != other
        and first not in TEXTS[0]
        and other not in TEXTS[0]
    )


def test_number_surrogates_preserve_format_and_validity(replaced):
    phone, dotted_phone, card, card_digits, ip_address, national_id = surrogates = (
        replaced[1].text.split(" | ")
    )
    originals = TEXTS[1].split(" | ")
    assert replaced[1].replaced == [
        "phone",
        "phone",
        "card",
        "card",
        "ip_address",
        "national_id",
    ]
    assert not set(surrogates) & set(originals)
    assert list(map(shape, [*surrogates[:4], national_id])) == list(
        map(shape, [*originals[:4], originals[5]])
    )
    assert re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(".", "")
    assert card.replace(" ", "") == card_digits and card_digits[0] == "4"
    luhn_terms = [int(digit) * (2 - i % 2) for i, digit in enumerate(card_digits)]
    assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    assert [int(octet) < 256 for octet in ip_address.split(".")] == [True] * 4


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"Dr\. (\w+) ([A-Z][a-z]{4}) met (\w+)\. Later \2 left, as \1 does\."
    given_name, family_name, other_name = re.fullmatch(
        pattern, replaced[2].text
    ).groups()
    assert (
        given_name in GIVEN_NAMES["ina"].split()
        and other_name in GIVEN_NAMES["ert"].split()
    )
    assert given_name != "Anna" and family_name != "Weber" and other_name != "John"
    cyrillic_match = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+ов)а и (\w+) \2", replaced[3].text
    )
    assert (
        cyrillic_match[1] in GIVEN_NAMES["ина"].split()
        and cyrillic_match[3] in GIVEN_NAMES["ий"].split()
    )
    assert cyrillic_match[2] != "Петров"


def test_multipart_names_are_fully_replaced(spark):
    name = "[A-Z][a-z]+"
    cases = {
        "John F. Quibble wrote. Quibble left.": rf"{name} F\. ({name}) wrote\. \1 left\.",
        "Mary O'Quibble's hat": rf"{name} [A-Z]'{name}'s hat",
        "Dr. Zeldina Quibble came": rf"Dr\. {name} {name} came",
        "Anna Maria van der Quibble": rf"{name} {name} van der {name}",
        "Juan Zeldina Quibble-Oz": rf"{name} {name} {name}-{name}",
        "Anna Zeldina Prof. J.R. Quibble": rf"{name} {name} Prof\. J\.R\. {name}",
    }
    actual = collect_by_id(
        replace_personal_data(documents(spark, cases), "made-up secret"), "text"
    )
    for doc_id, pattern in enumerate(cases.values()):
        assert re.fullmatch(pattern, actual[doc_id])
        assert not re.search("Quibble|Zeldina", actual[doc_id])


def test_text_without_pii_is_unchanged(replaced):
    assert (replaced[4].text, replaced[4].replaced) == (TEXTS[4], [])


def test_surrogates_depend_on_secret_but_not_on_other_documents(spark, replaced):
    single_doc_df = documents(spark, TEXTS[:1])
    assert (
        replace_personal_data(single_doc_df, "made-up secret").first().text
        == replaced[0].text
    )
    assert (
        replace_personal_data(single_doc_df, "another one").first().text
        != replaced[0].text
    )
    digest = spark.range(1).select(personal_data._hmac("key", lit("é"))).first()[0]
    assert digest == hmac.digest(
        hashlib.sha256(b"key").digest(), "é".encode(), "sha256"
    )


def test_surrogates_are_unique_and_differ_from_originals_when_pool_is_exhausted(spark):
    family_names = [
        consonant + vowel for consonant in "BCDFGHKLMNPRSTVZ" for vowel in "aeio"
    ]
    given_names = GIVEN_NAMES["ία"].split()
    rows = [("family_name", name) for name in family_names] + [
        ("given_name", name) for name in given_names
    ]
    entities = create_df(spark, rows, "kind string, value string")
    surrogates = {
        row.value: row.surrogate
        for row in assign_surrogates(entities, "made up").collect()
    }
    assert len(set(surrogates.values())) == len(rows)
    assert not set(surrogates.values()) & set(family_names) and all(
        surrogates[name] != name for name in given_names
    )


def test_no_pii_remains_in_sample(spark, sample):
    pii_pattern = re.compile(
        r"\d+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+\b"
    )
    actual = collect_by_id(queries.surrogate_texts(spark, sample))
    for doc_id, text in read_texts(sample).items():
        assert not any(
            value in actual[doc_id].text for value in pii_pattern.findall(text)
        )
        assert (actual[doc_id].text == text) == (not pii_pattern.search(text))
