"""Tests that pseudonyms are valid, consistent, reversible and applied only to PII. All PII here is synthetic."""

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from surgecast.llm import queries
from surgecast.llm.feistel import permute
from surgecast.llm.pseudonyms import pseudonymize
from tests.llm.corpora import documents, collect_sorted, make_random_text

KEY = "a key made up for the test"
CARD_NUMBERS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "5500-0000-0000-0004",
    "3782 822463 10005",
    "4222222222222",
]
PHONE_NUMBERS = [
    "+1 (202) 555-0143",
    "202-555-0143",
    "(202) 555-0143",
    "+12025550143",
    "+44 20 7946 0958",
]
IP_ADDRESSES = ["192.0.2.17", "8.88.188.255", "0.0.0.0"]
DATES = {
    "2024-02-29": "%Y-%m-%d",
    "02/29/2024": "%m/%d/%Y",
    "29.02.2024": "%d.%m.%Y",
    "1900/01/01": "%Y/%m/%d",
}
EMAIL_ADDRESSES = [
    "jo.doe42@mail.example.com",
    "Jo.DOE42@mail.example.com",
    "zoë+news@example.org",
]
SOCIAL_SECURITY_NUMBERS = ["078-05-1120", "665-01-0001", "667-99-9999", "899-10-2000"]
PII_VALUES = [
    *CARD_NUMBERS,
    *PHONE_NUMBERS,
    *IP_ADDRESSES,
    *DATES,
    *EMAIL_ADDRESSES,
    *SOCIAL_SECURITY_NUMBERS,
]
LOOK_ALIKES = [
    *[
        "4111111111111112",
        "41111111111111111111111",
        "0.4111111111111111",
        "ab4111111111111111",
        "4111111111111111ab",
    ],
    *[
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "666-12-3456",
        "123-00-4567",
    ],
    *["version 2.0.", "in 1999, 42 of 100", "@handle", "a@b"],
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pseudonymize_texts(spark, texts: list, key: str = KEY, **options) -> list:
    result_df = pseudonymize(documents(spark, list(enumerate(texts))), key, **options)
    return [text for _, text in collect_sorted(result_df, "doc_id", "text")]


@pytest.fixture(scope="module")
def pseudonym(spark) -> dict[str, str]:
    return dict(zip(PII_VALUES, pseudonymize_texts(spark, PII_VALUES), strict=True))


def test_feistel_network_permutes_entire_domain(spark):
    df = spark.range(3 * 10 * 7).selectExpr(
        "array(id % 3, id div 3 % 10, id div 30) AS plain", "array(3, 10, 7) AS radices"
    )
    encrypted_df = df.withColumn(
        "hidden", permute(F.col("plain"), F.col("radices"), KEY, F.lit("t"))
    )
    rows = collect_sorted(
        encrypted_df,
        "plain",
        "hidden",
        permute(F.col("hidden"), F.col("radices"), KEY, F.lit("t"), inverse=True),
    )
    assert (
        sorted(ciphertext for _, ciphertext, _ in rows)
        == [plaintext for plaintext, _, _ in rows]
        == [decrypted for _, _, decrypted in rows]
    )
    assert sum(plaintext == ciphertext for plaintext, ciphertext, _ in rows) < 6


def test_pseudonyms_differ_from_input_but_preserve_format_and_validity(pseudonym):
    assert all(
        replacement != original and shape(replacement) == shape(original)
        for original, replacement in pseudonym.items()
    )
    for card in CARD_NUMBERS:
        reversed_digits = map(int, reversed(digits(pseudonym[card])))
        assert (
            sum(
                sum(divmod(digit << (i % 2), 10))
                for i, digit in enumerate(reversed_digits)
            )
            % 10
            == 0
        )
    assert all(ipaddress.ip_address(pseudonym[address]) for address in IP_ADDRESSES)
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", pseudonym[ssn])
        for ssn in SOCIAL_SECURITY_NUMBERS
    )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert digits(pseudonym[CARD_NUMBERS[0]]) == digits(pseudonym[CARD_NUMBERS[1]])
    assert len({digits(pseudonym[phone])[-10:] for phone in PHONE_NUMBERS[:4]}) == 1
    assert (
        len(
            {
                datetime.datetime.strptime(pseudonym[date], date_format)
                for date, date_format in DATES.items()
            }
        )
        == 2
    )
    assert pseudonym[EMAIL_ADDRESSES[0]] == pseudonym[EMAIL_ADDRESSES[1]].lower()


def test_pii_in_long_texts_is_replaced_and_reversible_only_with_same_key(
    spark, pseudonym
):
    def make_texts(values) -> list[str]:
        return [
            f"{make_random_text(0, 20000)} {separator.join(values)}."
            for separator in (" ", ", ", "!!\n", "é ")
        ]

    pseudonymized = pseudonymize_texts(spark, make_texts(PII_VALUES))
    assert pseudonymized == make_texts(pseudonym.values())
    assert pseudonymize_texts(spark, pseudonymized, inverse=True) == make_texts(
        PII_VALUES
    )
    assert not set(pseudonymize_texts(spark, PII_VALUES, "another key")) & set(
        pseudonym.values()
    )


def test_non_pii_edge_case_rows_and_other_columns_are_unchanged(spark):
    docs = documents(
        spark,
        [
            (None, None),
            (None, ""),
            (-1, "twice"),
            (-1, "twice"),
            *enumerate(LOOK_ALIKES),
        ],
    )
    assert collect_sorted(pseudonymize(docs, KEY)) == collect_sorted(docs)
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, "")


def test_query_replaces_only_pii_in_sample_corpus(spark, corpus_dir, corpus):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        rows = queries.pseudonymized_documents(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and any(row.n_replaced for row in rows)
    for row in rows:
        before, after = corpus[row.doc_id], row.text or ""
        assert shape(after) == shape(before) and (after != before) == (
            row.n_replaced > 0
        )
        assert not any(
            value in after
            for value in re.findall(r"\S+@\S+|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}", before)
        )
