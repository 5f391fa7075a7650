"""Tests that pseudonymisation is format-preserving, deterministic and reversible with the key.

All keys, numbers, addresses and tokens here are synthetic test data.
"""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterlake.llm.feistel import Permutation
from meterlake.llm.pseudonyms import pseudonymise, replace_personal_data
from tests.llm.corpora import documents, generate_text, collect_sorted_rows

KEY = b"a key made up for the tests"

VALID_IDENTIFIERS = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "BE68 5390 0754 7034 BIC"),
    ("ssn", "078-05-1120"),
    ("ip_address", "192.0.2.44"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "212-555-0187"),
    ("phone", "+44 20 7946 0958"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("email", "Émile.Doe+7@mail3.example.com"),
    ("secret", 'TOKEN = "0123456789abcdef0123456789abcdef"'),
]
INVALID_IDENTIFIERS = [
    *(
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120",
        "192.0.2.256",
        "1.2.3.4.5",
    ),
    *(
        "01.2.3.4",
        "2023-02-29",
        "31.04.1999",
        "CC BY-NC 4.0.",
        "3.4111111111111111",
        "+1 234",
    ),
    *(
        "a@b",
        "password: unguessableword 1",
        "ISBN 978-3-16-148410-0",
        "in 1999, 12 of 30",
    ),
]


def replaced(text, key=KEY, backwards=False):
    return replace_personal_data(text, Permutation(key, backwards))


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1_000])
def test_feistel_network_is_invertible_permutation_without_fixed_points(size):
    outputs = [Permutation(KEY).number("test", value, size) for value in range(size)]
    assert sorted(outputs) == list(range(size)) and all(
        n != output for n, output in enumerate(outputs)
    )
    inverse = Permutation(KEY, backwards=True)
    assert [inverse.number("test", output, size) for output in outputs] == list(
        range(size)
    )


def test_rejects_short_key_and_omits_key_from_repr():
    with pytest.raises(ValueError, match="16 bytes"):
        Permutation(b"short")
    assert "made up" not in repr(Permutation(KEY))


@pytest.mark.parametrize(("kind", "value"), VALID_IDENTIFIERS)
def test_valid_identifier_gets_format_preserving_pseudonym(kind, value):
    text = f"See ({value}), or {value}###"
    pseudonymised, counts = replaced(text)
    assert (
        counts == {kind: 2}
        and value not in pseudonymised
        and shape(pseudonymised) == shape(text)
    )
    assert pseudonymised.count(replaced(value)[0]) == 2
    assert replaced(pseudonymised, backwards=True) == (text, counts)
    assert replaced(text, KEY + b"!")[0] != pseudonymised


@pytest.mark.parametrize("text", INVALID_IDENTIFIERS)
def test_invalid_identifier_is_unchanged(text):
    assert replaced(text) == (text, {})


@settings(deadline=None)
@given(st.lists(st.sampled_from(VALID_IDENTIFIERS), max_size=6))
def test_replaces_all_adjacent_identifiers(identifiers):
    pseudonymised, counts = replaced(" ".join(value for _, value in identifiers))
    assert sorted(counts.elements()) == sorted(kind for kind, _ in identifiers)
    assert not any(value in pseudonymised for _, value in identifiers)


@settings(deadline=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    # May's abbreviation is the same as its full name, so treat it as the full form.
    month_year_format = "%B %Y" if day.month == 5 else "%b %Y"

    def format_variants(day):
        return f"{day} {day:%d.%m.%Y; %m/%d/%Y; %B} {day.day}, {day.year}; {day.day} {day:{month_year_format}}"

    pseudonymised, _ = replaced(format_variants(day))
    assert (
        pseudonymised
        == format_variants(date.fromisoformat(pseudonymised[:10]))
        != format_variants(day)
    )


def test_equal_values_share_a_pseudonym_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", replaced(text)[0])

    assert get_pseudonym_digits("4111-1111-1111-1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert (
        get_pseudonym_digits("+1 (212) 555-0187")
        == get_pseudonym_digits("+12125550187")
        == "1" + get_pseudonym_digits("212.555.0187")
    )
    assert replaced("JO@EXAMPLE.COM")[0].lower() == replaced("jo@example.com")[0]


def test_document_pseudonymisation_is_reversible_with_key(spark):
    long_text = (
        f"{generate_text(100_000, 1)} {'7' * 100_000} {'a.' * 50_000} jo@example.com"
    )
    texts = [None, "", "nothing here", "jo@example.com\n192.0.2.44", long_text]
    docs = documents(
        spark, [*enumerate(texts), (3, texts[3]), (None, "jo@example.com", None)]
    )

    pseudonymised_df = pseudonymise(docs, KEY)

    _, output_texts, total_counts, email_counts = zip(
        *collect_sorted_rows(
            pseudonymised_df, "doc_id", "text", "n_replaced", "n_email"
        )
    )
    assert (total_counts, email_counts) == (
        (1, 0, 0, 0, 2, 2, 1),
        (1, 0, 0, 0, 1, 1, 1),
    )
    assert list(output_texts[1:4]) == texts[:3] and all(
        output_texts[0] in text for text in output_texts[4:]
    )
    assert collect_sorted_rows(
        pseudonymise(pseudonymised_df, KEY, undo=True), *docs.columns
    ) == collect_sorted_rows(docs)


def test_preserves_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8.
    docs = spark.range(1).select(lit(b"\xff 192.0.2.44").cast("string").alias("text"))
    pseudonymised = (
        pseudonymise(docs, KEY).select(col("text").cast("binary")).first()[0]
    )
    assert pseudonymised == b"\xff " + replaced("192.0.2.44")[0].encode()
