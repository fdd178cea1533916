"""Tests for PII pseudonymisation. All names, addresses and numbers are synthetic."""

import ipaddress
import itertools
import re

import regex

from streetgauge.llm import queries
from streetgauge.llm.inputs import load
from streetgauge.llm.names import GIVEN_NAMES
from streetgauge.llm.pii import replace_personal_data
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows, table


def replace_pii(texts, key="key"):
    return collect_by_doc_id(replace_personal_data(documents(texts), key), "text")


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(number)))
        )
        % 10
        == 0
    )


def is_card_number(text):
    return text.isdigit() and text[0] in "23456" and passes_luhn(text)


def shape(text):
    return regex.sub(
        r"\p{Ll}", "a", regex.sub(r"\p{Lu}", "A", re.sub(r"\d", "0", text))
    )


def test_surrogates_preserve_type_and_format_and_are_deterministic_per_key():
    texts = [
        "+1 (212) 555-0100",
        "212.555.0100",
        "+49 30 1234 5678",
        "4111 1111 1111 1111",
        "4111111111111111",
    ]
    texts += [
        "Jo.Doe7@Mail.example.com",
        "jo.doe7@mail.example.com",
        "éa@mail.example.com",
    ]
    texts += ["203.0.113.25", "000-12-3456"]
    surrogates = replace_pii(texts)
    (
        phone,
        same_phone,
        intl_phone,
        card,
        same_card,
        email,
        same_email,
        same_domain_email,
        ip_address,
        _,
    ) = surrogates
    assert [shape(text) for text in surrogates] == [shape(text) for text in texts]
    assert extract_digits(phone) == "1" + extract_digits(
        same_phone
    ) and intl_phone.startswith("+49 ")
    assert extract_digits(card) == same_card and card[0] == "4" and passes_luhn(card)
    assert (
        email.lower() == same_email
        and same_email.split("@")[1]
        == same_domain_email.split("@")[1]
        != "mail.example.com"
    )
    assert ipaddress.ip_address(ip_address)
    assert not set(surrogates) & {*texts, *replace_pii(texts, "another key")}
    assert replace_pii(texts[::-1]) == surrogates[::-1]


def test_invalid_card_numbers_get_surrogates_that_fail_luhn_check():
    invalid_numbers = [
        number
        for number in map(str, range(4111111111111100, 4111111111111200))
        if not passes_luhn(number)
    ]
    texts = [
        *invalid_numbers,
        "9111111111111110",
        "0111111111111119",
        "4111-1111-1111-1100",
    ]
    result = replace_personal_data(documents(texts), "key")
    surrogates = collect_by_doc_id(result, "text")
    assert collect_by_doc_id(result, "entities") == [["account"]] * len(texts)
    assert list(map(shape, surrogates)) == list(map(shape, texts)) and not any(
        map(passes_luhn, surrogates)
    )
    assert (
        len(set(surrogates) - set(texts)) == len(texts)
        and extract_digits(surrogates[-1]) == surrogates[0]
    )


def test_name_surrogates_preserve_gender_script_and_coreference():
    texts = [
        "Mary Smith met Dr. John Smith-Jones. Then Smith told Mary.",
        "Ms. Smith",
        "Анна Иванова и Иван Иванов",
    ]
    english, titled, russian, greek, non_pii = replace_pii(
        [*texts, "Νίκος Παπαδόπουλος", "Smith is a trade. Mary is a name."]
    )
    female_name, surname, male_name, second_surname = re.fullmatch(
        r"(\w+) (\w+) met Dr\. (\w+) \2-(\w+)\. Then \2 told \1\.", english
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                second_surname,
                "Mary",
                "Smith",
                "John",
                "Jones",
            }
        )
        == 8
        and titled == f"Ms. {surname}"
    )
    ru_female_name, _, ru_male_name = regex.fullmatch(
        r"(\w+) (\p{Cyrillic}{4})ова и (\w+) \2ов", russian
    ).groups()
    assert (
        ru_female_name in GIVEN_NAMES["Cyrillic", "female"]
        and ru_male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert "Иванов" not in russian and regex.fullmatch(
        r"(?!Νίκος)\p{Greek}+ \p{Greek}{10}ος", greek
    )
    assert non_pii == "Smith is a trade. Mary is a name."


def test_surrogates_do_not_collide_when_short_values_are_exhausted():
    addresses = [
        ".".join(octets) for octets in itertools.product("0123456789", repeat=4)
    ]
    forwards, backwards = (
        text.split(" é ")
        for text in replace_pii([" é ".join(addresses), " é ".join(addresses[::-1])])
    )
    assert forwards == backwards[::-1]
    assert len(
        {str(ipaddress.ip_address(address)) for address in forwards} - set(addresses)
    ) == len(addresses)


def test_preserves_non_pii_text_and_edge_case_rows():
    non_pii_texts = [None, "", " \n", "1.2.3.4.5, 300.1.1.1, 2014-07-18, a@b"]
    non_pii_texts += [
        "1405641600000, 0.1428571428571428, 91111111111111110, 2011 2012 2013 2014, 1998-1999-2000-2001"
    ]
    non_pii_texts += ["x" * 500_000, "1" * 100_000]
    non_pii_rows = [(i, text, None, None, None) for i, text in enumerate(non_pii_texts)]
    pii_rows = [
        (doc_id, f"\U0001f600 10.0.0.{octet}!", "en", "web", 1)
        for doc_id in (None, 9)
        for octet in (1, 1, 2)
    ]
    docs = with_conflicting_columns(table(DOCUMENTS_SCHEMA, non_pii_rows + pii_rows))
    result = replace_personal_data(docs, "key")
    assert result.columns == [*docs.columns, "entities"]
    actual = collect_rows(result, "doc_id", "text", "entities")
    assert sorted(row for row in actual if not row[2]) == [
        (i, text, []) for i, text in enumerate(non_pii_texts)
    ]
    changed_texts = [text for _, text, entities in actual if entities == ["ip"]]
    assert (
        len(changed_texts) == 6
        and len(set(changed_texts) - {row[1] for row in pii_rows}) == 2
    )


def test_empty_input():
    assert replace_pii([]) == []


def test_query_replaces_all_pii_and_preserves_other_text(spark, tables):
    pii_pattern = (
        r"[\w.]+@[\w.]*\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    result = queries.pseudonymised_documents(spark, tables)
    assert "Python" not in get_query_plan(result)
    replacements = set()
    for old, new in zip(
        collect_by_doc_id(load(spark, tables, "documents"), "text"),
        collect_by_doc_id(result, "text"),
        strict=True,
    ):
        assert re.split(pii_pattern, old) == re.split(pii_pattern, new)
        replacements |= set(
            zip(re.findall(pii_pattern, old), re.findall(pii_pattern, new), strict=True)
        )
    assert all(
        old != new and shape(old)[0] == shape(new)[0] for old, new in replacements
    )
    assert all(is_card_number(old) == is_card_number(new) for old, new in replacements)
    assert (
        len({old for old, _ in replacements})
        == len({new for _, new in replacements})
        == len(replacements)
        > 50
    )
