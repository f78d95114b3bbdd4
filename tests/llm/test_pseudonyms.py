"""Test that pseudonyms are format-preserving, valid, consistent for equal values and reversible.

All numbers, dates and addresses are synthetic test data.
"""

import ipaddress
import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, length, lit

from tests.comparing import assert_rows
from tests.llm.made_up import make_documents, make_edge_case_documents
from tests.made_up import get_physical_plan
from triplake.llm import jobs
from triplake.llm.feistel import permute
from triplake.llm.pseudonyms import pseudonymize
from triplake.session import scoped_settings
from triplake.sources.dataset import read_table

VALID_PII = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        "+1 (415) 555-0134",
        "415.555.0134",
        "+14155550134",
        "+1 015 555 0134",
        "+44 20 7946 0958",
    ],
    "ipv4": ["192.0.2.17", "255.100.99.10"],
    "date": ["1984-02-29", "02/29/1984", "29.02.1984", "2099-12-31"],
    "email": [
        "Jo.Doe+7@mail.example.com",
        "jo.doe+7@example.org",
        "éloß.90@example.org",
    ],
}
INVALID_PII = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-45-6789",
    "123-00-6789",
    "(015) 555-0134",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "1985-02-29",
    "x4111111111111111",
    "version 2.0",
    "me@home",
]
DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d %b %Y", "%d-%b-%Y", "%b %d, %Y"]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text):
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


@pytest.fixture(scope="module")
def replaced(spark):
    values = [value for values in VALID_PII.values() for value in values]
    docs = make_documents(
        spark, [f"\U0001f600 see {value}, or {value}." for value in values]
    )
    rows = sorted(pseudonymize(docs, "one secret").collect())
    for row in rows:
        first, second = row.pseudonyms
        assert (
            first == second
            and row.text == f"\U0001f600 see {first.value}, or {first.value}."
        )
        assert values[row.doc_id] in VALID_PII[first.kind] and row.n_replaced == 2
    return {
        value: row.pseudonyms[0].value for value, row in zip(values, rows, strict=True)
    }


def test_pseudonyms_differ_but_preserve_format_and_validity(replaced):
    assert all(new != old and shape(new) == shape(old) for old, new in replaced.items())
    assert all(passes_luhn(replaced[card]) for card in VALID_PII["card"])
    assert all(ipaddress.ip_address(replaced[address]) for address in VALID_PII["ipv4"])
    for iban in (replaced[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        replaced["4111 1111 1111 1111"].replace(" ", "") == replaced["4111111111111111"]
    )
    assert (
        len(
            {
                re.sub(r"\D", "", replaced[phone])[-10:]
                for phone in VALID_PII["phone"][:3]
            }
        )
        == 1
    )
    assert (
        len({replaced[address].lower()[:8] for address in VALID_PII["email"][:2]}) == 1
    )
    pseudonymized_date = date.fromisoformat(replaced["1984-02-29"])
    assert replaced["02/29/1984"] == f"{pseudonymized_date:%m/%d/%Y}"
    assert replaced["29.02.1984"] == f"{pseudonymized_date:%d.%m.%Y}"


def test_invalid_pii_is_unchanged(spark):
    result_df = pseudonymize(make_documents(spark, INVALID_PII), "one secret")
    assert_rows(result_df, [(n, text, 0, []) for n, text in enumerate(INVALID_PII)])


def test_restore_requires_same_secret(spark, replaced):
    docs = make_documents(spark, replaced.values())
    correct_secret_texts, wrong_secret_texts = (
        [row.text for row in sorted(pseudonymize(docs, secret, restore=True).collect())]
        for secret in ("one secret", "another")
    )
    assert correct_secret_texts == list(replaced) and not set(wrong_secret_texts) & set(
        replaced
    )


def test_feistel_network_permutes_entire_domain(spark):
    digits = expr("array(id % 7, id div 7 % 10, id div 70)")
    permuted = permute(digits, lit([7, 10, 13]), lit("a key"))
    before, after = zip(
        *spark.range(7 * 10 * 13).select(digits, permuted).collect(), strict=True
    )
    assert sorted(after) == sorted(before)
    assert sum(old == new for old, new in zip(before, after, strict=True)) < 10


def test_job_round_trips_without_python_udfs_or_shuffle(spark, medium_data):
    with scoped_settings(spark, {jobs.PSEUDONYM_SECRET_SETTING: "one secret"}):
        result_df = jobs.pseudonymized_documents(spark, medium_data)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows = result_df.collect()
    original_rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    changed_rows = {row[:2] for row in rows} - set(original_rows)
    assert len(changed_rows) == sum(row.n_replaced > 0 for row in rows) > 20
    restored_df = pseudonymize(
        make_documents(spark, (row[:2] for row in rows)), "one secret", restore=True
    )
    assert_rows(restored_df.select("doc_id", "text"), original_rows)


def test_handles_edge_case_rows_and_empty_input(spark):
    pathological_docs = make_documents(
        spark, ["1" * 50_000, "a." * 50_000 + "@", "+2 " * 20_000]
    )
    docs = make_edge_case_documents(spark).unionByName(
        pathological_docs, allowMissingColumns=True
    )
    lengths_df = pseudonymize(docs, "one secret").select("doc_id", length("text"))
    assert_rows(
        lengths_df, [(row.doc_id, len(row.text or "")) for row in docs.collect()]
    )
    assert pseudonymize(make_documents(spark, []), "one secret").isEmpty()
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs, "")


@pytest.mark.parametrize(
    ("day_first", "slashed"), [(False, "%m/%d/%Y"), (True, "%d/%m/%Y")]
)
def test_date_has_same_pseudonym_in_every_format(spark, day_first, slashed):
    def render_formats(day):
        formatted = (day.strftime(fmt) for fmt in [*DATE_FORMATS, slashed])
        return "; ".join(
            [*formatted, "30 Feb 1984", "12 Man 1984", "Apr 31, 1984", "1984/13/01"]
        )

    dates = [date(1984, 2, 29), date(2001, 5, 3)]
    docs = make_documents(spark, map(render_formats, dates))
    pseudonymized = [
        row.text
        for row in sorted(pseudonymize(docs, "key", day_first=day_first).collect())
    ]
    for day, text in zip(dates, pseudonymized, strict=True):
        assert (
            text == render_formats(date.fromisoformat(text[:10])) != render_formats(day)
        )
    restored_df = pseudonymize(
        make_documents(spark, pseudonymized), "key", restore=True, day_first=day_first
    )
    assert [row.text for row in sorted(restored_df.collect())] == list(
        map(render_formats, dates)
    )
