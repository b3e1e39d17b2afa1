"""All numbers, dates and addresses in these tests are synthetic."""

import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from holdshort.llm import queries
from holdshort.llm.pseudonyms import permute, pseudonymize
from holdshort.sources.small import create_local_df
from tests.llm.corpus import assert_no_python_udfs, documents, prose
from tests.support import collect_sorted_rows

PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "ssn": ["123-45-6789", "667-01-0001"],
    "ip": ["192.0.2.17", "0.0.0.0"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "February 29, 1984",
        "29 February 1984",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "email": ["jo.doe42@mail.example.com", "JO.DOE42@mail.example.com"],
}
NON_PII_VALUES = (
    "4111111111111112 666-12-3456 000-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 31.04.2020 v 2.0 "
    "GB00WEST12345698765432 x4111111111111111 41111111111111111111111 user@host 12345 +3 @"
)


def run_pseudonymization(spark, texts, key="key"):
    result_df = pseudonymize(documents(spark, enumerate(texts)), key)
    return sorted(result_df.collect())


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    doubled = (
        int(digit) << i % 2 for i, digit in enumerate(extract_digits(number)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    by_kind = {kind: [] for kind in PII_VALUES}
    for (kind, value), row in zip(
        cases, run_pseudonymization(spark, [f"é: {pii}." for _, pii in cases])
    ):
        ((detected_kind, pseudonym),) = row.pseudonyms
        assert (detected_kind, row.text) == (
            kind,
            f"é: {pseudonym}.",
        ) and pseudonym != value
        by_kind[kind].append(pseudonym)
    return by_kind


def test_pseudonyms_preserve_format_and_pass_validation(pseudonyms):
    for kind in ("card", "iban", "ssn", "phone"):
        assert re.sub(r"\d", "9", str(pseudonyms[kind])) == re.sub(
            r"\d", "9", str(PII_VALUES[kind])
        )
    assert all(map(passes_luhn, pseudonyms["card"])) and all(
        map(passes_mod_97, pseudonyms["iban"])
    )
    assert all(ipaddress.ip_address(ip).version == 4 for ip in pseudonyms["ip"])
    assert re.fullmatch(
        r"[a-z]{2}\.[a-z]{3}\d\d@mail\.example\.com", pseudonyms["email"][0]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(pseudonyms):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower()
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


@pytest.mark.parametrize("radices", [[7], [10, 10, 10], [3, 26, 2, 5]])
def test_permute_is_bijective(spark, radices):
    domain = [(list(symbols),) for symbols in product(*map(range, radices))]
    df = create_local_df(spark, domain, "symbols array<int>")
    permuted_df = df.select(permute(col("symbols"), lit(radices), lit("key")))
    assert collect_sorted_rows(permuted_df) == domain


def test_pseudonyms_are_unique_valid_and_key_dependent(spark):
    dates = " ".join(
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 37)
    )
    ssns = " ".join(f"{area:03d}-01-0001" for area in range(1, 900) if area != 666)
    new_dates, new_ssns = (
        row.text.split() for row in run_pseudonymization(spark, [dates, ssns])
    )
    assert len(set(new_dates)) == len(dates.split()) and len(set(new_ssns)) == 898
    assert all(1900 <= date.fromisoformat(day).year <= 2099 for day in new_dates)
    assert not any(re.search("^000|^666|^9|-00-|-0000", ssn) for ssn in new_ssns)
    assert (
        run_pseudonymization(spark, [ssns], "another key")[0].text.split() != new_ssns
    )


def test_non_pii_text_is_unchanged(spark):
    texts = [None, "", NON_PII_VALUES, prose(1), "a." * 100_000 + "@", "1 " * 100_000]
    assert [row[1:] for row in run_pseudonymization(spark, texts)] == [
        (text, 0, []) for text in texts
    ]


def test_detects_adjacent_pii_at_end_of_long_text(spark, pseudonyms):
    def make_text(values):
        samples = (
            values[kind][0] for kind in ("phone", "card", "card", "ip", "email", "date")
        )
        return f"{prose(1, 100_000)} {' '.join(samples)}T10:30"

    result_df = pseudonymize(
        documents(spark, [(None, make_text(PII_VALUES))] * 2), "key"
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_replaced")
        == [(None, make_text(pseudonyms), 6)] * 2
    )


def test_detects_pii_surrounded_by_numbers(spark, pseudonyms):
    templates = ["2024 {0}", "{0} 0927", "7001 7003 {0} {0} 1225", "{0} {1}", "{1} {0}"]
    rows = run_pseudonymization(
        spark,
        [fmt.format(PII_VALUES["card"][1], PII_VALUES["date"][0]) for fmt in templates],
    )
    expected = [
        fmt.format(pseudonyms["card"][1], pseudonyms["date"][0]) for fmt in templates
    ]
    assert [row.text for row in rows] == expected
    assert [row.n_replaced for row in rows] == [1, 1, 2, 2, 2]


def test_iban_match_ends_at_country_specific_length(spark):
    ibans = ["BE68 5390 0754 7034", "NO93 8601 1117 947"]
    ibans.append("MT84 MALT 0110 0001 2345 MTLC AST0 01S")
    for iban, row in zip(
        ibans, run_pseudonymization(spark, [f"{value} 250 EUR" for value in ibans])
    ):
        ((kind, pseudonym),) = row.pseudonyms
        assert (kind, row.text) == ("iban", f"{pseudonym} 250 EUR")
        assert pseudonym != iban and passes_mod_97(pseudonym)


def test_list_of_years_is_not_detected_as_card_number(spark):
    years = [str(year) for year in range(1900, 2100)]
    assert any(passes_luhn("".join(years[i : i + 4])) for i in range(0, len(years), 4))
    assert run_pseudonymization(spark, [" ".join(years)])[0][1:] == (
        " ".join(years),
        0,
        [],
    )


def test_empty_input_returns_no_rows_and_empty_key_raises(spark):
    assert run_pseudonymization(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        run_pseudonymization(spark, [], key="")


def test_query_plans_do_not_leak_key_or_digest(spark, capsys):
    result_df = pseudonymize(documents(spark, [(1, "192.0.2.17")]), "a made-up secret")
    result_df.collect()
    result_df.explain(extended=True)
    assert not re.search("made-up secret|[0-9a-f]{64}", capsys.readouterr().out)


def test_pseudonymized_documents_query_replaces_all_pii(spark, data_dir):
    result_df = queries.pseudonymized_documents(spark, data_dir)
    assert_no_python_udfs(result_df)
    source_rows = collect_sorted_rows(
        queries.read_corpus(spark, data_dir), "doc_id", "text"
    )
    pattern = r"[\w.]+@[\w.]+|\(\d+\) \d+-\d+|(?:\d+\.){3}\d+|\b\d{16}\b"
    for (_, old), (_, new, count) in zip(
        source_rows, collect_sorted_rows(result_df, "doc_id", "text", "n_replaced")
    ):
        pii_values = [
            value
            for value in re.findall(pattern, old)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(pii_values) and not any(
            value in new for value in pii_values
        )
        assert pii_values or new == old
