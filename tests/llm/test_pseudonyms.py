"""Test that pseudonymization is format-preserving, consistent and reversible on synthetic PII."""

import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address, IPv6Address
from itertools import combinations

import pytest

from shopspan.llm.feistel import FeistelPermutation
from shopspan.llm.personal_data import pseudonymize_text
from shopspan.llm.pseudonyms import (
    SECRET_CONFIG_KEY,
    require_secret,
    pseudonymize,
    get_session_secret,
    with_pseudonyms,
)
from shopspan.llm.queries import pii_pseudonyms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_column,
)

FORWARDS = FeistelPermutation(b"made up")
BACKWARDS = FeistelPermutation(b"made up", backwards=True)
PII_KIND_BY_VALUE = {
    "Zoé.Doe+7@mail2.example.com": "email",
    "michał@example.com": "email",
    "Иван@пример.example": "email",
    "İris.ΣΟΦΟΣ@münchen.example": "email",
    "4111111111111111": "card",
    "5555 5555 5555 4444": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "192.0.2.45": "ip",
    "2001:db8::8a2e:370:7334": "ip",
    "2001:0DB8:85A3:0000:0000:8A2E:0370:7334": "ip",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "25/12/1990": "date",
    "25-12-1990": "date",
    "1990/12/25": "date",
    "5.3.1990": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
}


def _format_signature(text):
    case_mask = "".join("A" if c.isupper() else "a" if c.islower() else c for c in text)
    return re.sub(r"\d", "9", case_mask), [c.isascii() for c in text]


def _pseudonymize(text):
    return pseudonymize_text(text, FORWARDS)[0]


@pytest.mark.parametrize("domain", [2, 3, 10, 97, 1_000])
def test_permutation_is_invertible_with_no_fixed_points(domain):
    permuted = [FORWARDS.of_number(number, domain, "test") for number in range(domain)]
    assert sorted(permuted) == [
        BACKWARDS.of_number(value, domain, "test") for value in permuted
    ]
    assert sorted(permuted) == list(range(domain))
    assert not any(value == number for number, value in enumerate(permuted))


@pytest.mark.parametrize(("value", "kind"), PII_KIND_BY_VALUE.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"🍜 ({value})."
    pseudonymized, spans = pseudonymize_text(text, FORWARDS)
    assert spans == [(kind, 3, 3 + len(value))]
    assert value not in pseudonymized and _format_signature(
        pseudonymized
    ) == _format_signature(text)
    assert pseudonymize_text(pseudonymized, BACKWARDS) == (text, spans)
    assert (
        pseudonymize_text(text, FeistelPermutation(b"another secret"))[0]
        != pseudonymized
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "192.0.2.256 or 1.2.3.4.5 or 192.0.02.1",
        "666-45-6789",
        "2023-02-29",
        "31/04/1990 or 13/13/1990 or 25/12-1990",
        "12:30:45, x[1000::2], face::add::bed, 2001:db8:1, 2001::db8::1",
        "Version 2.0, 12 apples @ 3.50, c4111111111111111f",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert pseudonymize_text(text, FORWARDS) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert _pseudonymize("4111 1111 1111 1111").replace(" ", "") == _pseudonymize(
        "4111111111111111"
    )
    assert _pseudonymize("ANN@EXAMPLE.COM").lower() == _pseudonymize("ann@example.com")
    assert _pseudonymize("+12025550143")[2:] == _pseudonymize("202-555-0143").replace(
        "-", ""
    )
    day = datetime.fromisoformat(_pseudonymize("1999-12-31"))
    assert _pseudonymize("31.12.1999 12/31/1999") == f"{day:%d.%m.%Y %m/%d/%Y}"


def _format_date_variants(day):
    formats = [
        "{0:%Y-%m-%d}",
        "{0:%d.%m.%Y}",
        "{0.day}.{0.month}.{0.year}",
        "{0:%m-%d-%Y}",
    ]
    formats += ["{0.month}/{0.day}/{0.year}", "{0.year}/{0.month}/{0.day}"]
    formats += ["{0.day}/{0.month}/{0.year}"] * (day.day > 12)
    return " ".join(formats).format(day)


def test_date_pseudonym_is_consistent_across_unambiguous_formats():
    for ordinal in range(
        date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal(), 47
    ):
        pseudonymized = _pseudonymize(_format_date_variants(date.fromordinal(ordinal)))
        assert pseudonymized == _format_date_variants(
            date.fromisoformat(pseudonymized[:10])
        )


def test_ipv6_pseudonym_is_consistent_across_formats():
    address = IPv6Address("2001:db8::a0e:370:7")
    variants = (
        address.compressed,
        address.exploded.upper(),
        "2001:db8:0:0:0:a0e:0370:07",
    )
    (pseudonym,) = {IPv6Address(_pseudonymize(text)) for text in variants}
    assert pseudonym != address


def _reference_pii_kind(text):
    """Classify a whole string as an IP, date or card using stdlib parsers and the Luhn checksum."""
    with suppress(ValueError):
        return IPv4Address(text) and "ip"
    with suppress(ValueError):
        return 1900 <= datetime.strptime(text, "%d.%m.%Y").year < 2100 and "date"
    if re.fullmatch(r"[2-9]\d{12,18}", text):
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(text))
        )
        return sum(map(int, doubled)) % 10 == 0 and "card"
    return None


def test_spans_match_brute_force_substring_scan():
    rng = random.Random(0)
    parts = [
        "4111111111111111",
        "4111111111111112",
        "192.0.2.1",
        "192.0.2.300",
        "12",
        "25",
        "x",
    ]
    parts += ["29.2.2024", "29.2.2023"]
    for _ in range(150):
        text = "".join(rng.choice(parts) + rng.choice("- /.,-") for _ in range(4))
        expected = [
            (_reference_pii_kind(text[start:end]), start, end)
            for start, end in combinations(range(len(text) + 1), 2)
            if not re.search(r"(\w|\d\.)$", text[:start])
            and not re.match(r"\w|\.\d", text[end:])
            if _reference_pii_kind(text[start:end])
        ]
        pseudonymized, spans = pseudonymize_text(text, FORWARDS)
        assert (
            spans == expected and pseudonymize_text(pseudonymized, BACKWARDS)[0] == text
        )


def test_detects_hyphen_adjacent_cards_and_ips_but_not_ssns():
    assert pseudonymize_text("4111111111111111-12/25", FORWARDS)[1] == [("card", 0, 16)]
    assert pseudonymize_text("192.0.2.1-192.0.2.9", FORWARDS)[1] == [
        ("ip", 0, 9),
        ("ip", 10, 19),
    ]
    assert pseudonymize_text("9-123-45-6789 123-45-6789-1", FORWARDS)[1] == []


def test_adjacent_values_are_detected_and_restored():
    rng = random.Random(0)
    for _ in range(300):
        values = rng.choices(list(PII_KIND_BY_VALUE), k=3)
        text = " ".join(values)
        pseudonymized, spans = pseudonymize_text(text, FORWARDS)
        assert [text[start:end] for _, start, end in spans] == values
        assert pseudonymize_text(pseudonymized, BACKWARDS)[0] == text


def test_detects_card_preceded_by_number():
    assert pseudonymize_text("in 2024 4111 1111 1111 1111", FORWARDS)[1] == [
        ("card", 8, 27)
    ]


@pytest.mark.parametrize("after", ["BANK", "2024", "12"])
def test_detects_iban_followed_by_word_or_number(after):
    assert pseudonymize_text(f"BE68 5390 0754 7034 {after}", FORWARDS)[1] == [
        ("iban", 0, 19)
    ]


@pytest.mark.parametrize("spelling", ["{0:%d/%m/%Y}", "{0.day}/{0.month}/{0.year}"])
def test_dates_with_ambiguous_day_month_order_do_not_collide(spelling):
    dates = [
        spelling.format(date(2024, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    pseudonyms = list(map(_pseudonymize, dates))
    assert len(set(pseudonyms)) == 366 and not any(map(str.__eq__, dates, pseudonyms))
    assert [pseudonymize_text(text, BACKWARDS)[0] for text in pseudonyms] == dates


def test_email_with_non_ascii_local_part_round_trips():
    for letter in filter(str.isalpha, map(chr, range(0xC0, 0x460))):
        address = f"{letter * 4}a@example.com"
        pseudonym = _pseudonymize(address)
        assert (
            pseudonym != address
            and pseudonymize_text(pseudonym, BACKWARDS)[0] == address
        )


def test_edge_case_documents_round_trip(spark):
    texts = [
        f"{prose(0, 50_000)} {', '.join(PII_KIND_BY_VALUE)}",
        "192.0.2.45",
        "192.0.2.45",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*texts, "192.0.2.45"], [0, 1, 1, *range(2, 9), None])
    rows = collect_sorted_by_id(pseudonymize(docs, "made up"))
    assert [span.kind for span in rows[0].spans] == list(PII_KIND_BY_VALUE.values())
    assert rows[1].text == rows[2].text == rows[-1].text == _pseudonymize("192.0.2.45")
    assert [(row.text, row.spans) for row in rows[3:-1]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]

    pseudonymized = with_pseudonyms(docs, "made up")
    assert [row.text for row in collect_sorted_by_id(pseudonymized)] == [
        row.text for row in rows
    ]
    assert collect_sorted_by_id(
        with_pseudonyms(pseudonymized, "made up", backwards=True)
    ) == collect_sorted_by_id(docs)


def test_accepts_empty_table_and_rejects_empty_secret(spark):
    assert pseudonymize(documents(spark, []), "made up").isEmpty()
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(documents(spark, []), "")


def test_warns_when_session_secret_is_missing(spark, caplog):
    session = spark.newSession()
    get_session_secret(session)
    assert SECRET_CONFIG_KEY in caplog.text
    session.conf.set(SECRET_CONFIG_KEY, "made up")
    assert get_session_secret(session) == "made up"


def test_command_exits_when_secret_is_missing(spark, tiny_dir):
    with pytest.raises(SystemExit, match=SECRET_CONFIG_KEY):
        require_secret(pii_pseudonyms)(spark, tiny_dir)


def test_query_replaces_only_pii_in_sample_documents(spark, data_dir):
    texts = read_sample_column(data_dir, "documents", "text")
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    assert any(map(pii_pattern.search, texts))
    for row, text in zip(
        collect_sorted_by_id(pii_pseudonyms(spark, data_dir)), texts, strict=True
    ):
        assert not any(value in row.text for value in pii_pattern.findall(text))
        assert len(row.text) == len(text) and (row.text == text) == (row.n_spans == 0)
        assert re.search("[0-9@]", text) or row.text == text
