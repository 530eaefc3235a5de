"""Test PII detection and redaction. All names, addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import pytest

from tallyhouse.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan, rows

PII_REDACTION_CASES = {
    "Dear Maria Exemplo, welcome.": "Dear [PERSON], welcome.",
    "Call (212) 555-0187 today.": "Call [LOCAL_PHONE] today.",
    "Their SSN is 123-45-6789.": "Their SSN is [NATIONAL_ID].",
    "Pay to DE89 3704 0044 0532 0130 00 soon.": "Pay to [IBAN] soon.",
    'Set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first.': 'Set token = "[SECRET]" first.',
    f"Use\n-----BEGIN EC PRIVATE KEY-----\n{'MadeUp00' * 8}\n-----END EC PRIVATE KEY-----\n": "Use\n[PRIVATE_KEY]\n",
    "Open postgres://kim:made-up@localhost/shop now.": "Open postgres://[URL_LOGIN]@localhost/shop now.",
    "It came from 2001:db8::8a2e:370:7334 and 2001:db8:0:0:0:0:0:1.": "It came from [IPV6] and [IPV6].",
    "The laptop has 00:00:5E:00:53:AF on its label.": "The laptop has [MAC_ADDRESS] on its label.",
    "Write to kim [at] example [dot] org now.": "Write to [SPELLED_EMAIL] now.",
    "We live at 12 Invented Street in town.": "We live at [STREET_ADDRESS] in town.",
    "The card 4111111111111112 was mistyped.": "The card [ACCOUNT_NUMBER] was mistyped.",
    "é😀 a@b.cc, 10.0.0.1 and +1 (555) 010-9999.": "é😀 [EMAIL], [IP] and [PHONE].",
    "+4222222222222@10.1.1.1 overlap 4111 1111 1111 1111": "[EMAIL] overlap [CARD]",
}
NON_PII_TEXTS = [
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567 for that.",
    "It has ISBN 9781234567891 and 300 pages.",
    "The Pacific Ocean lies west of South America.",
    "At 12:30:45 the odds were 3:2:1, says std::dec at https://example.org:8080/a.",
    "Version 1.2.3.400 came out on 2020-01-15.",
]


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untaught(spark):
    return pii.fit_span_model(documents(spark, []))


def test_high_confidence_spans_match_reference_regexes(spark, untaught):
    fragments = [
        *"@@..--  ++()aé😀_\n",
        "0",
        "00",
        "1.2",
        "255",
        "256",
        "4111",
        "4222222222222",
        "b.c",
        "555 0100",
        "7.7.7",
    ]
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(3000)
    ] + ["a@b.c_d@e.f", None]
    detections = rows(
        pii.find_spans(
            with_conflicting_columns(documents(spark, texts), "spans"), untaught
        ),
        "doc_id",
        "spans",
    )
    for doc_id, spans in detections:
        assert [
            span[:3] for span in spans if span.kind in HIGH_CONFIDENCE_PII_RULES
        ] == find_high_confidence_spans(texts[doc_id])
    assert {
        span.kind for _, spans in detections for span in spans
    } >= HIGH_CONFIDENCE_PII_RULES.keys()


def test_model_masks_pii_missed_by_high_confidence_rules_and_preserves_other_text(
    spark,
):
    clean_texts = [*NON_PII_TEXTS, *EDGE_CASE_TEXTS, generate_text(300, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*PII_REDACTION_CASES, *clean_texts]),
        "spans",
        "kind",
        "features",
    )
    masked_df = pii.mask_personal_data(docs.union(docs))
    assert masked_df.columns == docs.columns
    expected = [
        row
        for row in enumerate([*PII_REDACTION_CASES.values(), *clean_texts])
        for _ in range(2)
    ]
    assert rows(masked_df, "doc_id", "text") == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(masked_df))


def test_fit_lowers_sensitivity_of_contradicted_labeling_function(spark, untaught):
    card_numbers = [f"4000{serial:012d}" for serial in range(200)]
    model = pii.fit_span_model(
        documents(spark, [f"My card {number} expired." for number in card_numbers])
    )
    fitted, prior = (
        span_model.reliabilities["account_number"].sensitivity
        for span_model in (model, untaught)
    )
    layout_idx, checksum_idx, *_ = range(len(fitted))
    assert (
        fitted[checksum_idx] < 0.2 < prior[checksum_idx]
        and fitted[layout_idx] > prior[layout_idx]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 50_000,
        "é a@b.cc" * 20_000,
    ]
    masked_texts = dict(rows(pii.mask_personal_data(documents(spark, texts))))
    assert [masked_texts[doc_id] for doc_id in range(5)] == [
        *texts[:3],
        "[EMAIL].",
        "é [EMAIL]" * 20_000,
    ]


def test_pii_query_lists_all_spans_and_ignores_plain_prose(spark):
    texts = load_texts("sf0.01")
    additional_kinds = set()
    for doc_id, *counts, digest, serialized_spans in rows(
        queries.personal_data_spans(spark, get_data_dir("sf0.01"))
    ):
        spans = find_high_confidence_spans(texts[doc_id])
        expected_prefix = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(
            expected_prefix.encode()
        ).hexdigest() and serialized_spans.startswith(expected_prefix)
        assert not serialized_spans or re.search("[0-9]", texts[doc_id])
        additional_kinds.update(
            re.findall("[a-z_]+", serialized_spans.removeprefix(expected_prefix))
        )
    assert "secret" in additional_kinds
