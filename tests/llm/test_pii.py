"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import random
import re

import pytest

from pitwall.llm.pii import find_personal_data, propose_spans, redact
from pitwall.sources.scratch import stage
from tests.llm.corpora import (
    assert_passed_through,
    to_multiset,
    documents,
    make_edge_case_docs,
    generate_prose,
)


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 14 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@b.c _ @ . - + x é 🏁 7 1.2.3.4 0255.1.1.256 9.9".split(),
    *("4111111111111111", "5500-0000-0000-0004"),
    *(" ", "\n", "+1 (555) 010-0199", "4111 1111 1111 1112"),
]
LEARNED_PII_CASES = {
    "Please call 212-555-0142 today": ("telephone", "212-555-0142"),
    "Her SSN is 078-05-1120.": ("ssn", "078-05-1120"),
    "Write to jo.doe [at] example [dot] com now": (
        "mailbox",
        "jo.doe [at] example [dot] com",
    ),
    "My account: GB82 WEST 1234 5698 7654 32, thanks": (
        "iban",
        "GB82 WEST 1234 5698 7654 32",
    ),
    "it has password=4fa9c2e81b77 in it": ("secret", "password=4fa9c2e81b77"),
    "Dear Maria Quibble, hello": ("name", "Maria Quibble"),
    "she lives at 12 Quibble Street these days": ("address", "12 Quibble Street"),
}
NON_PII_TEXTS = [
    "This is under the General Public License.",
    "Buy Buy Buy Buy now",
    "order 100-000-1234 has shipped",
    "password=changeme",
    "page 12 Chapter Summary",
]


def find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [
        *LEARNED_PII_CASES,
        *NON_PII_TEXTS,
        *(f"the {generate_prose(i, 2).title()} case" for i in range(100)),
    ]
    texts += [
        "mail a@b.org or +1 212 555 0142 or 1.2.3.4@c.de!",
        f"{generate_prose(0, 20_000)} é a@b.c",
    ]
    return [
        *enumerate(texts),
        *make_edge_case_docs(),
        (None, "a@b.c"),
        (0, "é a@b.c"),
        (0, "é a@b.c"),
    ]


@pytest.fixture(scope="module")
def found(spark):
    return stage(find_personal_data(documents(spark, make_corpus())))


def test_base_spans_match_reference_regexes(found):
    assert to_multiset(
        (
            row.doc_id,
            row.text,
            *((s.kind, s.start, s.end) for s in row.spans if s.is_base),
        )
        for row in found.collect()
    ) == to_multiset((*row, *find_base_spans(row[1])) for row in make_corpus())
    assert_passed_through(found, "spans")


def test_classifier_adds_only_pii_spans(found):
    spans_by_text = {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in found.where(
            found.text.isin(*LEARNED_PII_CASES, *NON_PII_TEXTS)
        ).collect()
    }
    assert spans_by_text == {
        text: [LEARNED_PII_CASES[text]] if text in LEARNED_PII_CASES else []
        for text in spans_by_text
    }
    assert found.where("text LIKE 'the % case' AND size(spans) > 0").isEmpty()


def test_redaction_replaces_spans_and_merges_overlaps(found):
    redacted = dict(
        redact(found.withColumn("old", found.text)).select("old", "text").collect()
    )
    assert redacted["mail a@b.org or +1 212 555 0142 or 1.2.3.4@c.de!"] == (
        "mail <email> or <phone> or <email>!"
    )
    assert redacted["Dear Maria Quibble, hello"] == "Dear <name>, hello"
    assert all(redacted[text] == text for _, text in make_edge_case_docs())


@pytest.mark.parametrize(
    "texts", [[], ["7" * 200_000, "a" * 200_000 + "@", "+1" + " 2" * 100_000]]
)
def test_empty_or_pathological_input_returns_no_spans(spark, texts):
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .select("spans")
        .collect()
    )
    assert [row.spans for row in rows] == [[]] * len(texts)


def test_candidate_does_not_suppress_overlapping_span_of_another_kind(spark):
    # The names and credentials are synthetic.
    cases = {
        "Secret Key: a1b2c3d4e5": "Secret <secret>",
        "name: 2019 John Smith wrote": "name: 2019 <name> wrote",
        "she lives at 12 Maria Street now": "she lives at <address> now",
        "Dear Maria Key: a1b2c3d4e5": "Dear <name>",
    }
    rows = [*make_corpus(), *enumerate(cases, 5000)]
    detections = find_personal_data(documents(spark, rows)).where(
        "doc_id BETWEEN 5000 AND 5003"
    )
    assert to_multiset(redact(detections), "doc_id", "text") == to_multiset(
        enumerate(cases.values(), 5000)
    )
    kinds = [
        row.kind for row in detections.orderBy("doc_id").select("spans.kind").collect()
    ]
    assert kinds == [["secret"], ["name"], ["address"], ["name", "secret"]]
    candidates = propose_spans(documents(spark, [(1, "in 2019 John Smith wrote")]))
    assert to_multiset(candidates, "kind", "start", "end") >= to_multiset(
        [("address", 3, 18), ("name", 8, 18)]
    )
