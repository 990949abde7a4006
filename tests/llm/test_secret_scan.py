"""All credentials in these tests are made up."""

from __future__ import annotations

import random
import string

import pytest

from counterdesk.llm.secret_scan import find_secrets, novel_spans, pattern_spans

RANDOM = "Xk29fLqP0zRt7VbN4mWcJ8sDyG3hQa"


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('é Token = "abc123def"', [(2, 20, "assign")]),
        ("secret: short", []),
        ("secret:token:abcdefgh", []),
        ("API_KEY='abcdef' apikey:abcdef", [(0, 15, "assign"), (17, 30, "assign")]),
        ("xAKIA" + "B2" * 8, [(1, 21, "access")]),
        ("AKIA" + "B" * 15, []),
        ("g" + "0a" * 12 + "g", [(1, 25, "hex")]),
        ("0a" * 11 + "0", []),
        ("ſecret=abcdefgh", []),
    ],
)
def test_patterns(text, spans):
    assert pattern_spans(text) == spans


def test_only_strings_that_their_context_does_not_explain_are_novel():
    text = f"send the bearer header {RANDOM} with it"
    start = text.index(RANDOM)
    assert novel_spans(text, []) == [(start, start + len(RANDOM), "novel")]
    assert novel_spans(f"{text} and later {RANDOM}", []) == []
    assert novel_spans(text, [(start, start + 5, "hex")]) == []
    assert novel_spans("the key is in client_secret_configuration1", []) == []
    assert novel_spans(f"a plain word {RANDOM}", []) == []


@pytest.mark.parametrize("length", [32, 64, 256, 1024])
@pytest.mark.parametrize(
    "alphabet",
    [string.digits + "ABCDEF", string.ascii_uppercase + "234567", string.ascii_letters + string.digits + "+/"],
)
def test_random_strings_of_any_length_and_encoding_are_found(alphabet, length):
    rng = random.Random(length)
    found = 0
    for _ in range(100):
        secret = "".join(rng.choices(alphabet, k=length))
        text = f"The private key of production-environment-a1b: ({secret})"
        start = text.index(secret)
        found += novel_spans(text, []) == [(start, start + length, "novel")]
    assert found >= 95


@pytest.mark.parametrize(
    "name",
    [
        "src/main/java/com/example2/Service", "order_status_table_v2_final", "BACKUP_RETENTION_DAYS_30",
        "getCustomerOrderHistoryV2", "2026-03-01T10-20-30Z-build", "eu-west-1-prod-db-cluster-02",
        "aaaaaaaaaaaaaaaa1111111111111",
    ],
)
def test_names_and_paths_are_no_secrets(name):
    assert novel_spans(f"the auth key lives in {name} now", []) == []


def test_key_over_several_lines():
    rng = random.Random(1)
    lines = ["".join(rng.choices(string.ascii_letters + string.digits, k=64)) for _ in range(6)]
    text = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
    assert [text[s:e] for s, e, _ in novel_spans(text, [])] == lines


def test_rows(odd_documents, odd_rows, no_documents, spark):
    assert [r.spans for r in find_secrets(odd_documents).collect()] == [""] * len(odd_rows)
    assert find_secrets(no_documents).collect() == []
    text = f"token=abcdef{'0' * 24} auth {RANDOM}"
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.spans == f"assign:0:36,hex:6:36,novel:42:{42 + len(RANDOM)}"
