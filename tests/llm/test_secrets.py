"""All keys, tokens and passwords in this module are fake test data."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from ratehouse.llm import queries, secrets
from tests.llm.corpora import (
    edge_case_pairs,
    documents,
    sort_rows,
    prose,
    table_rows,
    collect_sorted_tuples,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
FAKE_API_KEY = "q7ZpX2vLk9RtB4mWc8YdN1sHf6Jg"


def expected_spans(text):
    detectors = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return secrets.fit_secret_model(
        secrets.generate_training_samples(
            queries.read_input(spark, sample_dir, "documents")
        )
    )


def scan(spark, model, texts):
    scanned_df = secrets.with_secret_spans(documents(spark, texts), model)
    return [row.secrets for row in scanned_df.orderBy("doc_id").collect()]


def test_secret_spans_query_matches_reference_without_python_udfs(spark, sample_dir):
    result_df = queries.secret_spans(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for document in table_rows(sample_dir, "documents"):
        row, spans = rows_by_id[document["doc_id"]], expected_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
        assert spans or not row.spans


def test_adversarial_text_spans_match_reference(spark, model):
    rng = random.Random(8)
    fragments = [
        "token",
        "API_KEY",
        "paſsword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "abc",
    ]
    fragments += ["AKIA", "A1B2C3D4", HEX_SECRET[:12]]
    texts = [
        "secret: token = abcdefgh",
        f"{HEX_SECRET} AKIA{'A' * 15} AKIA{'A' * 16}",
        f"😀 passwd:'{HEX_SECRET}' " * 5_000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    for text, spans in zip(texts, scan(spark, model, texts)):
        assert [span[:3] for span in spans if span.kind != "random"] == expected_spans(
            text
        )


def test_markov_chains_distinguish_unseen_random_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    non_secrets = """
        AbstractSingletonProxyFactoryBean getElementsByClassName internationalization MAXIMUM_RETRY_ATTEMPTS_ALLOWED
        src/main/resources/templates quarterly-revenue-report-2023 calculate_moving_average_window
        Donaudampfschifffahrtsgesellschaft XMLHttpRequestEventTarget how-to-bake-sourdough-bread-at-home
        ========================= ------------------------- aaaaaaaaaaaaaaaaaaaaaa xxxxxxxxxxxxxxxxxxxxxxxx
    """.split()
    predictions = [
        any(span.kind == "random" for span in spans)
        for spans in scan(spark, model, [*keys, *non_secrets])
    ]
    assert sum(predictions[: len(keys)]) >= 0.97 * len(keys)
    assert [
        token
        for token, flagged in zip(non_secrets, predictions[len(keys) :])
        if flagged
    ] == []


def test_model_learns_from_custom_labelled_samples(spark):
    samples = [
        ("qzjxkvwy" * 3, True),
        ("banoretu" * 3, False),
        (None, True),
        ("é ü", False),
        ("unlabelled", None),
    ]
    model = secrets.fit_secret_model(
        spark.createDataFrame(samples, "token string, is_secret boolean")
    )
    assert [
        len(spans) for spans in scan(spark, model, ["jxkvwyqz" * 3, "noretuba" * 3])
    ] == [1, 0]


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark, model):
    cases = [
        (
            f'\ufeffé😀 token = "{HEX_SECRET}" then {FAKE_API_KEY}.',
            '\ufeffé😀 token = "[REDACTED]" then [REDACTED].',
        ),
        (HEX_SECRET, "[REDACTED]"),
        (f"session={FAKE_API_KEY}== ends", "session=[REDACTED] ends"),
        (f"{HEX_SECRET}\ufeff{HEX_SECRET}", "[REDACTED]\ufeff[REDACTED]"),
        (
            f"password: hunter2.{HEX_SECRET}.old, token: short",
            "password: [REDACTED], token: short",
        ),
        (f"{HEX_SECRET} " * 5_000, "[REDACTED] " * 5_000),
        (prose(1, 50), prose(1, 50)),
    ]
    redacted_df = secrets.redact_secrets(
        documents(spark, [text for text, _ in cases]), model
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        text for _, text in cases
    ]


def test_edge_case_rows_and_empty_input_are_unchanged(awkward_docs, no_docs):
    for docs, pairs in ((awkward_docs, edge_case_pairs()), (no_docs, [])):
        model = secrets.fit_secret_model(secrets.generate_training_samples(docs))
        redacted_df = secrets.redact_secrets(docs, model)
        assert redacted_df.columns == docs.columns
        assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(pairs)
        assert collect_sorted_tuples(
            secrets.with_secret_spans(docs, model), "secrets"
        ) == [([],)] * len(pairs)
