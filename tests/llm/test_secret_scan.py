"""Test secret spans against a Python regex reference, and check ownership-based verdicts.

All credentials are synthetic test data.
"""

import hashlib
import random
import re

from tests.llm.made_up import make_documents, make_edge_case_documents
from triplake.llm import jobs
from triplake.llm.secret_scan import scan_secrets
from triplake.sources.literals import create_literal_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_job_matches_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "paſſword",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "AKIA",
    ]
    fragments += [
        "0123456789ab",
        "cdef",
        "QWERTY12",
        "\U0001f600",
        "é",
        "token=",
        "secret: ",
    ]
    texts = [None, ""] + ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [f"token=AKIA{'Z' * 16} AKIA{'Z' * 15} secret={'a1' * 12} {'b' * 23}"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = ",".join(reference_spans(texts[row.doc_id]))
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        assert row[1:4] == tuple(spans.count(kind) for kind, *_ in REFERENCE_RULES)


def test_ownership_separates_examples_from_live_credentials(spark):
    tutorial_token = "ghp_madeUp4Tutorials9Kq2Zr7"
    private_token = "ghp_madeUp4OneOwner5Tw8Xb3"
    files = [
        (f"owner{n}", "docs", f"{tutorial_token} password=Tut0rialPw") for n in range(3)
    ]
    files += [("solo", f"fork{n}", f"use {private_token}") for n in range(30)]
    files += [(owner, "app", "db://root:Pa1rOnly@host") for owner in ("left", "right")]
    files += [("solo", "app", "password=changeme Bearer your_token_goes_here_123")]
    rows = [(n, *file) for n, file in enumerate(files)]
    docs = create_literal_df(
        spark, rows, "doc_id long, account string, repo string, text string"
    )
    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.owners, finding.repositories, finding.verdict)
            for finding in row.findings
        ]
        for row in scan_secrets(docs, repository="repo", owner="account").collect()
    }
    assert findings_by_doc[0] == [("assign", 3, 3, "copied")]
    assert findings_by_doc[3] == [("prefixed", 1, 30, "live")]
    assert findings_by_doc[33] == [("url_password", 2, 2, "shared")]
    assert findings_by_doc[35] == [("assign", 1, 1, "placeholder")]


def test_handles_edge_case_rows_and_empty_input(spark):
    private_key = (
        f"-----BEGIN PRIVATE KEY-----\n{'MadeUp09' * 10}==\n-----END PRIVATE KEY-----"
    )
    repeated_tokens = "token=Made4Up " * 5000
    extra_docs = make_documents(
        spark, [(None, private_key), (20, repeated_tokens), (20, repeated_tokens)]
    )
    rows = scan_secrets(
        make_edge_case_documents(spark).unionByName(
            extra_docs, allowMissingColumns=True
        )
    ).collect()
    spans_by_doc = {
        row[0]: [(finding.value_start, finding.end) for finding in row[2]]
        for row in rows
        if row.findings
    }
    assert len(rows) == 11
    assert spans_by_doc == {
        None: [(28, 110)],
        20: [(n + 6, n + 13) for n in range(0, len(repeated_tokens), 14)],
    }
    assert scan_secrets(make_documents(spark, [])).isEmpty()
