import pytest

from martwright.llm.secret_ledger import BASE_RULES, Rule, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df
from tests.support import assert_rows, with_task_failure

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
CASES = {
    f'😀 token = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
    "PassWord:12345678 passwd=1234567": [("assign", 0, 17)],
    "token=token: abcdefghij": [],
    "to\u212aen=abcdefghij": [],
    f"{ACCESS} {ACCESS[:-1]} {HEX[1:]} {HEX.upper()}": [("access", 0, 16)],
    "db://user:madeup@host": [("url_password", 2, 17)],
    "-----BEGIN PRIVATE KEY-----\nMADEUPMADEUPMADEUP\nXY=\n-----END PRIVATE KEY-----.": [
        ("private_key", 0, 76)
    ],
    "x " * 1_000_000 + ACCESS: [("access", 2_000_000, 2_000_016)],
    "a" * 700: [("hex", 0, 700)],
}


@pytest.fixture
def ledger(stage):
    return stage.table("ledger")


def test_scan_returns_spans_for_every_row(spark, ledger):
    texts = [*CASES, *CASES, *EDGE_CASE_TEXTS]
    ids = [None, *range(1, len(CASES))] * 2 + list(
        range(100, 100 + len(EDGE_CASE_TEXTS))
    )
    expected = [(doc_id, CASES.get(text, [])) for doc_id, text in zip(ids, texts)]
    assert_rows(scan_secrets(make_documents_df(spark, texts, ids), ledger), expected)
    assert ledger.read().count() == len({text or "" for text in texts})


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def run_scan(rows, rules):
        before_df = ledger.read() if ledger.exists() else None
        versions_df = make_df(spark, rows, "file string, revision int, text string")
        result_df = scan_secrets(versions_df, ledger, rules, keys=["file", "revision"])
        added_df = ledger.read().exceptAll(before_df) if before_df else ledger.read()
        return result_df, sorted(len(entry.rules) for entry in added_df.collect())

    history = [("a", 1, ACCESS), ("a", 2, "removed"), ("b", 1, ACCESS)]
    assert run_scan(history, BASE_RULES)[1] == [3, 3]
    assert run_scan(history, BASE_RULES)[1] == []
    history += [("c", 1, ACCESS), ("c", 2, "new")]
    result_df, rule_counts = run_scan(
        history, (Rule("assign", "remov"), *BASE_RULES[1:])
    )
    assert rule_counts == [1, 1, 3]
    spans = {ACCESS: [("access", 0, 16)], "removed": [("assign", 0, 5)], "new": []}
    assert_rows(
        result_df, [(file, revision, spans[text]) for file, revision, text in history]
    )
    result_df, rule_counts = run_scan(history, BASE_RULES[2:])
    assert rule_counts == [] and not any(row.spans for row in result_df.collect())


def test_failed_scan_does_not_write_to_ledger(spark, ledger):
    with pytest.raises(Exception, match="executor lost"):
        scan_secrets(with_task_failure(make_documents_df(spark, [ACCESS])), ledger)
    assert not ledger.has_files()


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, ledger):
    ids = [1, 2, 3, 3, None]
    docs_df = make_documents_df(
        spark,
        [f'é token="{HEX}" and {ACCESS}', ACCESS + HEX, f"{ACCESS}.", "clean", None],
        ids,
    )
    expected_df = make_documents_df(
        spark,
        ['é [REDACTED]" and [REDACTED]', "[REDACTED]", "[REDACTED].", "clean", None],
        ids,
    )
    assert_rows(redact_secrets(docs_df, ledger), expected_df.collect())


def test_empty_input_returns_no_rows(spark, ledger):
    assert scan_secrets(make_documents_df(spark, []), ledger).collect() == []
