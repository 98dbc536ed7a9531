"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import string
from random import Random

import pytest

from stintlake.llm import queries
from stintlake.llm.automata import infer_automaton
from stintlake.llm.credentials import find_secrets, label_by_rules, learn_formats
from tests.building import make_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    write_documents,
)


def generate_fake_key(rng):
    return "demo_" + "".join(rng.choices(string.ascii_uppercase + "234567", k=20))


def test_state_merging_preserves_fixed_prefix_and_generalizes_suffix():
    rng = Random(1)
    automaton = infer_automaton([generate_fake_key(rng) for _ in range(400)])
    assert 6 <= len(automaton.moves) <= 12
    held_out_keys = [generate_fake_key(rng) for _ in range(200)]
    assert max(map(automaton.bits, held_out_keys)) < 20 * 5 + 30
    assert all(
        automaton.bits("ode_m" + key[5:]) > automaton.bits(key) + 10
        for key in held_out_keys
    )
    assert automaton.bits("demo_" + "z" * 20) == automaton.bits("demo_A") == math.inf
    for transitions, escape_bits in zip(automaton.moves, automaton.escape_bits):
        assert sum(
            2**-bits for bits, _ in transitions.values()
        ) + 2**-escape_bits == pytest.approx(1)


def test_learned_formats_detect_held_out_credentials_without_false_positives():
    rng = Random(2)
    training_rows = [("demo", generate_fake_key(rng)) for _ in range(300)] + [
        ("demo", None),
        ("demo", ""),
        (None, "x"),
    ]
    training_rows += [("short_hex", rng.randbytes(9).hex()) for _ in range(300)]
    injected = [generate_fake_key(rng) for _ in range(50)] + [
        rng.randbytes(9).hex() for _ in range(50)
    ]
    benign = [
        "123456789012345678901",
        "deadbeefdeadbeefdead",
        "a" * 23,
        "kalomirentushaponidorbe",
        "-" * 40,
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 200)} {token}.")
        for doc_id, token in enumerate(injected + benign)
    ]
    docs_df = documents([*rows, *make_edge_case_rows(), (None, "no id"), rows[-1]])
    formats = learn_formats(
        make_dataframe("kind string, value string", training_rows),
        docs_df,
        ["demo", "short_hex", "unseen"],
    )
    scanned_rows = collect_sorted_rows(
        find_secrets(docs_df, formats), "doc_id", "text", "secrets"
    )
    detected = [
        text[secret.start : secret.end]
        for _, text, secrets in scanned_rows
        for secret in secrets
    ]
    assert len(scanned_rows) == docs_df.count()
    assert set(injected[:50]) <= set(detected) <= set(injected) and len(detected) >= 95


def test_rules_match_leftmost_with_code_point_offsets_and_rejected_matches_consume_input(
    spark, tmp_path
):
    cases = {
        "😀é Api_Key\" : 'abc/12.x' next": "assign:3:23",
        "token=" + "0f" * 12: "assign:0:30,hex:6:30",
        "secret=token: 1234567": "",
        "xAKIA" + "Z9" * 8 + " AKIA" + "Z" * 15: "access:1:21",
        "paſſword=1234567 toKen=1234567 " + "f" * 23: "",
        "": "",
        None: "",
    }
    write_documents(tmp_path / "documents.parquet", enumerate(cases))
    report = collect_sorted_rows(
        queries.secret_scan(spark, str(tmp_path)),
        "doc_id",
        "spans",
        "base_sha256",
        "n_assign",
        "n_hex",
    )
    assert report == [
        (
            doc_id,
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans.count("assign"),
            spans.count("hex"),
        )
        for doc_id, spans in enumerate(cases.values())
    ]


def test_reports_full_assignment_span_but_learns_and_scores_only_the_value():
    key = generate_fake_key(Random(3))
    docs_df = documents([(1, f"my Secret = '{key}'")])
    labelled_df = label_by_rules(docs_df)
    formats = learn_formats(labelled_df, docs_df)
    assert collect_sorted_rows(labelled_df, "kind", "value") == [("assign", key)]
    assert find_secrets(docs_df, formats).first().secrets == [
        ("assign", 3, 38, *formats.score(key))
    ]


def test_empty_input_returns_no_rows():
    docs_df = documents()
    assert find_secrets(
        docs_df, learn_formats(label_by_rules(docs_df), docs_df)
    ).isEmpty()
