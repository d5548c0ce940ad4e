"""Tests for secret scanning. All credentials are randomly generated and grant no access."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shopweave.llm.jobs import bootstrap_secret_model
from shopweave.llm.secret_examples import generate_synthetic_findings
from shopweave.llm.secret_scan import (
    MASK,
    _tree_to_sql,
    extract_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from shopweave.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    generate_words,
    with_conflicting_columns,
)

HEX = "0123456789abcdef"
ALNUM = string.ascii_letters + string.digits


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [(key, generate_prose(rng, 300)) for key in range(40)] + [(None, None)]
    return bootstrap_secret_model(documents(spark, rows))


def test_detects_unseen_secrets_and_ignores_lookalikes(spark, model):
    rng, cases = random.Random(14), []
    for _ in range(20):
        body = random_string(rng, ALNUM, 64)
        private_key = (
            f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
        )
        secrets = {
            'token = "{}"': random_string(rng, HEX, 40),
            "export SERVICE_KEY={}": random_string(rng, ALNUM, 32),
            '"password": "{}",': random_string(rng, ALNUM + "!#", 14),
            "mysql://admin:{}@db.example/shop": random_string(rng, ALNUM, 12),
            "({})": "AKIA" + random_string(rng, string.ascii_uppercase, 16),
            "\n{}\n": private_key,
        }
        non_secrets = {
            "see commit {}.": random_string(rng, HEX, 40),
            "sha256: {}": random_string(rng, HEX, 64),
            "card {}": random_string(rng, string.digits, 16),
            "{},": "".join(generate_words(rng, 6)),
            'api_key = "{}"': "YOUR_KEY_GOES_HERE",
            "https://shop.example/{}": "/".join(generate_words(rng, 4)),
        }
        for template, value in (secrets | non_secrets).items():
            text = f"🌿 {generate_prose(rng, 12)} {template} {generate_prose(rng, 12)}"
            cases.append(
                (
                    text.format(value),
                    text.format(MASK if template in secrets else value),
                )
            )
    rows = [(key, text) for key, (text, _) in enumerate(cases)]
    scanned = scan_secrets(documents(spark, rows), model)
    mismatches = [
        row.text for row in scanned.collect() if row.redacted != cases[row.doc_id][1]
    ]
    assert len(mismatches) <= 0.02 * len(cases), mismatches


def check_exact_masking(
    spark, model, cases: list[tuple[str, str]]
) -> list[bool | None]:
    """For each (template, value), return True if exactly the value is masked, None if nothing is, else False."""
    rng = random.Random(17)
    templates = [
        f"{generate_prose(rng, 12)} {template} {generate_prose(rng, 12)}"
        for template, _ in cases
    ]
    rows = [
        (key, templates[key].replace("{}", value))
        for key, (_, value) in enumerate(cases)
    ]
    scanned = scan_secrets(documents(spark, rows), model).collect()
    return [
        (
            row.redacted == templates[row.doc_id].replace("{}", MASK)
            if row.n_secrets
            else None
        )
        for row in sorted(scanned)
    ]


def test_masks_entire_value_regardless_of_length_and_punctuation(spark, model):
    rng, cases = random.Random(18), []
    for num_lines in (2, 300, 3_000):
        body = "\n".join(random_string(rng, ALNUM + "+/", 64) for _ in range(num_lines))
        unterminated_block = (
            f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: made-up 1\n\n{body}"
        )
        terminated_block = (
            f"{unterminated_block}\n=abcd\n-----END PGP PRIVATE KEY BLOCK-----"
        )
        cases += [("{}", terminated_block), ("key: {} .", unterminated_block)]
    for i in range(20):
        special_char = "&,;( )'="[i % 8]
        cases += [
            (
                'password = "{}"',
                random_string(rng, ALNUM, 5)
                + special_char
                + random_string(rng, ALNUM, 10),
            ),
            ("password" + " " * 4 * i + '=  "{}"', random_string(rng, ALNUM, 12)),
            ("the_long_database_password='{}'", random_string(rng, ALNUM, 7)),
            ("my api key is {}", random_string(rng, HEX, 40)),
            ("Authorization: Basic {}", random_string(rng, ALNUM, 32)),
            (
                "https://me:{}@database.shop.example/orders",
                random_string(rng, ALNUM, 8 + 30 * i),
            ),
        ]
    results = check_exact_masking(spark, model, cases)
    assert [
        (template, value[:60])
        for (template, value), is_exact in zip(cases, results)
        if not is_exact
    ] == []


def test_recall_and_precision_on_unseen_formats(spark, model, record_property):
    rng = random.Random(19)
    secrets = []
    non_secrets = []
    for _ in range(20):
        secrets += [
            ("'db_pass' => '{}',", random_string(rng, ALNUM + "~+", 11)),
            ('signingKey := "{}"', random_string(rng, ALNUM, 28)),
            ('<login user="sa" password="{}"/>', random_string(rng, ALNUM + "!.", 9)),
            ("Server=db;Uid=sa;Pwd={};Port=1433", random_string(rng, ALNUM, 13)),
            ("curl -H 'X-Api-Key: {}'", random_string(rng, HEX, 32)),
            ("login --token {}", "hf_" + random_string(rng, string.ascii_letters, 34)),
            ("redis://default:{}@cache.example:6379", random_string(rng, HEX, 24)),
            ("AWS_SECRET_ACCESS_KEY={}", random_string(rng, ALNUM + "+", 40)),
        ]
        non_secrets += [
            ("Merge {} into main", random_string(rng, HEX, 40)),
            ('integrity="sha384-{}"', random_string(rng, ALNUM + "+/", 64)),
            ("request_id: {}", random_string(rng, HEX, 32)),
            ("password = os.environ[{}]", "name"),
            ("sort key: {}", generate_words(rng, 1)[0]),
            ("import org.{}.Reader;", ".".join(generate_words(rng, 4))),
            ("tracking number 1Z{}", random_string(rng, string.digits, 16)),
            ("token: {{ {} }}", "_".join(generate_words(rng, 2))),
        ]
    results = check_exact_masking(spark, model, secrets + non_secrets)
    true_pos = results[:160].count(True)
    false_pos = 160 - results[160:].count(None)
    record_property("found_and_false_alarms", (true_pos, false_pos))
    assert true_pos >= 0.9 * 160 and true_pos / (true_pos + false_pos) >= 0.85, (
        true_pos,
        false_pos,
    )


def test_tree_compiled_to_sql_matches_model_predictions(spark):
    examples = spark.range(600).selectExpr(
        "array(rand(1), rand(2) / 1e4, double(id % 2)) AS f"
    )
    label = F.expr("double(sin(9 * f[0]) + f[1] * 1e4 > f[2])")
    examples = stage(
        examples.withColumns({"label": label, "features": array_to_vector("f")})
    )
    for tree in RandomForestClassifier(numTrees=2, maxDepth=6).fit(examples).trees:
        mismatch_condition = f"prediction != {_tree_to_sql(tree.toDebugString)}"
        assert (
            tree.numNodes > 9
            and tree.transform(examples).where(mismatch_condition).isEmpty()
        )


def test_offsets_are_exact_in_long_and_edge_case_texts(spark, model):
    rng = random.Random(15)
    values = [random_string(rng, HEX, 40) for _ in range(600)]
    long_text = " é🌿 ".join(
        f'{generate_prose(rng, 30)} token = "{value}"' for value in values
    )
    bare_token = "ghp_" + random_string(rng, ALNUM, 36)
    rows = [
        (1, long_text),
        (2, bare_token),
        (2, bare_token),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "secrets")
    scanned = scan_secrets(docs, model).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        expected = {1: values, 2: [bare_token], None: []}[row.doc_id]
        assert [
            row.text[start : start + length] for start, length, _ in row.secrets
        ] == expected
        assert row.n_candidates >= row.n_secrets == len(expected)
        redacted = re.sub("|".join(expected), MASK, row.text) if expected else row.text
        assert row.redacted == redacted
    assert_conflicting_columns_preserved(scanned)

    redacted_df = redact_secrets(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    assert {row.text for row in redacted_df.collect()} == {
        row.redacted for row in scanned
    }
    assert scan_secrets(documents(spark, []), model).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        scan_secrets(docs, model, path=None)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange|RDD", plan)


def test_model_learns_path_features_from_labeled_findings(spark):
    rng = random.Random(16)
    paths = ["app/settings.py", "poetry.lock"]
    rows = [
        (key, random_string(rng, HEX, 40), None, paths[key % 2]) for key in range(200)
    ]
    findings = extract_candidates(documents(spark, rows[:160]))
    model = train_secret_model(
        findings.selectExpr("*", "doc_id % 2 = 0 AS is_secret"), []
    )
    scanned = scan_secrets(documents(spark, rows[160:]), model)
    assert set(scanned.select("source", "n_secrets").collect()) == {
        (paths[0], 1),
        (paths[1], 0),
    }


def test_training_without_findings_raises(spark):
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_model(generate_synthetic_findings(spark, [], examples=0), [])
