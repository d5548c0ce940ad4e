"""Synthetic training data to bootstrap the secret model until real labelled findings exist.

All credentials here are fake: random characters in publicly documented formats. Positive and
negative examples are surrounded by words from the corpus, so the model trains on its vocabulary.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.expressions import nested_literal
from shopweave.llm.secret_scan import extract_candidates
from shopweave.operators.frames import create_constant_df
from shopweave.sources.scratch import stage

# In a template, ``<kind>`` expands to one random value of that kind, and ``<kind 8-12>`` to 8-12.
_SLOT_VALUES = {
    "alnum": string.ascii_letters + string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base64": string.ascii_letters + string.digits + "+/",
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "mark": "!#$%*+?@^",
    "typed": string.ascii_letters + string.digits + "!#$%*&,;()@^?_-",
    "upper": string.ascii_uppercase,
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "x": "x",
    "is": (" = ", "=", ": ", "  =  "),
    "secret": (
        "access_token",
        "api_key",
        "apikey",
        "auth",
        "client_secret",
        "secret",
        "token",
    ),
    "password": ("db_password", "passphrase", "passwd", "password", "pwd"),
    "nothing": (
        "None",
        "null",
        "true",
        "false",
        "string",
        "required",
        "********",
        "$PASSWORD",
    ),
    "key": ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"),
    "header": ("", "Version: <Word> <digit>\n\n"),
    "line": ("<base64 64>\n",),
    "digest": (
        "checksum",
        "commit",
        "digest",
        "etag",
        "hash",
        "id",
        "md5",
        "revision",
        "sha256",
    ),
    "random": (
        "<hex 32-64>",
        "<hex 40>",
        "<alnum 16-48>",
        "<base64 40>",
        "<urlsafe 24-64>",
    ),
    "hashed": ("<hex 32>", "<hex 40>", "<hex 64>", "<uuid>", "<base64 43>="),
    "uuid": ("<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",),
    "blank": (
        "YOUR_API_KEY_HERE",
        "changeme",
        "<x 8-40>",
        "${ACCESS_TOKEN}",
        "[REDACTED]",
    ),
    "issued": (
        "AKIA<base32 16>",
        "ASIA<upper 12><base32 4>",
        "AIza<urlsafe 35>",
        "eyJ<urlsafe 17-33>.eyJ<urlsafe 30-90>.<urlsafe 43>",
        "ghp_<alnum 36>",
        "glpat-<urlsafe 20>",
        "sk_live_<alnum 24>",
        "xoxb-<digit 11>-<digit 12>-<alnum 24>",
    ),
    "path": (
        "",
        "<word>",
        "<word><digit>",
        "src/<word>.py",
        "docs/<word>.md",
        "config/<word>.yml",
    ),
    "listing": ("package-lock.json", "go.sum", "CHANGELOG.md", "checksums.txt"),
}
# (text, path) template pairs. The secret is delimited by « and ».
_SECRET_TEMPLATES = (
    ('<secret><is>"«<random>»"', "<path>"),
    ("<secret><is>'«<random>»'", "<path>"),
    ("<secret><is>«<random>»", "<path>"),
    ("<secret><is>«<uuid>»", "<path>"),
    ('<secret><is>"«<typed 12-40>»"', "<path>"),
    ('<secret> "«<random>»"', "<path>"),
    ("<secret> is «<random>»", "<path>"),
    ('<word> = "«<random>»"', "<path>"),
    ("<word>=«<random>»", ".env"),
    ("Authorization: Bearer «<random>»", "<path>"),
    ("Authorization: Basic «<base64 16-60>»", "<path>"),
    ("https://<word>.example/<word>?<secret>=«<random>»", "<path>"),
    ('<password><is>"«<typed 4-24>»"', "<path>"),
    ("<password><is>'«<alnum 4-16>»'", "<path>"),
    ("<password><is>'«<word 1-3><digit 0-3>»'", "<path>"),
    ('<password><is>"«<word> <word> <word 1-2> <word>»"', "<path>"),
    ("<password><is>«<alnum><typed 6-20><alnum>»", "<path>"),
    ("<password><is>«<word><Word><digit 2-4><mark 0-1>»", "<path>"),
    ("postgres://<word>:«<alnum 4-20>»@<word>.example", "<path>"),
    ("https://<word>:«<alnum 20-300>»@<word 2>.<word>.com/<word>/<word>", "<path>"),
    ("«<issued>»", "<path>"),
    ("«<issued>»", "<listing>"),
    ("<secret><is>«<issued>»", "<path>"),
    ("«-----BEGIN <key>-----\n<header><line 1-12>-----END <key>-----»", "<path>"),
)
_NON_SECRET_TEMPLATES = (
    ("<word 4-7>", "<path>"),
    ("<Word><word 3-5>", "<path>"),
    ("<part 6-12>", "<path>"),
    ("<word><Word 3-5>", "<path>"),
    ("<word>_<word>-<word>_<word><digit 0-2>", "<path>"),
    ("<word><is><word 2-4>", "<path>"),
    ('<word><is>"<word 2-4>"', "<path>"),
    ("<word 1-4>.<digit 2>@<word><digit>.<word 2>.com", "<path>"),
    ("mailto:<word 1-3>@<word>.example.com", "<path>"),
    ("https://<word>.example/<word>/<word>-<digit 1-6>", "<path>"),
    ("/<word>/<word>/<word>/<word>.txt", "<path>"),
    ("<digit 16-20>", "<path>"),
    ("<x 16-200>", "<path>"),
    ("<word 10-40>", "<path>"),
    ("<base64 76-200>", "<path>"),
    ("<digit 4>-<digit 2>-<digit 2>T<digit 6>Z", "<path>"),
    ("<word><is><digit 8-12>", "<path>"),
    ("<uuid>", "<path>"),
    ("<digest> <hashed>", "<path>"),
    ("<digest><is><hashed>", "<path>"),
    ('<digest><is>"<hashed>"', "<path>"),
    ('<word> = "<hashed>"', "<listing>"),
    ("<hashed>", "<listing>"),
    ("<hashed>", "<path>"),
    ("data:image/png;base64,<base64 60-200>", "<path>"),
    ('<secret><is>"<blank>"', "<path>"),
    ("<password><is><blank>", "<path>"),
    ("<secret> = <word>.<word>_<word>", "<path>"),
    ("<password> = <word>_<word>(<word 0-1>)", "<path>"),
    ('<password><is>"<blank>"', "<path>"),
    ("<password><is><nothing>", "<path>"),
    ("<password>: <word 1-2>", "<path>"),
    ("<secret>: <word 1-2>", "<path>"),
    ('"key": "<word 1-2>"', "<path>"),
)
_COMMON_WORDS = (
    "about after first from have other that their there this when which with".split()
)
_SLOT_PATTERN = re.compile(r"<(\w+)(?: (\d+)(?:-(\d+))?)?>")


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``examples`` snippets and return their candidates with an ``is_secret`` label."""
    rng = random.Random(seed)
    words = [*dictionary, *_COMMON_WORDS]
    slot_values = _SLOT_VALUES | {
        "word": words,
        "Word": [word.title() for word in words],
        "part": [word[-3:] for word in words],
    }

    def render_template(template: str) -> str:
        def expand_slot(slot: re.Match) -> str:
            count = rng.randint(int(slot[2] or 1), int(slot[3] or slot[2] or 1))
            return render_template("".join(rng.choices(slot_values[slot[1]], k=count)))

        return _SLOT_PATTERN.sub(expand_slot, template)

    # Snippets with an odd doc_id contain a secret.
    snippets, secrets = [], []
    for doc_id in range(examples):
        text, path = rng.choice(
            _SECRET_TEMPLATES if doc_id % 2 else _NON_SECRET_TEMPLATES
        )
        text = render_template(f"<word> <word> {text} <word> <word>")
        if rng.random() < 0.1:
            text = text.upper()
        parts = re.split("[«»]", text)
        secrets.append("".join(parts[1:2]))
        snippets.append(
            {"doc_id": doc_id, "text": "".join(parts), "path": render_template(path)}
        )
    docs = stage(
        create_constant_df(spark, snippets, "doc_id bigint, text string, path string")
    )
    value = F.col("value")
    secret = F.get(nested_literal(secrets, "array<string>"), F.expr("int(doc_id)"))
    is_secret = (secret != "") & (secret.contains(value) | value.contains(secret))
    return extract_candidates(docs, "path").withColumn("is_secret", is_secret)
