"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. Features cover each candidate's length, character
transitions, dictionary word coverage, document path and surrounding text. The forest is trained on
labelled findings and compiled to a single SQL expression, so a scan uses only row-level built-in
functions, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.frames import unique_column_name
from shopweave.operators.frames import evaluate_once
from shopweave.sources.scratch import stage, workspace

_PASSWORD_KEYWORDS = "password|passwd|passphrase|pass|pwd"
_SECRET_KEYWORDS = f"{_PASSWORD_KEYWORDS}|token|secret|key|credentials?|auth"
# The assignment operator. It is matched along with the value but excluded from the candidate.
_ASSIGNMENT_PATTERN = r"\h*+[=:][=>]?+\h*+[\x22\x27]?+"

# Matches, in order: private keys, passwords in URLs, full values assigned to secret-like names,
# other assigned values of 8+ characters, and tokens of 16+ characters. There is no maximum length.
CANDIDATE_PATTERN = rf"""(?x)
    -----BEGIN[A-Z\x20]*\x20PRIVATE\x20KEY[A-Z\x20]*----- (?:
        (?: [^-]++ | -(?!----) )*+ -----END[A-Z\x20]+-----
      | (?: (?:\s|\\[nr])++ (?: [A-Z][\w-]++:\x20.*+ | [\w+/=]{{16,}}+ ) )*+ )
  | : (?<=\w:) [^\s:@/\x22\x27]++ (?=@\w)
  | (?<!\h) (?=\h*+[=:]) (?<=(?i:{_SECRET_KEYWORDS})[\x22\x27]?) {_ASSIGNMENT_PATTERN} (?!-----BEGIN|\w*+:?//) (?:
        (?<=\x22) (?: [^\x22\\\n]++ | \\. )++ (?=\x22)
      | (?<=\x27) (?: [^\x27\\\n]++ | \\. )++ (?=\x27)
      | (?: [^\s\x22\x27;,&<>()]++ | [;,&()] (?=[^\s\x22\x27]) (?![\w.-]++=) )++ )
  | (?=[=:]) {_ASSIGNMENT_PATTERN} (?!-----BEGIN|/|\w++://) [^\s\x22\x27=:;,&<>()]{{8,}}+ ={{0,2}}
  | (?<![\w+/-]) (?=[\w+/.-]{{16}}) (?![\w.-]++ (?<=(?i:{_SECRET_KEYWORDS})) [\x22\x27]?\h*+[=:])
        [\w+/-] [\w+/.-]{{14,}} [\w+/-] (?: ={{1,2}} (?![^\s\x22\x27;,.&<)]|.\w) )?
"""
CONTEXT_CHARS = 48
MASK = "[REDACTED]"

# Match counts divided by candidate length: character transitions first, then character classes.
_RATE_FEATURES = {
    "class_changes": "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+",
    "letter_digit_changes": "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])",
    "case_changes": "[a-z](?=[A-Z])",
    "doubled": r"(.)(?=\1)",
    "digits": "[0-9]",
    "hex_digits": "[0-9a-fA-F]",
    "separators": "[-_./]",
}
# Patterns tested against the candidate, its surrounding text or the document path.
_BOOLEAN_FEATURES = {
    "issuer_prefix": (
        "c.value",
        r"^(A[KS]IA[A-Z0-9]{16}|gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ|-----BEGIN)",
    ),
    "placeholder": (
        "c.value",
        r"(?i)^(?!-----).*(example|your|changeme|redacted|xxxx)",
    ),
    "reference": (
        "c.value",
        r"^(\$?\{.*|[$%][A-Z_]+%?|<.*>|\*+|[a-z_.]+[(\[][a-z_]*\]?)\z",
    ),
    "key_block": ("c.value", "^-----BEGIN"),
    "secret_word": (
        "c.before",
        rf"(?i)({_SECRET_KEYWORDS}|auth\w*|bearer|basic)( is| was)?\W*\z",
    ),
    "password_word": ("c.before", rf"(?i)({_PASSWORD_KEYWORDS})( is| was)?\W*\z"),
    "harmless_word": (
        "c.before",
        r"(?i)(commit|revision|checksum|digest|hash|sha\d*|md5|etag|(\b|_|uu)id|base64)\W*\z",
    ),
    "assigned": ("c.before", r"[=:]\W{0,3}\z"),
    "quoted": ("c.after", r"^[\x22\x27]"),
    "before_host": ("c.after", "^@"),
    "after_user": ("c.before", r"@\z"),
    "in_address": ("c.before", r"://\S*\z"),
    "settings_path": ("path", r"(?i)\.env|config|secret|credential|settings"),
    "generated_path": ("path", r"(?i)lock|\.sum|checksum|manifest|changelog"),
}
_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and a forest compiled to SQL: the positive vote rate for features ``f``."""

    dictionary: Sequence[str]
    forest: str


def build_dictionary(docs: DataFrame, size: int = 2000) -> list[str]:
    """Return the most frequent words of 3-8 letters a-z, breaking ties alphabetically."""
    words = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(r"\b[a-z]{3,8}\b"), 0
    )
    counts_df = (
        docs.select(F.explode_outer(words).alias("word"))
        .dropna()
        .groupBy("word")
        .count()
    )
    with workspace(docs.sparkSession):
        return [
            row.word for row in counts_df.orderBy(F.desc("count"), "word").take(size)
        ]


def extract_candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """Return one ``(doc_id, path, value, before, after)`` row per candidate, for labelling."""
    candidates = F.inline(F.expr(_with_candidates_sql(path, "candidates")))
    return docs.select("doc_id", F.expr(_path_sql(path)).alias("path"), candidates)


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 50_000,
    num_trees: int = 21,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on ``extract_candidates`` output with a boolean ``is_secret`` label.

    At most ``max_findings`` findings are sampled by hash, so the model does not depend on row
    order. Findings with a null value or label are ignored; raises ``ValueError`` if none
    remain.
    """
    context_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after", "path")
    ]
    sample_df = (
        findings.where((F.col("value") != "") & F.isnotnull("is_secret"))
        .select(
            "value", *context_cols, F.col("is_secret").cast("double").alias("label")
        )
        .select(F.struct("value", "before", "after").alias("c"), "path", "label")
        .orderBy(F.xxhash64("c", "path", "label", F.lit(seed)))
        .limit(max_findings)
    )
    features = array_to_vector(F.expr(_features_sql(dictionary))).alias("features")
    with workspace(findings.sparkSession):
        training_df = stage(sample_df.select(features, "label"))
        if training_df.isEmpty():
            raise ValueError("There are no labelled findings to learn from")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        forest = classifier.fit(training_df.coalesce(1))
    votes_sql = " + ".join(_tree_to_sql(tree.toDebugString) for tree in forest.trees)
    return SecretModel(tuple(dictionary), f"({votes_sql}) / {num_trees}")


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path: str | None = "source",
) -> DataFrame:
    """Scan each row's full ``text`` for secrets. ``path`` names the source path column.

    Adds ``n_candidates``, ``n_secrets``, ``secrets`` (zero-based ``start`` and ``length`` in code
    points, and a ``score`` of at least ``threshold``) and ``redacted``, the text with every secret
    masked. Null text has no candidates and stays null, and a null path is treated as empty. Rows
    are processed independently, so duplicates are preserved and empty input produces empty output.
    """
    result_col = unique_column_name(docs, "found")
    scanned_df = evaluate_once(docs, **{result_col: _scan(model, threshold, path)})
    output_cols = ("n_candidates", "n_secrets", "secrets", "redacted")
    return scanned_df.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    path: str | None = "source",
) -> DataFrame:
    """Mask the secrets that ``scan_secrets`` detects in ``text``, keeping all rows and columns."""
    return docs.withColumn("text", _scan(model, threshold, path)["redacted"])


def _scan(model: SecretModel, threshold: float, path: str | None) -> Column:
    # Compute prefix sums in blocks to keep them cheap for texts with many candidates.
    block_index = f"int(i / {_SUM_BLOCK_SIZE})"
    block_offset = f"i % {_SUM_BLOCK_SIZE}"
    block_sum = _total(f"slice(strides, b * {_SUM_BLOCK_SIZE} + 1, {_SUM_BLOCK_SIZE})")
    end_offset = _total(
        f"slice(blocks, 1, {block_index}) || slice(strides, i - {block_offset} + 1, {block_offset} + 1)"
    )
    is_secret = f"scores[i] >= {float(threshold)}D"
    result_sql = f"""named_struct(
        'n_candidates', size(candidates),
        'n_secrets', size(filter(candidates, (c, i) -> {is_secret})),
        'secrets', array_compact(transform(candidates, (c, i) -> if({is_secret}, named_struct(
            'start', {end_offset} - length(c.value),
            'length', length(c.value),
            'score', scores[i]), NULL))),
        'redacted', gaps[0] || array_join(
            transform(candidates, (c, i) -> if({is_secret}, '{MASK}', c.value) || gaps[i + 1]), ''))"""
    features_sql = f"transform(candidates, c -> {_features_sql(model.dictionary)})"
    scored_sql = _let_sql(
        result_sql,
        scores=f"transform({features_sql}, f -> {model.forest})",
        strides="transform(candidates, (c, i) -> length(gaps[i]) + length(c.value))",
        blocks=f"transform(sequence(0, int(size(strides) / {_SUM_BLOCK_SIZE})), b -> {block_sum})",
    )
    return F.expr(_with_candidates_sql(path, scored_sql))


def _with_candidates_sql(path: str | None, body: str) -> str:
    """Wrap ``body`` in SQL that binds the ``candidates`` in ``text`` and the ``gaps`` around them."""
    return _let_sql(
        body,
        path=_path_sql(path),
        matches=f"coalesce(regexp_extract_all(string(text), r'{CANDIDATE_PATTERN}', 0), array())",
        leads=f"transform(matches, found -> regexp_extract(found, r'^{_ASSIGNMENT_PATTERN}', 0)) || array('')",
        between=f"if(size(matches) > 0, split(string(text), r'{CANDIDATE_PATTERN}'), array(string(text)))",
        gaps="zip_with(between, leads, (gap, lead) -> gap || lead)",
        candidates=rf"""transform(matches, (found, i) -> named_struct(
            'value', substr(found, length(leads[i]) + 1),
            'before', right(between[i], {CONTEXT_CHARS}) || regexp_replace(leads[i], r'\h+', ' '),
            'after', left(gaps[i + 1], {CONTEXT_CHARS})))""",
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Build a SQL let-expression that evaluates each binding once, in order, and then ``body``."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _path_sql(column: str | None) -> str:
    return f"coalesce(string(`{column}`), '')" if column else "''"


def _features_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the feature vector of a candidate ``c`` in the document at ``path``."""
    word_literals = ", ".join(
        f"'{word}'" for word in dictionary if re.fullmatch("[a-z]{3,8}", word)
    )
    longest_word_length = (
        "array_max(transform(sequence(3, 8), n ->"
        f" if(left(tail, n) IN ({word_literals or 'NULL'}), least(n, length(tail)), 0)))"
    )
    covered_chars = f"""aggregate(
        transform(
            regexp_extract_all(lower(c.value), '(?s)(?=([a-z]{{0,8}})).'), tail -> {longest_word_length}),
        named_struct('covered', 0, 'ahead', 0),
        (so_far, n) -> named_struct(
            'covered', so_far.covered + int(greatest(so_far.ahead, n) > 0),
            'ahead', greatest(so_far.ahead, n) - 1)
    ).covered"""
    features = [
        "length(c.value)",
        f"{covered_chars} / length(c.value)",
        *(
            f"size(regexp_extract_all(c.value, r'{pattern}', 0)) / length(c.value)"
            for pattern in _RATE_FEATURES.values()
        ),
        *(
            f"{field} RLIKE r'{pattern}'"
            for field, pattern in _BOOLEAN_FEATURES.values()
        ),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string, which lists nodes in pre-order, to nested SQL ifs."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse_subtree() -> str:
        feature, threshold, prediction = next(nodes).groups()
        return (
            f"{prediction}D"
            if prediction
            else f"if(f[{feature}] <= {threshold}D, {parse_subtree()}, {parse_subtree()})"
        )

    return parse_subtree()


def _total(array_sql: str) -> str:
    return f"aggregate({array_sql}, 0, (total, number) -> total + number)"
