"""Distributed parser for the INSERT statements in a SQL script.

String literals escape their line breaks, so no line starts inside a literal and each line can be
split independently at every INSERT, opening parenthesis and semicolon. Cumulative sums then number
the statements and their *parts*: the header, the column list and each VALUES row. No task holds
more than one line, row or Arrow batch in memory, regardless of how many rows a statement has.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopweave.functions.cells import declarations
from shopweave.functions.expressions import nested_literal, let
from shopweave.functions.text import digest
from shopweave.operators.frames import join_summary
from shopweave.sources.pieces import read_fragments, read_records
from shopweave.sources.scratch import scratch_scope, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATEMENT_KEY = ["file_path", "statement_no"]

_STRING_CONTENT = r"(?:[^'\\]++|\\.?|'')*+"
# An unterminated quote consumes the rest of its line.
_QUOTED = rf"""'{_STRING_CONTENT}'?|"(?:[^"\\]++|\\.?)*+"?|`[^`]*+`?"""
_COMMENT = r"--.*|#.*|/\*.*?\*/"
_CODE = rf"""(?:{_QUOTED}|[^'"`#/-]++|(?!{_COMMENT}).)*+"""
_FRAGMENT = rf"""(?is)(?:\(|INSERT\b)?(?:{_QUOTED}|[^'"`(;\w]++|(?!INSERT\b)\w++)*+;?"""

_LITERAL = rf"SHA2\s*\(\s*'{_STRING_CONTENT}'\s*,\s*256\s*\)|'{_STRING_CONTENT}'|-?[0-9.]++|TRUE|FALSE|NULL"
_INSERT = r"(?i)\AINSERT\b"
_IDENTIFIER = r"(?:\w++|`\w++`)"
_INSERT_HEADER = rf"(?i)\AINSERT\s+INTO\b\s*(?:{_IDENTIFIER}\s*\.\s*)?({_IDENTIFIER})\s*(?:VALUES)?\z"
_COLUMN_LIST = rf"(?i)\A\(\s*({_IDENTIFIER}(?:\s*,\s*{_IDENTIFIER})*+)\s*\)\s*VALUES\z"
_VALUES_ROW = rf"(?is)\A\(\s*(?:{_LITERAL})(?:\s*,\s*(?:{_LITERAL}))*+\s*\)\s*[,;]\z"

# MySQL escape sequences that do not simply decode to the character after the backslash.
_ESCAPES = {
    r"\0": "\0",
    r"\b": "\b",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\Z": "\x1a",
    r"\%": r"\%",
    r"\_": r"\_",
}


def read_inserts(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse SQL scripts and return their INSERT statements and the parts of all statements.

    Each statement has a ``table_name``, ``columns`` and, if it is invalid, a ``reason``. Each part
    has a ``part_no`` and ``text``; VALUES rows also have their ``values`` as strings.
    """
    with scratch_scope() as retain:
        raw_parts = _assemble_statement_parts(
            _split_into_fragments(read_fragments(spark, paths))
        )
        if unsupported := raw_parts.where("refused").select("file_path").first():
            raise ValueError(
                f"{unsupported.file_path} has a DELIMITER or a /* comment of several lines"
            )
        parts = retain(stage(_parts(raw_parts), "zstd"))
    return stage(_parse_insert_statements(parts)), parts.select(
        *STATEMENT_KEY, "part_no", "text", "values"
    )


def mask_passwords(text: Column) -> Column:
    """Mask the string passed to each SHA2 call in a statement part."""
    return F.regexp_replace(text, rf"(?is)(SHA2\s*\(\s*'){_STRING_CONTENT}", "$1***")


def _split_into_fragments(lines: DataFrame) -> DataFrame:
    text = F.col("text")
    without_comments = F.regexp_replace(text, rf"(?s)\G({_CODE})(?:{_COMMENT})", "$1 ")
    may_have_comment = text.contains("--") | text.contains("#") | text.contains("/*")
    code = F.when(may_have_comment, without_comments).otherwise(text)
    return (
        lines.select(
            "file_path",
            "offset",
            F.explode(F.regexp_extract_all(code, F.lit(_FRAGMENT), 0)),
        )
        .withColumn("text", F.btrim("col", F.lit(" \t\f\N{BYTE ORDER MARK}")))
        .where("text != ''")
        .withColumn("place", F.monotonically_increasing_id())
        .drop("col")
    )


def _assemble_statement_parts(fragments: DataFrame) -> DataFrame:
    """Assemble numbered parts, flagging as ``refused`` any that change how later lines parse."""
    text = F.col("text")
    without_quoted = F.regexp_replace(text, f"(?s){_QUOTED}", "")
    may_be_unsupported = text.contains("/*") | text.rlike(r"(?i)\ADELIMITER")
    flags = {
        "ends": text.endswith(";"),
        "starts": text.rlike(_INSERT),
        "opens": text.startswith("("),
        "calls": text.endswith("2") & (F.upper(F.right(text, F.lit(4))) == "SHA2"),
        "refused": may_be_unsupported & without_quoted.rlike(r"(?i)/\*|\ADELIMITER\b"),
    }
    counter_cols = ["command_no", "statement_no", "part_no"]
    return read_records(
        fragments.withColumns(flags),
        _join_fragments_kernel,
        counter_cols,
        ["refused"],
        glue=" ",
    )


def _join_fragments_kernel(tile: pa.RecordBatch) -> tuple[dict, list[int]]:
    ends_command, starts_insert, opens_paren, starts_call, is_unsupported = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("ends", "starts", "opens", "calls", "refused")
    )
    commands_ended = np.cumsum(ends_command)
    # A parenthesis that follows a function name does not start a new part.
    running_totals = [
        commands_ended,
        commands_ended + np.cumsum(starts_insert),
        np.cumsum(opens_paren) - np.cumsum(starts_call),
    ]
    counters = np.array(
        [
            running_totals[0] - ends_command,
            running_totals[1] - ends_command,
            running_totals[2] + starts_call,
        ]
    )
    part_starts = np.flatnonzero(np.append(True, np.diff(counters).any(axis=0)))
    offsets = pa.array(np.append(part_starts, len(tile)), pa.int32())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tile["text"].cast(pa.string())), " "
    )
    columns = dict(
        zip(("command_no", "statement_no", "part_no"), counters[:, part_starts])
    )
    columns |= {
        "text": texts,
        "refused": np.logical_or.reduceat(is_unsupported, part_starts),
    }
    return columns, [totals[-1] for totals in running_totals]


def _parts(raw_parts: DataFrame) -> DataFrame:
    text = F.col("text")
    literals = F.regexp_extract_all(text, F.lit(f"(?is){_LITERAL}"), 0)
    column_names = F.regexp_extract_all(
        F.lower(F.regexp_extract(text, _COLUMN_LIST, 1)), F.lit(r"\w+"), 0
    )
    table_name = F.btrim(F.regexp_extract(text, _INSERT_HEADER, 1), F.lit("`"))
    ends_with_values = ~text.endswith(",") & (
        F.upper(F.right(text, F.lit(6))) == "VALUES"
    )
    return raw_parts.withColumns(
        {
            "table_name": F.when(text.rlike(_INSERT), table_name),
            "columns": F.when(
                ends_with_values & text.rlike(_COLUMN_LIST), column_names
            ),
            "values": F.when(
                text.rlike(_VALUES_ROW), F.transform(literals, _parse_literal)
            ),
            "leads_rows": ends_with_values,
            "ends": text.endswith(";"),
        }
    )


def _parse_insert_statements(parts: DataFrame) -> DataFrame:
    statements = parts.groupBy(*STATEMENT_KEY, "command_no").agg(
        F.expr("lower(max(table_name)) AS table_name"),
        F.expr("max(columns) AS listed"),
        F.expr("count(*) - count(values) AS other_parts"),
        F.expr(
            "min(if(leads_rows, part_no, NULL)) - min(part_no) + 1 AS leading_parts"
        ),
        F.expr("min(array_size(values)) AS fewest"),
        F.expr("max(array_size(values)) AS most"),
        F.expr("bool_or(ends) AS ended"),
    )
    # Skip INSERTs nested in another kind of statement, such as a trigger, up to its semicolon.
    command_key = ["file_path", "command_no"]
    first_tables = statements.groupBy(*command_key).agg(
        F.min_by("table_name", "statement_no").alias("first")
    )
    inserts = join_summary(statements, first_tables.dropna(), command_key).dropna(
        subset="table_name"
    )
    reason_expr = """CASE
        WHEN NOT ended THEN 'cut off'
        WHEN NOT (other_parts = if(listed IS NULL, 1, 2) AND other_parts <=> leading_parts)
            OR table_name = '' THEN 'unreadable'
        WHEN declared IS NULL THEN 'unknown table'
        WHEN array_intersect(columns, declared) != columns THEN 'unknown or repeated column'
        WHEN fewest != most OR most != size(columns) THEN 'wrong number of values'
    END AS reason"""
    return (
        inserts.withColumn("declared", declarations()[F.col("table_name")]["name"])
        .withColumn("columns", F.coalesce("listed", "declared"))
        .selectExpr(*STATEMENT_KEY, "table_name", "columns", reason_expr)
    )


def _parse_literal(literal: Column) -> Column:
    content = let(F.regexp_extract(literal, f"(?s)'({_STRING_CONTENT})'", 1), _unescape)
    keyword = F.upper(literal)
    unquoted = literal.substr(F.lit(2), F.length(literal) - 2)
    return (
        F.when(F.ascii(literal).between(ord("-"), ord("9")), literal)
        .when(literal.startswith("'"), let(unquoted, _unescape))
        .when(literal.endswith(")"), digest(content))
        .when(keyword == "TRUE", "1")
        .when(keyword == "FALSE", "0")
        .when(keyword != "NULL", literal)
    )


def _unescape(content: Column) -> Column:
    def decode_token(token: Column) -> Column:
        replacement = nested_literal(_ESCAPES, "map<string,string>")[token]
        is_escape = token.startswith("\\") | token.startswith("'")
        return F.when(
            is_escape, F.coalesce(replacement, F.substr(token, F.lit(2)))
        ).otherwise(token)

    tokens = F.regexp_extract_all(content, F.lit(r"(?s)\\.|''|[^'\\]+"), 0)
    has_escapes = content.contains("\\") | content.contains("'")
    return F.when(
        has_escapes, F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(content)
