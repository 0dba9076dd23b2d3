"""Serialize rows as human-readable JSON and hash their content for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, substring, unhex

from aerosift.functions.literals import literal, sql_in_list, quoted

# Control characters that have no short JSON escape and whose hex code contains a letter.
_HEX_LETTER_ESCAPES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def json_payload(columns: Sequence[str]) -> Column:
    """Serialize string columns as ``{"a": "x", "b": null}``, matching ``json.dumps`` byte for byte.

    Stored hashes depend on this exact format. Most rows need no escaping and use plain
    concatenation, which is several times faster.
    """
    columns_sql = ", ".join(map(quoted, columns))
    needs_escapes = f"contains(to_json(array(concat_ws('', {columns_sql}))), '\\\\')"
    return expr(
        f"if({needs_escapes}, {_escaped_json_object(columns)}, {_unescaped_json_object(columns)})"
    )


def record_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of the JSON payload with sorted keys, independent of row lineage."""
    return sha2(json_payload(sorted(columns)), 256)


def content_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of columns of any type, for null-safe row equality checks."""
    values = ", ".join(f"CAST({quoted(column)} AS string)" for column in columns)
    return expr(f"sha2(to_json(array({values})), 256)")


def content_digest(columns: Sequence[str]) -> Column:
    """Return the first 128 bits of ``content_hash`` as binary.

    Hashes do not compress, so this shorter form reduces shuffle size.
    """
    return unhex(substring(content_hash(columns), 1, 32))


def _unescaped_json_object(columns: Sequence[str]) -> str:
    parts = []
    for column in columns:
        key_prefix = literal((", " if parts else "{") + f'"{column}": ')
        value = quoted(column)
        parts += [
            key_prefix,
            f"""nvl2({value}, '"', 'null')""",
            value,
            f"""nvl2({value}, '"', '')""",
        ]
    return f"concat_ws('', {', '.join(parts)}, '}}')"


def _escaped_json_object(columns: Sequence[str]) -> str:
    """Return SQL for a JSON object with values escaped by Spark and hex escapes lowercased.

    The lambda functions also move the payload into its own generated method. Inlining it would
    make the whole-stage codegen method too large for the JVM to JIT-compile.
    """
    keys = sql_in_list(f'"{column}": ' for column in columns)
    values = ", ".join(map(quoted, columns))
    member_lambda = "(key, value) -> concat(key, btrim(to_json(array(value)), '[]'))"
    members_sql = (
        f"array_join(zip_with(array{keys}, array({values}), {member_lambda}), ', ')"
    )
    # Protect escaped backslashes first, using a placeholder that cannot appear in JSON text.
    replacements = [
        ("\\\\", "\x01"),
        *((f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_ESCAPES),
        ("\x01", "\\\\"),
    ]
    replacements_sql = ", ".join(f"array{sql_in_list(pair)}" for pair in replacements)
    normalized_sql = f"reduce(array({replacements_sql}), {members_sql}, (text, swap) -> replace(text, swap[0], swap[1]))"
    return f"concat('{{', {normalized_sql}, '}}')"
