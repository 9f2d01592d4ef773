r"""Formatting conversations of mixed layouts for supervised fine-tuning.

Records arrive as variants in whatever layout their source uses. The field
paths of a record, without their types, are hashed to a fingerprint; the
fingerprint selects one of the declared LAYOUTS, which says where roles and
texts are found. The turns of a conversation are then written with a template:

    <turn>ROLE<text>TEXT</turn>

A control string inside a role or text gets a backslash after its `<` (and one
more for each that is there already), which `unescape` takes away again, so
that the marks of the template can't be forged and every text can be restored.

Defined cases: a null role or text counts as empty; repeated rows are repeated
turns; turns without a number come last; ties are ordered by role, then text;
records of an unknown layout raise an error, since dropping them would lose
data silently; an empty table gives no conversations; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"

# Layout: a sample record, and the turns as SQL over the variant `record`.
LAYOUTS = {
    "turn": (
        '{"role": "", "text": ""}',
        "array(struct(variant_get(record, '$.role', 'string'), variant_get(record, '$.text', 'string')))",
    ),
    "messages": (
        '{"messages": [{"role": "", "content": ""}]}',
        "transform(variant_get(record, '$.messages', 'array<struct<role: string, content: string>>'),"
        " m -> struct(m.role, m.content))",
    ),
    "conversations": (
        '{"conversations": [{"from": "", "value": ""}]}',
        "transform(variant_get(record, '$.conversations', 'array<struct<`from`: string, value: string>>'),"
        " m -> struct(CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, m.value))",
    ),
    "prompt": (
        '{"prompt": "", "completion": ""}',
        "array(struct('user', variant_get(record, '$.prompt', 'string')),"
        " struct('assistant', variant_get(record, '$.completion', 'string')))",
    ),
    "instruction": (
        '{"instruction": "", "output": ""}',
        "array(struct('user', variant_get(record, '$.instruction', 'string')),"
        " struct('assistant', variant_get(record, '$.output', 'string')))",
    ),
    "instruction with input": (
        '{"instruction": "", "input": "", "output": ""}',
        "array(struct('user', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'),"
        " nullif(variant_get(record, '$.input', 'string'), ''))),"
        " struct('assistant', variant_get(record, '$.output', 'string')))",
    ),
}

_CONTROL = r"<(\\*)(turn>|text>|/turn>)"
_ESCAPED = r"<\\(\\*)(turn>|text>|/turn>)"
_SCALAR = r": [A-Z]+(\(\d+,\d+\))?(?=[,>])"


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _SCALAR, ""))


def canonical_turns(record: Column) -> Column:
    """The turns of a record as an array of (role, text), by the layout that its fingerprint selects."""
    turns = F.raise_error(F.concat(F.lit("no layout for a record with fields "), F.schema_of_variant(record)))
    found = None
    for sample, expression in LAYOUTS.values():
        same = F.col("_fingerprint") == fingerprint(F.parse_json(F.lit(sample)))
        value = F.expr(expression).cast(TURNS)
        found = F.when(same, value) if found is None else found.when(same, value)
    return found.otherwise(turns.cast(TURNS))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2")


def format_conversations(records: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_turns, the loss mask.

    `records` has conv_id, turn (the order of records within a conversation)
    and record, a variant. loss_turns says for each turn in order whether its
    text, without the marks around it, is trained on.
    """
    turns = (
        records.select("conv_id", "turn", "record")
        .withColumn("_fingerprint", fingerprint(F.col("record")))
        .select("conv_id", "turn", F.posexplode(canonical_turns(F.col("record"))).alias("part", "said"))
    )
    role, text = F.coalesce("said.role", F.lit("")), F.coalesce("said.text", F.lit(""))
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "part", role.alias("role"), text.alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    segment = lambda t: F.concat(F.lit("<turn>"), escape(t.role), F.lit("<text>"), escape(t.text), F.lit("</turn>"))
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("turns", segment), "").alias("formatted"),
        F.transform("turns", lambda t: t.role == trained_role).alias("loss_turns"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Restore what was formatted: conv_id and turns, an array of (role, text, trained)."""
    pieces = F.split("formatted", "</turn>")
    said = F.slice(pieces, 1, F.size("loss_turns"))
    return formatted.select(
        "conv_id",
        "formatted",
        F.zip_with(
            said,
            "loss_turns",
            lambda piece, trained: F.struct(
                unescape(F.substring_index(F.substring_index(piece, "<text>", 1), "<turn>", -1)).alias("role"),
                unescape(F.substring_index(piece, "<text>", -1)).alias("text"),
                trained.alias("trained"),
            ),
        ).alias("turns"),
    )
