"""Chat formatting: records of any known layout become turns, and turns become training text.

The layout of a record is told by a fingerprint, the hash of the paths of its non-null fields.
A declared mapping per layout says which paths hold the turns. The template marks turns with
control strings; the same strings inside a text are escaped, so a text can neither end its turn
nor start another, and reading back gives it unchanged. Everything is DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    ``turns``: (role, path) for each single field, in order; or, with ``listed``, the path of an
    array with its fields for role and text. ``optional``: paths that a record may lack.
    ``joined``: paths whose texts one turn joins with an empty line between.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    listed: tuple[str, str, str] | None = None
    optional: frozenset[str] = frozenset()

    def paths(self) -> set[str]:
        if self.listed:
            return {f"{self.listed[0]}.{field}" for field in self.listed[1:]}
        return {path for _, paths in self.turns for path in paths}


LAYOUTS = (
    Layout("messages", listed=("messages", "role", "content")),
    Layout("conversations", listed=("conversations", "from", "value")),
    Layout(
        "instruction",
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        optional=frozenset({"system", "input"}),
    ),
    Layout("prompt", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=frozenset({"system"})),
)
#: Other names for the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, at: str = "") -> list[tuple[str, str]]:
    """(path, column that is null where the path is absent) of every leaf; an array is present
    or absent as a whole."""
    if isinstance(kind, T.StructType):
        return [leaf for f in kind.fields for leaf in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return [(f"{at}.{f.name}", at) for f in kind.elementType.fields]
    return [(at, at)]


def _quoted(path: str) -> str:
    return ".".join(f"`{name}`" for name in path.split("."))


def fingerprint(record: DataFrame, names: set[str]) -> Column:
    """The hash of the sorted paths in ``names`` that are not null in a row."""
    present = [F.when(F.col(_quoted(col)).isNotNull(), F.lit(path)) for path, col in sorted(field_paths(record.schema)) if path in names]
    return F.xxhash64(F.concat_ws("\n", *present))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with two columns more: layout and turns (array of role and text).

    Only paths that some layout names count for the fingerprint, so other columns do no harm.
    A record of no known layout has null in both. Null texts are empty; null roles too.
    """
    known = {path for layout in layouts for path in layout.paths()}
    there = {path for path, _ in field_paths(records.schema)}
    mark = fingerprint(records, known)
    layout_of, turns_of = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    renamed = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])

    def listed_turns(array: str, role: str, content: str) -> Column:
        return F.transform(
            F.col(_quoted(array)),
            lambda m: F.struct(F.coalesce(renamed[m[role]], text(m[role])).alias("role"), text(m[content]).alias("text")),
        )

    for layout in layouts:
        free = sorted(layout.optional & there)
        needed = layout.paths() - layout.optional
        if not needed <= there:
            continue
        for some in (set(x) for n in range(len(free) + 1) for x in combinations(free, n)):
            if layout.listed:
                turns = listed_turns(*layout.listed)
            else:
                held = [(role, [p for p in paths if p in needed | some]) for role, paths in layout.turns]
                turns = F.array(
                    *[
                        F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *[F.col(_quoted(p)).cast("string") for p in paths]).alias("text"))
                        for role, paths in held
                        if paths
                    ]
                )
            ours = mark == F.xxhash64(F.lit("\n".join(sorted(needed | some))))
            layout_of = F.when(ours, layout.name).otherwise(layout_of)
            turns_of = F.when(ours, turns).otherwise(turns_of)
    return records.select("*", layout_of.alias("layout"), turns_of.alias("turns"))


def messages_from_rows(rows: DataFrame) -> DataFrame:
    """(conv_id, messages) from one row per turn (conv_id, turn, role, text), in turn order.
    Repeated rows are repeated turns; turns of equal number follow role, then text."""
    turn = F.struct("turn", F.col("role").alias("role"), F.col("text").alias("content"))
    return rows.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.content.alias("content"))).alias("messages")
    )


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescaped(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def formatted(records: DataFrame) -> DataFrame:
    """``records`` (with turns) and two columns more: ``segments``, an array of text and loss,
    and ``formatted``, their texts joined.

    A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
    Only the texts of assistant turns are marked for the loss.
    """
    def pieces(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        role = F.replace(_escaped(turn.role), F.lit("\n"), F.lit("\\\n"))
        return F.array(
            piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
            piece(_escaped(turn.text), turn.role == "assistant"),
            piece(F.lit(f"{END}\n"), F.lit(False)),
        )

    cut = records.withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(text: Column) -> Column:
    """The turns (role, text) in a formatted text, unescaped."""
    header = r"(?s)^([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n.*$"

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, header, 1)
        body = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 2 - len(END))
        return F.struct(_unescaped(role).alias("role"), _unescaped(body).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation in ``rows`` (conv_id, turn, role, text) and describe what the
    formatted text says when read back: conv_id, n_turns, turns_sha256 (role, line break, text,
    line break of each turn), loss_chars and loss_sha256 (the texts under the loss mask, joined)
    and formatted_chars. Rows with a null conv_id are one conversation; no rows, no result."""
    out = formatted(canonical_turns(messages_from_rows(rows))).select("conv_id", "segments", "formatted")
    lines = F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: _unescaped(s.text)), "")
    return out.withColumn("read", read_turns(F.col("formatted"))).withColumn("learnt", learnt).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
