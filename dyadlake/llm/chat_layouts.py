"""Convert chat records with different layouts to canonical turns using schema fingerprints.

A layout is defined by the field paths it reads, such as `messages[].content`. A record's
fingerprint is the hash of its paths that are known to any layout, and it selects the mapping. A
record with fields from several layouts has its own fingerprint, which is resolved once. Typed
tables are fingerprinted from their schema, and JSON records row by row in Spark SQL.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from dyadlake.llm.columns import nested_literal
from dyadlake.operators.skew import collect_bounded

# Maps role names used by other datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_field(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record


def _get_optional_text(record: Column, path: str, paths: set[str]) -> Column:
    """Return the text at `path`, or null if it is missing, null or empty."""
    value = _get_field(record, path) if path in paths else F.lit(None)
    return F.nullif(value.cast("string"), F.lit(""))


def _build_turn(position: Column, role: Column, text: Column) -> Column:
    return F.struct(
        position.try_cast("long").alias("turn"),
        F.coalesce(role.cast("string"), F.lit("")).alias("role"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
    )


@dataclass(frozen=True)
class TurnRow:
    """A layout with one turn per record, whose position, role and text are at the given paths."""

    position: str
    role: str
    text: str

    def path_sets(self) -> Iterator[set[str]]:
        yield {self.position, self.role, self.text}

    def turns(self, record: Column, paths: set[str]) -> Column:
        return F.array(
            _build_turn(
                *(
                    _get_field(record, path)
                    for path in (self.position, self.role, self.text)
                )
            )
        )


@dataclass(frozen=True)
class MessageList:
    """A layout with an array of messages per record, each with a role (or role alias) and text.

    A separate `system` prompt is prepended as the first turn, unless the array already starts with
    an identical turn.
    """

    messages: str
    role: str
    text: str
    system: str = "system"

    def path_sets(self) -> Iterator[set[str]]:
        required = {f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}
        yield from (required, required | {self.system})

    def turns(self, record: Column, paths: set[str]) -> Column:
        aliases = nested_literal(ROLE_ALIASES, "map<string,string>")

        def to_turn(message: Column, position: Column) -> Column:
            role = _get_field(message, self.role).cast("string")
            return _build_turn(
                position,
                F.coalesce(aliases[role], role),
                _get_field(message, self.text),
            )

        messages = _get_field(record, self.messages)
        system = _get_optional_text(record, self.system, paths)
        system_turn = _build_turn(F.lit(0), F.lit("system"), system)
        needs_system_turn = system.isNotNull() & (
            system_turn != to_turn(F.get(messages, 0), F.lit(0))
        )
        shifted_turns = F.transform(
            messages, lambda message, position: to_turn(message, position + 1)
        )
        with_system_turn = F.array_prepend(shifted_turns, system_turn)
        return F.when(needs_system_turn, with_system_turn).otherwise(
            F.transform(messages, to_turn)
        )


@dataclass(frozen=True)
class Exchange:
    """A layout with one request and one answer per record.

    A record may also have a `system` prompt, and a `context` that is appended to the request after
    a blank line. Each is omitted if it is missing, null or empty.
    """

    request: str
    answer: str
    context: str = "input"
    system: str = "system"

    def path_sets(self) -> Iterator[set[str]]:
        for count in range(3):
            for optional in combinations((self.context, self.system), count):
                yield {self.request, self.answer, *optional}

    def turns(self, record: Column, paths: set[str]) -> Column:
        system, context = (
            _get_optional_text(record, path, paths)
            for path in (self.system, self.context)
        )
        text_by_role = {
            "system": system,
            "user": F.concat_ws("\n\n", _get_field(record, self.request), context),
            "assistant": _get_field(record, self.answer),
        }
        n_skipped = system.isNull().cast("int")
        turns = (
            _build_turn(i - n_skipped, F.lit(role), text_by_role[role])
            for i, role in enumerate(text_by_role)
        )
        return F.slice(F.array(*turns), n_skipped + 1, len(text_by_role))


Layout = TurnRow | MessageList | Exchange

LAYOUTS = (
    TurnRow("turn", "role", "text"),
    MessageList("messages", "role", "content"),
    MessageList("conversations", "from", "value"),
    MessageList("dialog.turns", "author.role", "text"),
    Exchange("prompt", "completion"),
    Exchange("prompt", "response"),
    Exchange("instruction", "output"),
    Exchange("instruction", "response", context="context"),
    Exchange("question", "answer", context="context"),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return the SHA-256 hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of each leaf field, using `.` for struct fields and `[]` for array elements."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{prefix}.{field.name}".removeprefix(".")
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def _schema_from_paths(paths: Iterable[str]) -> DataType:
    """Build a schema with exactly these paths, typing every leaf field as a string."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in sorted(filter(None, paths)):
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    fields = [
        (
            StructField(name[:-2], ArrayType(_schema_from_paths(subpaths)))
            if name.endswith("[]")
            else StructField(name, _schema_from_paths(subpaths))
        )
        for name, subpaths in subpaths_by_field.items()
    ]
    return StructType(fields) if fields else StringType()


def _has_path(value: Column, path: str) -> Column:
    """Check whether a variant contains `path`, even as a JSON null. Any array element may match."""
    prefix, array_separator, subpath = path.partition("[].")
    if not array_separator:
        return F.try_variant_get(value, f"$.{path}", "variant").isNotNull()
    elements = F.try_variant_get(value, f"$.{prefix}", "array<variant>")
    return F.exists(elements, lambda element: _has_path(element, subpath))


class _LayoutMappings:
    """A registry that maps each fingerprint to a layout and the paths that it reads."""

    def __init__(self, layouts: Sequence[Layout]):
        self.declared = [
            (layout, paths) for layout in layouts for paths in layout.path_sets()
        ]
        self.known = set().union(*(paths for _, paths in self.declared))
        self.selected = {
            fingerprint(mapping[1]): mapping for mapping in reversed(self.declared)
        }

    def resolve(self, present_paths: set[str]) -> None:
        """Assign the largest matching mapping to an undeclared fingerprint, the first on a tie."""
        if candidates := [
            mapping for mapping in self.declared if mapping[1] <= present_paths
        ]:
            self.selected.setdefault(
                fingerprint(present_paths), max(candidates, key=lambda m: len(m[1]))
            )


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert a typed table to rows of `conv_id`, `turn`, `role` and `text`, without a shuffle.

    The input must have a `conv_id` column. If several layouts fully match, the one with the most
    paths is used, or the first listed on a tie. Raise `ValueError` if none matches. Null roles and
    texts become empty strings, a null message list yields no turns, and duplicate rows are kept.
    """
    mappings = _LayoutMappings(layouts)
    present_paths = mappings.known.intersection(field_paths(records.schema))
    mappings.resolve(present_paths)
    if fingerprint(present_paths) not in mappings.selected:
        raise ValueError(
            f"No chat layout fits the fields {sorted(field_paths(records.schema))}"
        )
    layout, paths = mappings.selected[fingerprint(present_paths)]
    packed = records.select("conv_id", F.struct("*").alias("record"))
    return packed.select("conv_id", F.inline(layout.turns(F.col("record"), paths)))


def parse_json_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse mixed-layout JSON in `record`, returning `conv_id`, `fingerprint` and a `turns` array.

    A first pass collects the distinct fingerprints, which are resolved as in `canonical_turns`.
    `turns` is null if a record is null, is invalid JSON or matches no layout; group those rows by
    fingerprint to see which mappings are missing. Use `inline(turns)` to get canonical turns.
    """
    mappings = _LayoutMappings(layouts)
    parsed = records.select(
        "conv_id",
        F.try_parse_json("record").alias("variant"),
        F.from_json("record", _schema_from_paths(mappings.known)).alias("typed"),
    )
    present_paths = (
        F.when(_has_path(F.col("variant"), path), path)
        for path in sorted(mappings.known)
    )
    with_paths = parsed.withColumn("paths", F.concat_ws("\n", *present_paths))
    for (paths,) in collect_bounded(
        with_paths.select("paths").distinct(), "The list of fingerprints"
    ):
        mappings.resolve(set(paths.split("\n")))

    def build_turns_if_selected(layout: Layout, paths: set[str]) -> Column:
        fingerprints = [
            key
            for key, mapping in mappings.selected.items()
            if mapping == (layout, paths)
        ]
        return F.when(
            F.col("fingerprint").isin(fingerprints), layout.turns(F.col("typed"), paths)
        )

    turns = F.coalesce(*starmap(build_turns_if_selected, mappings.declared)).alias(
        "turns"
    )
    with_paths = with_paths.withColumn("fingerprint", F.sha2("paths", 256))
    return with_paths.select("conv_id", "fingerprint", turns)
