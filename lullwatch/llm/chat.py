"""Render conversations as training text with round-trip validation, using only DataFrame functions.

The grammar is ``text = turn*`` and ``turn = opener body closer``, where no body contains a marker. A marker inside a
message is escaped with a backslash after its first character, and the parser removes one such backslash.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    floor,
    format_string,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from lullwatch.llm.frames import text_or_empty

# Markers in this format cannot overlap or form across a message boundary.
_MARKER = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")

# Prefix for marker patterns, so the alternation is only evaluated where a marker could start.
_BRACKET = r"[<\[]"

# Opening and closing markers for each role.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit turns. A role not in ``roles`` is written between the first two markers of ``other``."""

    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if not all(map(_MARKER.fullmatch, self.markers)):
            raise ValueError("a marker is a name in angle or square brackets")
        if any(
            self.markers.count(marker) > 1 for marker in [*self.openers, self.other[1]]
        ):
            raise ValueError("only closers may be shared")

    @property
    def markers(self) -> list[str]:
        """All markers in the template."""
        return [
            marker
            for markers in (*self.roles.values(), self.other)
            for marker in markers
        ]

    @property
    def openers(self) -> list[str]:
        """The markers that open a turn."""
        return [markers[0] for markers in (*self.roles.values(), self.other)]

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn without escaping its role or text."""
        opener, separator, closer = map(lit, self.other)
        role_cases = (
            when(role == name, concat(lit(prefix), text, lit(suffix)))
            for name, (prefix, suffix) in self.roles.items()
        )
        return coalesce(*role_cases, concat(opener, role, separator, text, closer))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)``, with null for each malformed segment."""
        segments = array_remove(
            split(rendered, f"(?={_build_marker_pattern(self.openers)})"), ""
        )
        return transform(segments, lambda segment: self._parse_turn(segment))

    def escape(self, text: Column, reescape: bool = True) -> Column:
        """Escape the markers in ``text`` and, if ``reescape``, any sequences that already look like escaped markers."""
        return regexp_replace(
            text, self._marker_starts(r"\\*+" if reescape else ""), r"$0\\"
        )

    def unescape(self, body: Column) -> Column:
        """Undo ``escape``."""
        return regexp_replace(body, "(" + self._marker_starts(r"\\++") + r")\\", "$1")

    def _marker_starts(self, escape_pattern: str) -> str:
        return f"{_BRACKET}(?={_build_marker_suffix_pattern(self.markers, escape_pattern)})"

    def _parse_turn(self, segment: Column) -> Column:
        pattern = _build_marker_pattern(self.markers)
        markers = regexp_extract_all(segment, lit(pattern), 0)
        bodies = split(segment, pattern)
        role_map = create_map(
            *(
                lit(value)
                for name, pair in self.roles.items()
                for value in ("".join(pair), name)
            )
        )
        role_key = array_join(markers, "")
        role = when(
            role_key == "".join(self.other), self.unescape(get(bodies, 1))
        ).otherwise(role_map[role_key])
        text = self.unescape(try_element_at(bodies, lit(-2)))
        is_closed = segment.endswith(try_element_at(markers, lit(-1)))
        return when(
            role.isNotNull() & is_closed, struct(role.alias("role"), text.alias("text"))
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as ``(conv_id, part, text, loss_spans, n_escaped)``.

    Each turn uses the lowest level of escaping that parses back to its source. The assembled text is parsed again,
    and any mismatch fails the job. ``loss_spans`` contains the zero-based ``(start, length)``, in code points, of each
    ``trained_role`` message, and ``n_escaped`` counts the turns that required escaping.

    Turns are grouped into parts by ``floor(turn / part_turns)`` to spread very long conversations across tasks.
    Concatenating the parts in order gives the full text. Null roles and texts are treated as empty strings. Turns with
    a null turn number come last, in a null part. Ties are broken by role, then text, and duplicate rows are kept as
    separate turns. Rows with a null ID form one conversation. Other columns are ignored.
    """
    if trained_role not in template.roles:
        raise ValueError("the trained role must have markers of its own")
    role, text = col("role"), col("text")
    source = struct(role, text)
    unescaped = template.render(role, text)
    escaped = (
        template.render(
            template.escape(role, reescape), template.escape(text, reescape)
        )
        for reescape in (False, True)
    )
    attempts = [unescaped, *escaped]
    first_valid = coalesce(
        *(
            when(template.parse(attempt) == array(source), attempt)
            for attempt in attempts
        )
    )
    rendered_df = turns.select(
        "conv_id",
        floor(col("turn") / part_turns).alias("part"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    ).withColumn("rendered", first_valid)

    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    prior_turns = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = rendered_df.withColumn(
        "start", coalesce(F.sum(length("rendered")).over(prior_turns), lit(0))
    )
    parts_df = offsets_df.groupBy("conv_id", "part").agg(
        sort_array(
            collect_list(struct("start", "rendered", source.alias("source")))
        ).alias("turns"),
        count_if(col("rendered") != unescaped).alias("n_escaped"),
    )

    opener_len, closer_len = map(len, template.roles[trained_role])
    loss_spans = transform(
        F.filter("turns", lambda turn: turn["source"]["role"] == trained_role),
        lambda turn: struct(
            (turn["start"] + opener_len).alias("start"),
            (length(turn["rendered"]) - opener_len - closer_len).alias("length"),
        ),
    )
    assembled = array_join("turns.rendered", "")
    mismatch_error = raise_error(
        format_string("conversation %s does not parse back into its turns", "conv_id")
    )
    validated = when(
        template.parse(assembled) == col("turns.source"), assembled
    ).otherwise(mismatch_error)
    return parts_df.select(
        "conv_id",
        "part",
        validated.alias("text"),
        loss_spans.alias("loss_spans"),
        "n_escaped",
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns``, parsed from the formatted text, and ``loss_text``, the unescaped text within the loss spans."""
    span_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("text", span["start"].cast("int") + 1, span["length"])
        ),
    )
    return formatted_df.withColumns(
        {"turns": template.parse(col("text")), "loss_text": array_join(span_texts, "")}
    )


def _build_marker_pattern(markers: list[str]) -> str:
    return f"{_BRACKET}(?:{_build_marker_suffix_pattern(markers)})"


def _build_marker_suffix_pattern(markers: list[str], escape_pattern: str = "") -> str:
    return "|".join(
        f"(?<={re.escape(marker[0])}){escape_pattern}{re.escape(marker[1:])}"
        for marker in markers
    )
