"""Conversations as training text, with the parts that a model should learn to write.

A template declares the marks around turns and which role may follow which.  A
finite-state machine walks the roles of a conversation: its state is the role of
the last turn, so the state before any turn is known from the turn before it.
Each step emits the turn's marks and text as segments, and a segment counts in
training only if it is the text of a trained role.

A text may itself hold the template's control strings.  A backslash after the first
character then keeps them apart from real marks, and reading takes it away again.

Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<start>", "<end>"
ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """``opening`` role ``middle`` text ``closing`` for every turn, and the order in which roles may speak.

    ``follows`` maps each state (``START`` or a role) to the roles that may come next, or
    ``END`` where a conversation may stop.  Texts of ``trained`` roles count in training.
    ``reserved`` holds further control strings that a tokenizer would not read as plain text.
    """

    opening: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: frozenset[str] = frozenset({"assistant"})
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant", END), "assistant": ("user", END)})

    def __post_init__(self) -> None:
        controls = self.controls
        firsts = {c[:1] for c in controls}
        # Then no control string can begin inside another one or across the end of a text.
        if any(len(c) < 2 or ESCAPE in c or firsts & set(c[1:]) for c in controls):
            raise ValueError("a control string needs two characters or more, no backslash, and a first character found nowhere else in them")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.middle, self.closing, *self.reserved)

    def _first_of_control(self, escaped: bool) -> str:
        """A pattern for the first character of each control string, ``escaped`` or as it may stand in a text."""
        tails: dict[str, list[str]] = {}
        for control in dict.fromkeys(self.controls):
            tails.setdefault(control[0], []).append(re.escape(control[1:]))
        own = r"\\" if escaped else ""
        return "|".join(rf"(?<={re.escape(first)}){own}(?=\\*(?:{'|'.join(rest)}))" for first, rest in tails.items())

    def escape(self, text: Column) -> Column:
        """``text`` without control strings; texts that hold none stay as they are."""
        return F.regexp_replace(text, self._first_of_control(False), r"\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_of_control(True), "")


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """``conv_id, segments, first_error`` for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``segments`` holds ``text`` and ``loss`` (whether it counts in training); joined they are
    the formatted conversation.  ``first_error`` is the place, from 1, of the first turn
    whose role may not come there; one more than the number of turns if the conversation may not stop
    where it does; null if the order is right.  A conversation out of order is formatted all the same,
    and it is up to the caller to keep it.

    A null role or text counts as empty.  Turns without number come first; equal numbers are ordered by role and text.
    Repeated rows are turns of their own, and rows without ``conv_id`` form one conversation.
    Without rows there is no result.  A conversation becomes one row, so it must fit into a task.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    roles = F.concat(F.array(F.lit(START)), F.transform("turns", lambda t: t["role"]), F.array(F.lit(END)))
    steps = F.transform(F.slice("roles", 2, F.size("roles")), lambda role, i: F.struct((i + 1).alias("place"), F.get("roles", i).alias("state"), role.alias("role")))
    allowed = [(state, role) for state, roles_next in template.follows.items() for role in roles_next]

    def wrong(step: Column) -> Column:
        return ~F.struct(step["state"], step["role"]).isin([F.struct(F.lit(state), F.lit(role)) for state, role in allowed])

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def emit(t: Column) -> Column:
        no = F.lit(False)
        before = F.concat(F.lit(template.opening), template.escape(t["role"]), F.lit(template.middle))
        return F.array(segment(before, no), segment(template.escape(t["text"]), t["role"].isin(*template.trained)), segment(F.lit(template.closing), no))

    return ordered.withColumn("roles", roles).select(
        "conv_id",
        F.flatten(F.transform("turns", emit)).alias("segments"),
        F.get(F.transform(F.filter(steps, wrong), lambda s: s["place"]), F.lit(0)).alias("first_error"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before formatting."""
    template = template or ChatTemplate()
    # Marks stand only where the template put them, so plain splitting finds every turn.
    bodies = F.filter(F.split(formatted, re.escape(template.opening)), lambda part, i: i > 0)

    def parse(body: Column) -> Column:
        halves = F.split(F.regexp_replace(body, re.escape(template.closing) + r"\z", ""), re.escape(template.middle), 2)
        return F.struct(template.unescape(halves[0]).alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(bodies, parse)


def read_trained(segments: Column, template: ChatTemplate | None = None) -> Column:
    """The texts that count in training, in order, as they were before formatting."""
    template = template or ChatTemplate()
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
