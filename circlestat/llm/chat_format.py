"""Chat records of different layouts as training text with one template.

The nested field paths of a JSON record are hashed to a fingerprint, and the fingerprint
selects a declarative mapping to canonical turns (role and text). Each turn is written as

    <|im_start|>role
    text<|im_end|>

Control strings that occur inside roles and texts get a backslash after their first
character, one more than they had, so reading back removes exactly what was added.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of common chat templates, without their first character.
CONTROL = {"<": ("|im_start|>", "|im_end|>", "|endoftext|>", "|system|>", "|user|>",
                 "|assistant|>", "|eot_id|>", "|begin_of_text|>", "|start_header_id|>",
                 "|end_header_id|>", "s>", "/s>", "<SYS>>", "</SYS>>", "pad>", "unk>"),
           "[": ("INST]", "/INST]")}
_FIRST = "|".join(
    rf"{re.escape(first)}(?=\\*(?:{'|'.join(map(re.escape, rests))}))"
    for first, rests in CONTROL.items())
_PLAIN = re.compile(_FIRST)
_ESCAPED = re.compile(rf"({_FIRST})\\")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


@dataclass(frozen=True)
class Layout:
    """Where the turns of one kind of record are.

    ``turns`` names a list whose items hold ``role`` and ``text``, and ``fixed`` gives a role
    for each of several text fields, in order; with a list, assistant fields follow it and the
    others go before. Fields of a role that are next to each other become one turn; missing
    and empty ones are left out. With ``parts``, texts are lists of parts that hold text.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)
    parts: bool = False

    def paths(self) -> set[str]:
        listed = {f"{self.turns}[].{self.role}",
                  f"{self.turns}[].{self.text}{'[].text' if self.parts else ''}"}
        return {name for name, _ in self.fixed} | (listed if self.turns else set())

    def read(self, record: dict) -> list[tuple[str, str]] | None:
        """The turns of a record, or None if its list holds something else."""
        listed = (record.get(self.turns) or []) if self.turns else []
        if not isinstance(listed, list) or not all(isinstance(t, dict) for t in listed):
            return None
        own = [(_text(t.get(self.role)), _text(t.get(self.text))) for t in listed]
        own = [(self.roles.get(role, role), text) for role, text in own]
        if not self.turns:
            return self._fields(record, self.fixed)
        return (self._fields(record, [f for f in self.fixed if f[1] != "assistant"]) + own
                + self._fields(record, [f for f in self.fixed if f[1] == "assistant"]))

    @staticmethod
    def _fields(record: dict, fields: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
        turns: list[tuple[str, str]] = []
        for name, role in fields:
            text = _text(record.get(name))
            if text and turns and turns[-1][0] == role:
                turns[-1] = role, f"{turns[-1][1]}\n{text}"
            elif text:
                turns.append((role, text))
        return turns


_SPEAKERS = {"human": "user", "gpt": "assistant", "bot": "assistant"}
_SYSTEM = (("system", "system"),)
LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("messages", "role", "content", _SYSTEM),
    Layout("messages", "role", "content", parts=True),
    Layout("messages", "role", "content", _SYSTEM, parts=True),
    Layout("conversations", "from", "value", roles=_SPEAKERS),
    Layout("conversations", "from", "value", _SYSTEM, roles=_SPEAKERS),
    Layout("prompt", "role", "content", (("completion", "assistant"),)),
    Layout("prompt", "role", "content", (("response", "assistant"),)),
    Layout(fixed=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fixed=(("prompt", "user"), ("response", "assistant"))),
    Layout(fixed=(("question", "user"), ("answer", "assistant"))),
    Layout(fixed=(("instruction", "user"), ("output", "assistant"))),
    Layout(fixed=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(fixed=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
    Layout(fixed=(*_SYSTEM, ("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(fixed=(*_SYSTEM, ("question", "user"), ("answer", "assistant"))),
    Layout(fixed=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
)
_KNOWN_PATHS = frozenset().union(*(x.paths() for x in LAYOUTS))


def _text(value) -> str:
    """A field as text: parts are joined, other values stay JSON, half characters become U+FFFD."""
    if isinstance(value, list) and value and all(
            isinstance(p, dict) and isinstance(p.get("text"), str) for p in value):
        value = "".join(p["text"] for p in value)
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value)
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def format_record(raw: str | None) -> tuple[str | None, str | None, list[dict]]:
    """Fingerprint, training text and loss ranges of one record; None where there is none."""
    try:
        record = json.loads(raw or "null")
        if not isinstance(record, dict):
            return None, None, []
        if record.get("messages") == []:
            return fingerprint(LAYOUTS[0].paths()), "", []
        mark = fingerprint(field_paths(record))
        turns = _BY_FINGERPRINT[mark].read(record) if mark in _BY_FINGERPRINT else None
        return (mark, None, []) if turns is None else (mark, *format_turns(turns))
    except (ValueError, RecursionError):  # no JSON, or nested too deeply to read
        return None, None, []


def field_paths(value, at: str = "") -> Iterator[str]:
    """The paths of all leaves; items of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    else:
        yield at


def fingerprint(paths: Iterable[str]) -> str:
    """A hash of the paths that any layout knows; ids, tags and scores make no difference."""
    return hashlib.sha1("\n".join(sorted(_KNOWN_PATHS.intersection(paths))).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(x.paths()): x for x in LAYOUTS}


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The training text and the character ranges under the loss: every assistant text."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head = "<|im_start|>" + escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        body = escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, "<|im_end|>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a training text, as they were before :func:`format_turns`."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def turn_records(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, record)`` from one row for each turn ``(id_col, turn, role, text)``.

    Turns are ordered by number, ties by role and text. Null roles and texts are empty;
    rows that repeat are turns that repeat.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)),
                           lambda t: F.struct(t["role"].alias("role"),
                                              t["content"].alias("content")))
    return (turns.groupBy(id_col).agg(messages.alias("messages"))
            .select(id_col, F.to_json(F.struct("messages")).alias("record")))


def format_chats(records: DataFrame, id_col: str = "conv_id",
                 record_col: str = "record") -> DataFrame:
    """``(id_col, layout, formatted, loss)`` for JSON chat records.

    ``loss`` lists the character ranges of ``formatted`` that are trained on. ``layout`` is
    the fingerprint of the record's fields. A null record, one that is no JSON object, is
    nested too deeply or has an unknown layout, and a list with items that are no turns give
    a null ``formatted``; a list without turns gives an empty one.
    """
    id_type = records.schema[id_col].dataType.simpleString()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_record(raw) for raw in batch.column(1).to_pylist()]
            layouts, texts, losses = zip(*made) if made else ((), (), ())
            span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.record_batch(
                [batch.column(0), pa.array(layouts, pa.string()), pa.array(texts, pa.string()),
                 pa.array(losses, pa.list_(span))], ["id", "layout", "formatted", "loss"])

    return records.select(F.col(id_col).alias("id"), F.col(record_col)).mapInArrow(
        make, f"id {id_type}, layout string, formatted string, "
              "loss array<struct<start: long, stop: long>>").withColumnRenamed("id", id_col)
