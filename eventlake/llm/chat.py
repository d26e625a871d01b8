"""Chat formatting of turns with typed content parts.

A turn's content is a list of parts: text, image, audio or document. Each type has a
rule of its own, and a visitor applies them in order: text is escaped and kept, and
any other part leaves a placeholder, a reference to its attachment and the number of
tokens that the placeholder stands for. Turns are marked by control strings. The same
strings inside a text are escaped in a way that ``parsed`` undoes exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "<|im_start|>", "<|im_end|>"
#: Side of an image patch in pixels; audio tokens for a second; tokens for a page.
PATCH, AUDIO_RATE, PAGE = 14, 25, 768

PART = "type string, text string, uri string, width int, height int, seconds double, pages int"
FORMATTED = """conv_id bigint, place bigint, offset bigint, text string, loss_span struct<start: bigint, end: bigint>,
    attachments array<struct<turn: int, part: int, type: string, uri: string, offset: bigint, tokens: bigint>>,
    expanded_tokens bigint"""
DIGESTS = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
#: Characters of output that a task holds before it passes them on.
_HELD = 1 << 24

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without any control string: one backslash more in each ``<|``, ``<\\|`` and so on."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(role: str | None) -> str:
    """A role on one line; ``_plain_role`` undoes it."""
    return escaped((role or "").replace("%", "%25").replace("\n", "%0A"))


def _plain_role(role: str) -> str:
    return unescaped(role).replace("%0A", "\n").replace("%25", "%")


#: Tokens that each type of attachment expands to, by its own measure.
TOKENS: dict[str, Callable[[dict], int]] = {
    "image": lambda p: math.ceil((p["width"] or PATCH) / PATCH) * math.ceil((p["height"] or PATCH) / PATCH),
    "audio": lambda p: math.ceil((p["seconds"] or 0) * AUDIO_RATE),
    "document": lambda p: (p["pages"] or 1) * PAGE,
}


def visit(part: dict) -> tuple[str, int]:
    """The string that a part leaves in the turn, and the tokens it expands to (0 for text)."""
    if part["type"] == "text":
        return escaped(part["text"] or ""), 0
    if part["type"] not in TOKENS:
        raise ValueError(f"unknown part type {part['type']!r}")
    return f"<|{part['type']}|>", TOKENS[part["type"]](part)


def _joined(parts: list[dict]) -> list[dict]:
    """The parts, with texts side by side made one, lest a control string arise between them."""
    out: list[dict] = []
    for part in parts:
        if out and part["type"] == out[-1]["type"] == "text":
            out[-1] = {**out[-1], "text": (out[-1]["text"] or "") + (part["text"] or "")}
        else:
            out.append(part)
    return out


def format_turn(role: str | None, parts: list[dict], place: int, offset: int) -> dict:
    """One turn as text, with the span to learn from and its attachments.

    The turn is number ``place`` of its conversation, from 0, and starts ``offset`` code
    points into the conversation's text. All positions count from that text's start. The
    span covers what an assistant says, without the marks around it; else it is null.
    """
    out, attachments = [f"{START}{_role(role)}\n"], []
    start = size = offset + len(out[0])
    for k, part in enumerate(_joined(parts)):
        left, tokens = visit(part)
        if part["type"] != "text":
            attachments.append({"turn": place, "part": k, "type": part["type"], "uri": part["uri"],
                                "offset": size, "tokens": tokens})
        out.append(left)
        size += len(left)
    out.append(f"{END}\n")
    return {"place": place, "offset": offset, "text": "".join(out),
            "loss_span": {"start": start, "end": size} if role == "assistant" else None,
            "attachments": attachments, "expanded_tokens": sum(a["tokens"] for a in attachments)}


def format_turns(turns: list[tuple[str | None, list[dict]]]) -> dict:
    """One short conversation as a single text, with all its spans and attachments."""
    done, size = [], 0
    for n, (role, parts) in enumerate(turns):
        done.append(format_turn(role, parts, n, size))
        size += len(done[-1]["text"])
    return {"text": "".join(t["text"] for t in done), "n_turns": len(turns),
            "loss_spans": [t["loss_span"] for t in done if t["loss_span"]],
            "attachments": [a for t in done for a in t["attachments"]],
            "expanded_tokens": sum(t["expanded_tokens"] for t in done)}


def parsed(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from a formatted conversation."""
    return [(_plain_role(role), unescaped(said)) for role, said in _TURN.findall(text)]


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("text", ""))
        if size > _HELD:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def formatted(turns: DataFrame) -> DataFrame:
    """Format every turn: one row each, with the columns of ``FORMATTED``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``content``, an array of parts as in
    ``PART``. Turns follow their numbers, then role and content, null first; repeated rows
    are repeated turns. A null content is an empty text. Rows without a ``conv_id`` form one
    conversation. A conversation's text is that of its turns by ``place``, one after the
    other. It never has to fit into memory: a sorted scan keeps only its length so far.
    """
    content = F.coalesce("content", text_part(F.lit("")))
    rows = (turns.select("conv_id", "turn", "role", content.alias("content"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content"))
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED))

    def format_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[dict]:
            current, place, offset = None, 0, 0
            for batch in batches:
                for row in batch.to_pylist():
                    if row["conv_id"] != current:
                        current, place, offset = row["conv_id"], 0, 0
                    done = format_turn(row["role"], row["content"], place, offset)
                    place, offset = place + 1, offset + len(done["text"])
                    yield {"conv_id": current, **done}

        return _batches(each(), schema)

    return rows.mapInArrow(format_rows, FORMATTED)


def text_part(text: Column) -> Column:
    """Content of a turn that is nothing but a text."""
    empty = {name: F.lit(None).cast(kind) for name, kind in (field.split() for field in PART.split(", "))}
    fields = empty | {"type": F.lit("text"), "text": F.coalesce(text, F.lit(""))}
    return F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))


def digests(turns: DataFrame) -> DataFrame:
    """Lengths and hashes of what each conversation says, read back from its formatted turns.

    ``turns`` is what ``formatted`` returns, in the same order, so that no second shuffle is
    needed; turns out of order raise an error. The hashes are updated turn by turn.
    """
    rows = turns.select("conv_id", "place", "offset", "text", "loss_span")
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[dict]:
            done = None
            for batch in batches:
                for row in batch.to_pylist():
                    if done is None or row["conv_id"] != done["conv_id"]:
                        if done is not None:
                            yield finished(done)
                        done = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(),
                                "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                    if row["place"] != done["n_turns"]:
                        raise ValueError(f"turn {row['place']} of conversation {row['conv_id']} is out of order")
                    for role, said in parsed(row["text"]):
                        done["n_turns"] += 1
                        done["turns_sha256"].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                    if span := row["loss_span"]:
                        learned = unescaped(row["text"][span["start"] - row["offset"]:span["end"] - row["offset"]])
                        done["loss_chars"] += len(learned)
                        done["loss_sha256"].update(learned.encode("utf-8", "surrogatepass"))
                    done["formatted_chars"] += len(row["text"])
            if done is not None:
                yield finished(done)

        return _batches(each(), schema)

    def finished(done: dict) -> dict:
        return done | {name: done[name].hexdigest() for name in ("turns_sha256", "loss_sha256")}

    return rows.mapInArrow(read, DIGESTS)
