"""Format conversations with any template and find where each turn went.

The template is a black box: a function from turns to one string. Rendering
one turn more each time shows the span of the turn, and rendering it with two
different single letters shows where the text stands inside the span. A
template whose longer output does not begin with the shorter one rewrites
history; such conversations are marked and get no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
SPAN = "role string, start int, end int, text_start int, text_end int"
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render_turns(turns: Turns) -> str:
    """The default template: each turn between control strings, role and text escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>" for role, text in turns)


def parse_turns(formatted: str) -> Turns:
    """Read the turns back from the default template's output."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(turns: Turns, render: Callable[[Turns], str]) -> tuple[str, list[dict] | None]:
    """The whole output and the span of each turn in it; None if the template rewrites history."""
    before, spans = render([]) if turns else "", []
    for i, (role, _) in enumerate(turns):
        now = render(turns[: i + 1])
        x, y = (render([*turns[:i], (role, letter)]) for letter in "xy")
        if not (now.startswith(before) and x.startswith(before)):
            return render(turns), None
        head = len(commonprefix([x, y]))
        spans.append({"role": role, "start": len(before), "end": len(now), "text_start": head, "text_end": len(now) - (len(x) - head - 1)})
        before = now
    return before, spans


def format_conversations(turns: DataFrame, render: Callable[[Turns], str] = render_turns) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``spans`` of the turns, ``rewrites_history``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by number, equal numbers by role and text, NULL numbers first. NULL
    roles and texts count as empty; rows with a NULL ``conv_id`` form one
    conversation; repeated rows stay. Spans count code points.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches):
        for batch in batches:
            ids, outputs = batch.column(0), []
            for rows in batch.column(1):
                outputs.append(turn_spans([(t["role"], t["text"]) for t in rows.as_py()], render))
            kind = pa.list_(pa.struct([("role", pa.string()), *[(k, pa.int32()) for k in ("start", "end", "text_start", "text_end")]]))
            columns = [ids, pa.array([o for o, _ in outputs], pa.string()), pa.array([s for _, s in outputs], kind), pa.array([s is None for _, s in outputs])]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "formatted", "spans", "rewrites_history"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, spans array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>, rewrites_history boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line end. ``loss_sha256`` covers the texts that a model is trained on: those
    of the assistant, taken from the spans.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()):
                turns = parse_turns(text)
                loss = "".join(unescape(text[s["text_start"] : s["text_end"]]) for s in spans or () if s["role"] == "assistant")
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string()] * 2 + [pa.int64()])] if rows else [pa.array([], t) for t in [pa.int64(), pa.string()] * 2 + [pa.int64()]]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, f"conv_id {kind}, {columns}")
