"""Formats conversations as training text that a parser can read back exactly.

A turn is rendered as a head line ``### role``, its text, and an end line ``</turn>``. Rendered text is
parsed again and compared with the source; texts that do not come back as they were are escaped.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "\n</turn>\n"
#: What the template gives a meaning, also where backslashes already break it up.
_MARK = re.compile(r"(^###|<)(\\*)( |/turn>)", re.M)
_CONTROL = re.compile(r"^### |</turn>", re.M)

Turn = tuple[str, str]


def _is_mark(found: re.Match) -> bool:
    return (found[1] == "<") == (found[3] != " ")


def escape(text: str) -> str:
    """Puts a backslash into each mark, so that none is left whole."""
    return _MARK.sub(lambda m: f"{m[1]}\\{m[2]}{m[3]}" if _is_mark(m) else m[0], text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: f"{m[1]}{m[2][1:]}{m[3]}" if _is_mark(m) else m[0], text)


def _head(role: str) -> str:
    return HEAD + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def parse(rendered: str) -> list[Turn]:
    """The turns of a rendered conversation, up to the first place that breaks the grammar."""
    turns, at = [], 0
    while rendered.startswith(HEAD, at):
        start = rendered.find("\n", at) + 1
        mark = start and _CONTROL.search(rendered, start)
        if not mark or not rendered.startswith(END, mark.start() - 1) or mark.start() == start:
            break
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], rendered[at + len(HEAD) : start - 1])
        turns.append((role, unescape(rendered[start : mark.start() - 1])))
        at = mark.start() - 1 + len(END)
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the span of each text.

    Each turn is rendered, parsed and compared, and its text escaped until it comes back as it was.
    A turn that does so alone does so in any conversation, as the parser never looks past its end mark.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = _head(role), text
        while parse(head + body + END) != [(role, text)]:
            if body != text:
                raise ValueError("a text can't be rendered")
            body = escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def masked_texts(rendered: str, spans: list[tuple[int, int]]) -> list[str]:
    """The original texts under a mask of text spans."""
    return [unescape(rendered[a:b]) for a, b in spans]


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` for ``turns(conv_id, turn, role, text)``.

    ``loss_spans`` holds ``[start, end)`` in code points of each text of the trained role. Turns are
    ordered by ``turn``, nulls first, then by role and text; repeated rows stay. Null roles and texts
    count as empty, and rows without conv_id form one conversation. A conversation is one training
    text, so it must fit into a task. Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn: Column = F.struct("turn", text("role").alias("role"), text("text").alias("text"))

    def run(batches):
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in c]) for c in batch["turns"]]
            masks = [[list(s) for s, t in zip(spans, c) if t["role"] == trained_role] for (_, spans), c in zip(done, batch["turns"])]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [d[0] for d in done], "loss_spans": masks})

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    conv_id = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(run, f"conv_id {conv_id}, formatted string, loss_spans array<array<long>>")
