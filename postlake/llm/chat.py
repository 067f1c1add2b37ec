"""Render conversations as training text with a loss mask over the assistant's words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer common chat models; none may reach a rendered text from a turn.
CONTROLS = (START, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: No control string holds the first character of another further in, so matches never overlap.
GUARDED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROLS))
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}\n", re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return GUARDED.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return GUARDED.sub(lambda m: m[0] if m[0][1] != "\\" else m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where the assistant's texts stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def tokenizer(definition: str):
    """A tokenizer that never joins a turn's text to the markers around it."""
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(definition)
    made.add_special_tokens([START, BODY, END])
    return made


def masked(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Token ranges that lie in the sorted ``spans``, by binary search in the tokens' offsets."""
    spans = spans[spans[:, 1] > spans[:, 0]]
    first = np.searchsorted(offsets[:, 0], spans[:, 0], "left")
    return np.column_stack([first, np.searchsorted(offsets[:, 1], spans[:, 1], "right")])


def span_lists(spans: list[np.ndarray]) -> pa.ListArray:
    """One list of ``begin, end`` for each array of pairs."""
    ends = np.cumsum([0] + [len(x) for x in spans])
    flat = np.concatenate([np.empty((0, 2), np.int32), *spans]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 50) -> Iterator[pa.RecordBatch]:
    """Small parts of each batch: a token takes far more memory in Python than in Arrow."""
    for b in batches:
        yield from (b.slice(k, rows) for k in range(0, b.num_rows, rows))


def format_chats(rows: DataFrame, definition: str, id_col: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """Render every conversation and encode it once.

    ``definition`` is the content of a tokenizer's JSON file.  Turns are set in
    order of ``turn``, ties by role and text; null roles and texts are empty, and
    rows that repeat stay.  Rows with a null id form one conversation.

    Returns ``id_col, formatted, input_ids, offsets`` (character range of each
    token) and ``loss`` (token ranges, end excluded, that cover exactly the
    assistant's texts).
    """
    turns = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(definition)
        for part in slices(batches):
            texts, ids, offsets, loss = [], [], [], []
            for turns in part["turns"].to_pylist():
                formatted, spans = render([(t["role"], t["text"]) for t in turns])
                code = encoder.encode(formatted, add_special_tokens=False)
                texts.append(formatted)
                ids.append(np.array(code.ids, np.int32))
                offsets.append(np.array(code.offsets, np.int32).reshape(-1, 2))
                loss.append(masked(offsets[-1], np.array(spans, np.int32).reshape(-1, 2)))
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())), span_lists(offsets), span_lists(loss)],
                ["id", "formatted", "input_ids", "offsets", "loss"])

    kind = turns.schema["id"].dataType.simpleString()
    span = "array<struct<begin:int,end:int>>"
    return turns.mapInArrow(each, f"id {kind}, formatted string, input_ids array<int>, offsets {span}, loss {span}"
                            ).withColumnRenamed("id", id_col)


def read_back(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, turns, loss_text, formatted_chars`` from what ``format_chats`` returns.

    ``turns`` is parsed from the rendered text, and ``loss_text`` gathers, without
    escapes, the characters of the tokens under the loss mask.
    """
    shape = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            turns, losses, sizes = [], [], []
            for formatted, offsets, loss in zip(b["formatted"].to_pylist(), b["offsets"], b["loss"].to_pylist()):
                begin, end = (offsets.values.field(k).to_numpy() for k in (0, 1))
                turns.append([{"role": r, "text": t} for r, t in parse(formatted)])
                losses.append("".join(unescape(formatted[begin[x["begin"]]:end[x["end"] - 1]]) for x in loss))
                sizes.append(len(formatted))
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(turns, shape), pa.array(losses, pa.string()), pa.array(sizes, pa.int64())],
                                             ["id", "turns", "loss_text", "formatted_chars"])

    source = chats.select(F.col(id_col).alias("id"), "formatted", "offsets", "loss")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(each, f"id {kind}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
                             ).withColumnRenamed("id", id_col)
