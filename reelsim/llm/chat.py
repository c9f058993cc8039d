"""Chat conversations as training examples with a loss mask.

A conversation is rendered as one string and encoded once.  The tokenizer
reports the characters behind every token; the tokens to learn from are those
that start inside an assistant's text, found by binary search.  The three
control strings are tokens of their own, so no token crosses the border of a
text, and the same strings inside a text are escaped reversibly.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from reelsim.llm.tokens import read_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARN_FROM = "assistant"
_TO_ESCAPE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = "conv_id bigint, formatted string, token_ids array<int>, loss_mask array<boolean>"
FORMATTED_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
])
READ_BACK = (
    "conv_id bigint, roles array<string>, texts array<string>, learned array<string>, "
    "formatted_chars bigint"
)


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, and a text
    that already holds ``<\\|`` gets one more backslash."""
    return _TO_ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's string and the sorted character spans to learn."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARN_FROM and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens start inside one of the sorted spans."""
    starts = offsets[:, 0]
    if not spans:
        return np.zeros(len(starts), bool)
    edges = np.array(spans)
    nearest = np.searchsorted(edges[:, 0], starts, side="right") - 1
    return (nearest >= 0) & (starts < edges[nearest, 1])


@lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer with the control strings as tokens of their own."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([AddedToken(s, normalized=False) for s in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: its rendered string, token ids and loss mask.

    Turns are ordered by turn number; rows with the same number are separate
    turns, ordered by role and text, and a missing number comes first.  Null
    roles and texts count as empty.  A conversation is one training example
    and has to fit in a row."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def encode(batches):
        tokenizer = chat_tokenizer(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                drawn = [render([(t["role"], t["text"]) for t in r["turns"]]) for r in rows]
                codes = tokenizer.encode_batch([text for text, _ in drawn], add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["conv_id"] for r in rows], pa.int64()),
                    pa.array([text for text, _ in drawn], pa.string()),
                    pa.array([c.ids for c in codes], pa.list_(pa.int32())),
                    pa.array(
                        [loss_mask(np.array(c.offsets).reshape(-1, 2), spans)
                         for c, (_, spans) in zip(codes, drawn)],
                        pa.list_(pa.bool_()),
                    ),
                ], schema=FORMATTED_ARROW)

    return whole.mapInArrow(encode, FORMATTED)


def learned_texts(tokenizer: Tokenizer, ids: list[int], mask: list[bool]) -> list[str]:
    """The texts under the mask, one for each unbroken run of tokens."""
    edges = np.flatnonzero(np.diff(np.array([False, *mask, False]).astype(np.int8)))
    return [
        unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False))
        for a, b in edges.reshape(-1, 2).tolist()
    ]


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turns and learned texts, read back from formatted conversations: the
    turns from the string, the learned texts from the masked token ids."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def read(batches):
        tokenizer = chat_tokenizer(tokenizer_json)
        for batch in batches:
            rows = batch.to_pylist()
            found = [_TURN.findall(r["formatted"]) for r in rows]
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([
                pa.array([r["conv_id"] for r in rows], pa.int64()),
                pa.array([[unescape(role) for role, _ in turns] for turns in found], texts),
                pa.array([[unescape(text) for _, text in turns] for turns in found], texts),
                pa.array([learned_texts(tokenizer, r["token_ids"], r["loss_mask"]) for r in rows], texts),
                pa.array([len(r["formatted"]) for r in rows], pa.int64()),
            ], names=["conv_id", "roles", "texts", "learned", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "token_ids", "loss_mask").mapInArrow(read, READ_BACK)


def conversation_digests(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations, read them back, and digest what was read:
    the turns, and the text that a model learns from."""
    formatted = format_conversations(turns, tokenizer_path)
    lines = F.transform(
        F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n"))
    )
    learned = F.array_join("learned", "")
    return read_conversations(formatted, tokenizer_path).select(
        "conv_id",
        F.size("texts").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
