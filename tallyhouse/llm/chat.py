"""Format conversations of typed content parts as training text with a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    expr,
    lit,
    named_struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat_template import (
    CONTROL_STRING,
    Flattener,
    TokenCosts,
    parse_turns,
    typed_part,
    unescape,
)
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches, chunk_text_batches

PART_TYPE = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, "
    "pages: int>"
)
_SEGMENT_COLUMNS = (
    "block long, segment long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, offset: long, tokens: long>>, "
    "n_tokens long, expanded_tokens long"
)
_DIGEST_COLUMNS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, expanded_tokens long"
)
_LAST_BLOCK = 2**63 - 1
_ROWS_PER_BATCH = 1024


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


@dataclass(frozen=True)
class ChatFormatter:
    """Applies the chat template to conversations.

    Attributes:
        encoder: The tokenizer used to count text tokens. Each control string adds one token.
        costs: The token costs of attachment placeholders.
        loss_roles: The roles whose text is trained on. Markers and placeholders are excluded.
        block_turns: Turn numbers are partitioned into blocks of this size, so that a very long
            conversation is formatted by multiple tasks.
        segment_chars: The target length of an output row, which ends after the turn that
            reaches it.
    """

    encoder: Encoder
    costs: TokenCosts = TokenCosts()
    loss_roles: tuple[str, ...] = ("assistant",)
    block_turns: int = 1024
    segment_chars: int = 1 << 20

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (arrays of ``PART_TYPE``).

        To reassemble a conversation, concatenate ``text`` ordered by ``block`` and ``segment``;
        only very large ones span multiple rows. Each row has ``n_turns``, ``loss_spans``,
        ``attachments``, ``n_tokens``, and ``expanded_tokens``, which counts placeholders at their
        full token cost.

        All turns are kept, including duplicates. Null turn numbers sort last, and ties are broken
        by role, then parts. Null roles, parts and texts are treated as empty, and rows with a null
        ``conv_id`` form one conversation.
        """
        block = coalesce(
            expr(f"cast(turn AS long) div {self.block_turns}"), lit(_LAST_BLOCK)
        )
        with_block_df = turns_df.select(
            "conv_id", block.alias("block"), "turn", "role", "parts"
        )
        sorted_df = with_block_df.repartition("conv_id", "block").sortWithinPartitions(
            *map(asc_nulls_last, with_block_df.columns)
        )
        schema_ddl, arrow_schema = _build_output_schemas(turns_df, _SEGMENT_COLUMNS)

        def format_partition(batches: Batches) -> Batches:
            for segments in _batch_rows(self._segments(_rows(batches))):
                yield pa.RecordBatch.from_pylist(
                    self._with_token_counts(segments), arrow_schema
                )

        return map_batches(sorted_df, format_partition, schema_ddl)

    def _segments(self, turns: Iterable[dict]) -> Iterator[dict]:
        for (conv_id, block), group in groupby(turns, itemgetter("conv_id", "block")):
            for segment_idx, flattener in enumerate(self._flattened(group)):
                yield {
                    "conv_id": conv_id,
                    "block": block,
                    "segment": segment_idx,
                    "n_turns": flattener.n_turns,
                    "text": flattener.text,
                    "loss_spans": flattener.loss_spans,
                    "attachments": flattener.attachments,
                }

    def _flattened(self, turns: Iterable[dict]) -> Iterator[Flattener]:
        flattener = Flattener(self.costs, self.loss_roles)
        for turn in turns:
            if flattener.length >= self.segment_chars:
                yield flattener
                flattener = Flattener(self.costs, self.loss_roles)
            flattener.add_turn(
                turn["role"], [typed_part(part) for part in turn["parts"] or ()]
            )
        yield flattener

    def _with_token_counts(self, segments: list[dict]) -> list[dict]:
        texts = pa.array([segment["text"] for segment in segments], pa.string())
        _, offsets = self.encoder.encode(
            pc.replace_substring_regex(texts, CONTROL_STRING, " ")
        )
        token_counts = (
            np.diff(offsets)
            + pc.count_substring_regex(texts, CONTROL_STRING).to_numpy()
        )
        for segment, n_tokens in zip(segments, token_counts.tolist()):
            extra_tokens = sum(
                attachment["tokens"] - 1 for attachment in segment["attachments"]
            )
            segment.update(n_tokens=n_tokens, expanded_tokens=n_tokens + extra_tokens)
        return segments


def parse_and_digest(formatted_df: DataFrame) -> DataFrame:
    """Parse and hash formatted conversations to verify that nothing was lost or injected.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each turn's role and
    content, both newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in
    the loss spans; ``formatted_chars``, ``n_attachments`` and ``expanded_tokens``. The digests must
    be computed sequentially, so each conversation streams through one task, a segment at a time.
    """
    schema_ddl, arrow_schema = _build_output_schemas(formatted_df, _DIGEST_COLUMNS)

    def digest_partition(batches: Batches) -> Batches:
        conversations = groupby(
            _rows(chunk_text_batches(batches)), itemgetter("conv_id")
        )
        digests = (
            {"conv_id": conv_id, **_digest_conversation(group)}
            for conv_id, group in conversations
        )
        for rows in _batch_rows(digests):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    return map_batches(sorted_df, digest_partition, schema_ddl)


def _digest_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    metric_names = (
        "n_turns",
        "loss_chars",
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )
    totals = dict.fromkeys(metric_names, 0)
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["expanded_tokens"] += segment["expanded_tokens"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _build_output_schemas(df: DataFrame, schema_ddl: str) -> tuple[str, pa.Schema]:
    """Prepend ``conv_id``, typed as in ``df``, and return the Spark DDL and Arrow schemas."""
    schema_ddl = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema_ddl}"
    return schema_ddl, to_arrow_schema(StructType.fromDDL(schema_ddl))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group rows into batches bounded by row count and total ``text`` length."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row.get("text", ""))
        if len(batch) == _ROWS_PER_BATCH or n_chars >= 2 * CHUNK_BYTES:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch
