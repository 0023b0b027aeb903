"""Cross-document line deduplication, backed by an index that supports incremental upserts and deletes.

Exact reference counts track how many indexed documents contain each line. Lines at or above the threshold are also
stored in sharded cuckoo filters: a line is inserted when its count reaches the threshold and deleted when it drops
below it. The filters take only a few bytes per frequent line, so they can be broadcast to rule out most lines
locally. Only the remaining candidates are checked against the exact keys.

A line's key is its 128-bit hash after trimming whitespace and lowercasing ASCII letters.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
)
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    TEXT_HASH_EXPR,
    broadcast_limit,
    prepare_join_side,
    wrap_rows_in_struct,
)
from tillhouse.llm.cuckoo import CuckooFilter, FilterFullError, ShardedFilters
from tillhouse.operators.lookup import lookup, semi_join
from tillhouse.session import compute_aggregates
from tillhouse.sources.files import FileSystem

KEY_DTYPE = np.dtype("S16")
# `members` and `counts` are append-only: sum `delta` to get the current value.
TABLE_SCHEMAS = {
    "members": "doc_id bigint, key binary, delta bigint",
    "counts": "key binary, delta bigint",
    "shards": "shard int, filter binary, keys array<binary>",
}
CLEANED_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"


@dataclass(frozen=True)
class IndexState:
    min_documents: int
    min_length: int
    shards: int
    parts: tuple[str, ...] = ()


class LineIndex:
    """A line frequency index stored in `folder`.

    A line is frequent if, after normalization, it has at least `min_length` code points and appears in at least
    `min_documents` documents.

    An existing index must be opened with the parameters it was created with. Each update is written to a new
    directory and committed atomically by creating a small state file. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        min_length: int = 1,
        shards: int = 1024,
    ):
        if min(min_documents, min_length, shards) < 1:
            raise ValueError("min_documents, min_length and shards must be at least 1")
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark)
        self._state = IndexState(min_documents, min_length, shards)
        version = 0
        while self._files.exists(self._record(version + 1)):
            version += 1
        if version:
            stored_state = IndexState(
                **json.loads(self._files.read_text(self._record(version)))
            )
            if replace(stored_state, parts=()) != self._state:
                raise ValueError(
                    f"the index in {folder} was made with other parameters"
                )
            self._state = stored_state

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by `doc_id`. Rows with the same ID, including null, are treated as one document."""
        keys = map_texts(
            "text",
            partial(_line_keys, min_length=self._state.min_length),
            "array<binary>",
        )
        lines = docs.select(
            F.col("doc_id").cast("bigint"), F.explode_outer(keys).alias("key")
        )
        self._update(docs, lines.filter("key IS NOT NULL"))

    def delete(self, doc_ids: DataFrame) -> None:
        """Delete documents by `doc_id` and decrement their lines' reference counts. Unknown IDs are ignored."""
        self._update(doc_ids, self._read("members", ()).select("doc_id", "key"))

    def reference_counts(self) -> DataFrame:
        """Return the number of indexed `documents` that contain each `key`."""
        counts = (
            self._read("counts", self._state.parts)
            .groupBy("key")
            .agg(F.sum("delta").alias("documents"))
        )
        return counts.filter("documents > 0")

    def dedupe(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

        Text is split on line feeds. Null or empty text counts as one empty line and is returned unchanged; text with
        all its lines removed becomes empty. Rows are processed independently, even if they are not indexed or have a
        null or duplicate ID. Other columns are preserved; existing `n_lines` and `n_dropped` columns are overwritten.
        """
        shards = self._read("shards", self._state.parts[-1:])
        size_bytes = compute_aggregates(
            shards,
            filters="coalesce(sum(octet_length(filter)), 0)",
            keys=f"coalesce(sum(size(keys)), 0) * {KEY_DTYPE.itemsize}",
        )
        max_bytes = broadcast_limit(self._spark)
        rows = wrap_rows_in_struct(docs, "doc_id", "text", TEXT_HASH_EXPR)
        filters = (
            self._send_filters(shards) if size_bytes["filters"] <= max_bytes else None
        )
        parse_lines = partial(
            Lines,
            min_length=self._state.min_length,
            filters=filters,
            shards=self._state.shards,
        )
        if size_bytes["filters"] + size_bytes["keys"] <= max_bytes:
            cleaned_df = _clean_by_broadcast(rows, parse_lines, shards)
        else:
            cleaned_df = _clean_by_join(rows, parse_lines, shards)
        row = (
            F.col("row")
            .withField(
                "text",
                F.expr(
                    "IF(cleaned.n_dropped > 0, CAST(cleaned.text AS string), row.text)"
                ),
            )
            .withField("n_lines", F.col("cleaned.n_lines"))
            .withField("n_dropped", F.col("cleaned.n_dropped"))
        )
        return cleaned_df.select(row.alias("row")).select("row.*")

    def _send_filters(self, shards: DataFrame) -> Broadcast:
        filters_by_shard = {
            shard: bytes(content)
            for shard, content in shards.select("shard", "filter").collect()
        }
        return self._spark.sparkContext.broadcast(
            ShardedFilters(filters_by_shard, self._state.shards)
        )

    def _update(self, doc_ids: DataFrame, lines: DataFrame) -> None:
        """Replace the indexed lines of the documents in `doc_ids` with `lines` (`doc_id`, `key`)."""
        ship_library(self._spark)
        prev_parts = self._state.parts
        new_part = f"update-{uuid.uuid4().hex}"
        changes = lines.selectExpr("doc_id", "key", "1L AS wanted", "0L AS delta")
        if prev_parts:
            existing_df = semi_join(
                self._read("members", prev_parts), doc_ids, ["doc_id"], nulls_equal=True
            )
            changes = changes.union(
                existing_df.selectExpr("doc_id", "key", "0L AS wanted", "delta")
            )
        changes = changes.groupBy("doc_id", "key").agg(
            F.expr("max(wanted) - sum(delta) AS delta")
        )
        changes = self._write("members", new_part, changes.filter("delta <> 0"))
        count_deltas = self._write(
            "counts",
            new_part,
            changes.groupBy("key").agg(F.sum("delta").alias("delta")),
        )

        counts = count_deltas.selectExpr("key", "0L AS before", "delta AS after")
        if prev_parts:
            existing_df = semi_join(
                self._read("counts", prev_parts), count_deltas, ["key"]
            )
            counts = counts.union(
                existing_df.selectExpr("key", "delta AS before", "delta AS after")
            )
            counts = counts.groupBy("key").agg(
                F.sum("before").alias("before"), F.sum("after").alias("after")
            )
        threshold = self._state.min_documents
        changed_keys = counts.filter(
            f"(before >= {threshold}) <> (after >= {threshold})"
        ).selectExpr(
            f"CAST(CAST(conv(hex(substring(key, 1, 4)), 16, 10) AS bigint) % {self._state.shards} AS int) AS shard",
            "key",
            f"after >= {threshold} AS frequent",
        )
        by_shard = (
            self._read("shards", prev_parts[-1:])
            .groupBy("shard")
            .cogroup(changed_keys.groupBy("shard"))
        )
        self._write(
            "shards",
            new_part,
            by_shard.applyInArrow(_update_shard, TABLE_SCHEMAS["shards"]),
        )

        state = replace(self._state, parts=(*prev_parts, new_part))
        self._files.create_text(
            self._record(len(state.parts)), json.dumps(asdict(state))
        )
        self._state = state

    def _record(self, version: int) -> str:
        return f"{self._folder}/state-{version}.json"

    def _write(self, table: str, part: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self._folder}/{part}/{table}")
        return self._read(table, (part,))

    def _read(self, table: str, parts: tuple[str, ...]) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            *(f"{self._folder}/{part}/{table}" for part in parts)
        )


class Lines:
    """The lines and line keys of a batch of texts.

    `flagged` is a mask of the lines that meet `min_length` and match the cuckoo filters, if provided.
    """

    def __init__(
        self,
        texts: pa.Array,
        min_length: int,
        filters: Broadcast | None = None,
        shards: int = 1,
    ):
        lines_by_text = [text.split(b"\n") for text in texts.to_pylist()]
        self.lines = [line for lines in lines_by_text for line in lines]
        self.offsets = lengths_to_offsets(
            np.array([len(lines) for lines in lines_by_text], np.int64)
        )
        normalized = [line.strip().lower() for line in self.lines]
        self.keys = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, normalized)), KEY_DTYPE
        )
        prefixes = (
            line[: 4 * min_length].decode(errors="replace") for line in normalized
        )
        self.flagged = np.array(
            [len(prefix) >= min_length for prefix in prefixes], bool
        )
        if filters is not None:
            shard_ids = self.keys.view(">u4")[::4].astype(np.int64) % shards
            self.flagged &= filters.value.contains(shard_ids, _filter_hashes(self.keys))

    def flagged_by_text(self, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.flagged)[self.offsets], values.filter(self.flagged)
        )


def _clean_by_broadcast(
    rows: DataFrame, parse_lines: Callable[[pa.Array], Lines], shards: DataFrame
) -> DataFrame:
    """Remove frequent lines in one pass with no shuffle. The exact keys and filters must fit on every executor."""
    keys = _from_arrow(shards.selectExpr("explode(keys) AS key").toArrow()["key"])
    keys_bc = rows.sparkSession.sparkContext.broadcast(np.sort(keys))

    def clean_batch(texts: pa.Array) -> pa.Array:
        lines = parse_lines(texts)
        candidates = lines.keys[lines.flagged]
        drop_mask = lines.flagged.copy()
        drop_mask[lines.flagged] = keys_bc.value.searchsorted(
            candidates
        ) < keys_bc.value.searchsorted(candidates, "right")
        drop_counts = np.diff(lengths_to_offsets(drop_mask)[lines.offsets])
        keep_mask = (~drop_mask).tolist()
        cleaned_texts = [
            (
                b"\n".join(compress(lines.lines[start:stop], keep_mask[start:stop]))
                if n_dropped
                else None
            )
            for start, stop, n_dropped in zip(
                lines.offsets, lines.offsets[1:], drop_counts
            )
        ]
        fields = [
            pa.array(cleaned_texts, pa.binary()),
            np.diff(lines.offsets),
            drop_counts,
        ]
        return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])

    return rows.select(
        "row", map_texts("text", clean_batch, CLEANED_SCHEMA).alias("cleaned")
    )


def _clean_by_join(
    rows: DataFrame, parse_lines: Callable[[pa.Array], Lines], shards: DataFrame
) -> DataFrame:
    """Remove frequent lines with a join, for key sets of any size. Only candidates are shuffled for the key match."""

    def find_candidates(texts: pa.Array) -> pa.Array:
        lines = parse_lines(texts)
        fields = [
            concat_ranges(0, np.diff(lines.offsets)).astype(np.int32),
            _to_arrow(lines.keys),
        ]
        return lines.flagged_by_text(
            pa.StructArray.from_arrays(fields, ["line", "key"])
        )

    candidates = map_texts(
        "text", find_candidates, "array<struct<line: int, key: binary>>"
    )
    candidates = rows.select(*DOCUMENT_KEY, F.inline_outer(candidates))
    matches = semi_join(candidates, shards.selectExpr("explode(keys) AS key"), ["key"])
    drops_df = prepare_join_side(
        matches.groupBy(*DOCUMENT_KEY).agg(F.collect_set("line").alias("drops")),
        "64 + 4 * size(drops)",
    )
    kept_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), drops), i -> lines[i])"
    )
    cleaned_expr = f"struct(array_join({kept_lines_expr}, '\\n'), size(lines), coalesce(array_size(drops), 0))"
    return (
        lookup(rows.drop("text"), drops_df, DOCUMENT_KEY, "drops", nulls_equal=True)
        .selectExpr("row", "drops", "split(coalesce(row.text, ''), '\\n') AS lines")
        .selectExpr("row", f"CAST({cleaned_expr} AS {CLEANED_SCHEMA}) AS cleaned")
    )


def _update_shard(
    shard: tuple[pa.Scalar, ...], stored: pa.Table, crossing: pa.Table
) -> pa.Table:
    """Update a shard by deleting keys that are no longer frequent and inserting newly frequent ones."""
    keys = _from_arrow(crossing["key"])
    is_frequent = crossing["frequent"].to_numpy()
    added_keys = keys[is_frequent]
    removed_keys = keys[~is_frequent]
    exact_keys = np.union1d(
        np.setdiff1d(_from_arrow(pc.list_flatten(stored["keys"])), removed_keys),
        added_keys,
    )
    cuckoo_filter = (
        CuckooFilter.from_bytes(stored["filter"][0].as_py()) if len(stored) else None
    )
    if cuckoo_filter is not None:
        cuckoo_filter.delete(_filter_hashes(removed_keys))
        try:
            cuckoo_filter.insert(_filter_hashes(added_keys))
        except FilterFullError:
            cuckoo_filter = None
    filter_bytes = (
        cuckoo_filter or CuckooFilter.holding(_filter_hashes(exact_keys))
    ).to_bytes()
    keys_array = pa.ListArray.from_arrays([0, len(exact_keys)], _to_arrow(exact_keys))
    return pa.table(
        {
            "shard": pa.array(shard, pa.int32()),
            "filter": [filter_bytes],
            "keys": keys_array,
        }
    )


def _line_keys(texts: pa.Array, min_length: int) -> pa.Array:
    lines = Lines(texts, min_length)
    return lines.flagged_by_text(_to_arrow(lines.keys))


def _filter_hashes(keys: np.ndarray) -> np.ndarray:
    """Return the last eight bytes of each key as its filter hash. The first four bytes determine the shard."""
    return keys.view("<u8")[1::2]


def _to_arrow(keys: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(keys.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(KEY_DTYPE.itemsize), len(keys), buffers
    ).cast("binary")


def _from_arrow(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_numpy()), KEY_DTYPE)
