"""Versioned Parquet tables with atomic commits, following the write-audit-publish pattern.

    <root>/<table>/part-<unique>/rejected=false/   data, under section=<n> folders if the table is partitioned
    <root>/<table>/part-<unique>/rejected=true/    quarantine records
    <root>/<table>/part-<unique>/findings/         constraint violations, if the part failed its audit
    <root>/<table>/_versions/00000001.json         manifest listing the parts in version 1

Rows are always staged in a new part that is invisible to readers. Publishing adds one small manifest that lists
the parts and the loads they complete, so data, quarantine and progress are committed atomically. Files are never
overwritten or deleted, so earlier versions stay readable. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Table, plain_table
from tillhouse.operators.constraints import may_have_violations, find_violations
from tillhouse.operators.keys import assign_ids
from tillhouse.operators.lookup import prefilter_by_keys
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import REJECTION_TYPE
from tillhouse.session import (
    compute_aggregates,
    resolve_output_dir,
    apply_default_settings,
)
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import conform_to_schema, create_empty_df

MAX_REPORTED_VIOLATIONS = 10


class ConstraintViolation(Exception):
    """Raised when staged rows violate their table's constraints. The rows are not published."""


@dataclass(frozen=True)
class Change:
    """Rows to append or, with `replaces`, to overwrite either the partitions in `sections` or the whole table.

    Rows with a non-null `rejection` are quarantined. `audit` controls whether rows are validated before
    publishing. If it is a SQL predicate, it limits value and foreign key checks to the new and changed rows.
    `bookmarks` record how far this step has read other tables, for its next run. `arranged` skips the shuffle
    on write, for rows that come from `TableStore.by_section` or directly from the table's partitions.
    """

    rows: DataFrame
    replaces: bool = False
    audit: bool | str = True
    sections: Collection[int] | None = None
    bookmarks: Mapping[str, Any] = field(default_factory=dict)
    arranged: bool = False


def append(*dfs: DataFrame, audit: bool | str = True, arranged: bool = False) -> Change:
    return Change(union_by_name(dfs), replaces=False, audit=audit, arranged=arranged)


def overwrite(
    *dfs: DataFrame,
    audit: bool | str = True,
    sections: Collection[int] | None = None,
    arranged: bool = False,
) -> Change:
    return Change(
        union_by_name(dfs),
        replaces=True,
        audit=audit,
        sections=sections,
        arranged=arranged,
    )


@dataclass(frozen=True)
class Part:
    """A staged change against version `base`, written but not yet published."""

    name: str
    base: int
    change: Change
    has_rows: bool
    has_rejects: bool
    sections: list[int]
    highest_id: int | None


@dataclass(frozen=True)
class Version:
    """The manifest of a published table version.

    `linked` lists the table's external data files, and `sections` maps each part to its active partitions.
    `highest_id` is a high-water mark that never decreases, so IDs of deleted rows are not reused. `rejects` maps each
    load to the part with its quarantine records, `progress` maps each writing step to its completed loads, and
    `inputs` describes what those steps have read.
    """

    number: int = 0
    schema: str = ""
    linked: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    sections: dict[str, list[int]] = field(default_factory=dict)
    rejects: dict[str, str] = field(default_factory=dict)
    highest_id: int | None = None
    progress: dict[str, Any] = field(default_factory=dict)
    inputs: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """Versioned storage for `tables` under `root`, or under a new scratch folder if no root is given."""

    def __init__(
        self, spark: SparkSession, root: str | None, tables: Mapping[str, Table]
    ):
        self.spark = apply_default_settings(spark)
        self.root = resolve_output_dir(spark, root).rstrip("/")
        self.tables = dict(tables)
        self.files = FileSystem(spark)
        self._known: dict[tuple[str, int], Version] = {}
        self._newest: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's published rows, or an empty DataFrame if it has not been published yet."""
        return self.read(name)

    def read(
        self,
        name: str,
        sections: Collection[int] | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Read published rows in the `sections` partitions written since part `after`. May return extra rows."""
        return self._read(name, self._paths(name, self.version(name), sections, after))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's published data."""
        return self._paths(name, self.version(name))

    def quarantine(self, *names: str) -> DataFrame:
        """Return the quarantine records for the named tables, or for all tables by default."""
        paths = [
            self._part_path(name, part_name, rejected=True)
            for name in names or self.tables
            for part_name in self.version(name).rejects.values()
        ]
        reader = self.spark.read.schema(f"rejection {REJECTION_TYPE}")
        return reader.parquet(*paths, recursiveFileLookup=True).select("rejection.*")

    def version(self, name: str) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        latest, stride = self._newest.get(name, 0), 1
        while stride:
            exists = self.files.exists(self._version_path(name, latest + stride))
            latest, stride = (
                (latest + stride, stride * 2) if exists else (latest, stride // 2)
            )
        self._newest[name] = latest
        return self.numbered_version(name, latest)

    def numbered_version(self, name: str, number: int) -> Version:
        if number and (name, number) not in self._known:
            version = Version(
                **json.loads(self.files.read_text(self._version_path(name, number)))
            )
            if version.schema != self.tables[name].schema:
                raise ValueError(
                    f"{self.root}/{name} was written with another schema: {version.schema}"
                )
            self._known[name, number] = version
        return self._known.get((name, number), Version())

    def inputs(self, name: str, step: str) -> dict[str, Any]:
        """Return the inputs consumed so far by a step that writes this table."""
        return self.version(name).inputs.get(step, {})

    def exists(self, name: str) -> bool:
        return self.version(name).number > 0

    def last_id(self, name: str) -> int:
        """Return the ID high-water mark. All greater IDs are positive and have never been used."""
        return max(self.version(name).highest_id or 0, 0)

    def with_ids(self, name: str, rows: DataFrame) -> DataFrame:
        """Assign previously unused surrogate keys to a table's new rows."""
        table = self.tables[name]
        return assign_ids(rows, table.id, self.last_id(name), table.key)

    def by_section(self, name: str, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the table's partition expression to produce a few evenly sized files."""
        partition_expr = self.tables[name].section
        if "rejection" in rows.columns:
            partition_expr = f"IF(rejection IS NULL, {partition_expr}, NULL)"
        return (
            rows.selectExpr("*", f"{partition_expr} AS _section")
            .hint("rebalance", "_section")
            .drop("_section")
        )

    def write(self, name: str, change: Change) -> Part:
        """Stage and audit a change without publishing it. A single job writes both valid and rejected rows."""
        table = self.tables[name]
        base_version = self.version(name)
        part_name = f"part-{uuid.uuid4().hex}"
        if base_version.linked and change.sections is not None:
            raise ValueError(
                f"{name} links to files without sections, so it can only be replaced whole"
            )
        self._write_files(name, part_name, change.rows, change.arranged)

        folder = self._part_path(name, part_name)
        partitions = (
            [int(entry.name.partition("=")[2]) for entry in self.files.entries(folder)]
            if table.section
            else []
        )
        has_rows = bool(partitions) if table.section else self.files.exists(folder)
        highest_id = None
        if has_rows and (table.id or change.audit):
            staged_df = self._read(name, [folder])
            stats = compute_aggregates(
                staged_df,
                rows="count(*)",
                highest_id=f"max({table.id if table.generates_ids else 'NULL'})",
            )
            has_rows = stats["rows"] > 0
            highest_id = stats["highest_id"]
            if has_rows and change.audit:
                self._audit(
                    name, part_name, staged_df, stats["rows"], change, base_version
                )
        has_rejects = self.files.exists(self._part_path(name, part_name, rejected=True))
        return Part(
            part_name,
            base_version.number,
            change,
            has_rows,
            has_rejects,
            partitions,
            highest_id,
        )

    def publish(
        self,
        name: str,
        part: Part | None = None,
        progress: Mapping[str, Any] | None = None,
        load: str | None = "",
        highest_id: int | None = None,
        inputs: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a staged part and record `progress` and `inputs`. Without a part, only metadata is updated.

        The part's quarantine records replace those previously published for the same `load`, or for all loads
        if `load` is None. Raises FileExistsError if another writer has published to the table since the part's
        base version.
        """
        version = (
            _with_part(self.numbered_version(name, part.base), part, load)
            if part
            else self.version(name)
        )
        self._add_version(
            name,
            replace(version, inputs={**version.inputs, **(inputs or {})}),
            progress,
            highest_id,
        )

    def apply(
        self,
        name: str,
        change: Change,
        progress: Mapping[str, Any] | None = None,
        load: str | None = "",
    ) -> DataFrame:
        """Write, audit and publish a change, and return the table."""
        self.publish(name, self.write(name, change), progress, load)
        return self[name]

    def link(
        self,
        name: str,
        path: str,
        progress: Mapping[str, Any] | None = None,
        highest_id: int | None = None,
    ) -> None:
        """Register external Parquet files with a table without copying them. They must not be moved or modified."""
        version = self.version(name)
        updated_version = replace(
            version, linked=[*version.linked, self.files.absolute(path)]
        )
        self._add_version(name, updated_version, progress, highest_id)

    def compact(self, name: str) -> DataFrame:
        """Compact a table's small parts or linked files into a single part with evenly sized files."""
        return self.apply(
            name,
            overwrite(self[name].hint("rebalance"), audit=False),
            load="compaction",
        )

    def superseded_folders(self, name: str, keep: int = 1) -> list[str]:
        """List the data folders used only by versions older than the latest `keep`, for a retention job to delete."""
        versions = [
            self.numbered_version(name, number)
            for number in range(self.version(name).number, 0, -1)
        ]
        folders = [
            set(self._paths(name, replace(version, linked=[]))) for version in versions
        ]
        return sorted(set().union(*folders).difference(*folders[: max(keep, 1)]))

    def _write_files(
        self, name: str, part_name: str, rows: DataFrame, arranged: bool
    ) -> None:
        table = self.tables[name]
        folder = self._part_path(name, part_name)
        partition_columns = []
        if "rejection" in rows.columns:
            rows = conform_to_schema(
                rows, table, "rejection", "rejection IS NOT NULL AS rejected"
            )
            folder = f"{self.root}/{name}/{part_name}"
            partition_columns = ["rejected"]
        else:
            rows = conform_to_schema(rows, table)
        if table.section:
            partition_expr = (
                f"IF(rejected, 0, {table.section})"
                if partition_columns
                else table.section
            )
            partition_columns.append("section")
            rows = (rows if arranged else self.by_section(name, rows)).selectExpr(
                "*", f"{partition_expr} AS section"
            )
        sort_columns = [*partition_columns, *table.sorted_by]
        (
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        ).write.partitionBy(partition_columns).parquet(folder)

    def _audit(
        self,
        name: str,
        part_name: str,
        staged_df: DataFrame,
        count: int,
        change: Change,
        base_version: Version,
    ) -> None:
        table = self.tables[name]
        is_full_overwrite = change.replaces and change.sections is None
        changed_df = (
            staged_df if change.audit is True else staged_df.filter(change.audit)
        )
        parent_ids = {}
        for foreign_key in (field for field in table.fields if field.refers_to):
            parent_df = self[foreign_key.refers_to]
            id_column = self.tables[foreign_key.refers_to].id
            if foreign_key.refers_to == name:
                parent_df = (
                    staged_df
                    if is_full_overwrite
                    else union_by_name([parent_df, staged_df])
                )
            parent_ids[foreign_key.name] = prefilter_by_keys(
                parent_df, changed_df, {id_column: foreign_key.name}, count
            ).selectExpr(id_column)
        previous_max_id = (
            base_version.highest_id
            if table.generates_ids and not change.replaces
            else None
        )
        if not may_have_violations(
            table, staged_df, changed_df, parent_ids, previous_max_id
        ):
            return
        violations = find_violations(
            table, staged_df, changed_df, parent_ids, previous_max_id
        )
        if (
            examples := violations.orderBy("check", "value")
            .limit(MAX_REPORTED_VIOLATIONS)
            .collect()
        ):
            folder = f"{self.root}/{name}/{part_name}/findings"
            violations.write.parquet(folder)
            summary = "; ".join(
                f"{example.check} {example.value}" for example in examples
            )
            raise ConstraintViolation(
                f"{name} was not published: {summary}. All findings are in {folder}"
            )

    def _add_version(
        self,
        name: str,
        version: Version,
        progress: Mapping[str, Any] | None,
        highest_id: int | None,
    ) -> None:
        version = replace(
            version,
            number=version.number + 1,
            schema=self.tables[name].schema,
            highest_id=_max_id(version.highest_id, highest_id),
            progress={**version.progress, **(progress or {})},
        )
        self.files.create_text(
            self._version_path(name, version.number),
            json.dumps(asdict(version), indent=2),
        )
        self._known[name, version.number] = version

    def _paths(
        self,
        name: str,
        version: Version,
        sections: Collection[int] | None = None,
        after: str | None = None,
    ) -> list[str]:
        linked_paths, parts = version.linked, version.parts
        if after in parts:
            linked_paths, parts = [], parts[parts.index(after) + 1 :]
        if not self.tables[name].section:
            return [*linked_paths, *(self._part_path(name, part) for part in parts)]
        selected_partitions = (
            (part, n)
            for part in parts
            for n in version.sections[part]
            if sections is None or n in sections
        )
        return [
            *linked_paths,
            *(
                f"{self._part_path(name, part)}/section={n}"
                for part, n in selected_partitions
            ),
        ]

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.tables[name])
        return self.spark.read.schema(self.tables[name].schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _part_path(self, name: str, part_name: str, rejected: bool = False) -> str:
        return f"{self.root}/{name}/{part_name}/rejected={str(rejected).lower()}"

    def _version_path(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_versions/{number:08d}.json"


def create_single_table_store(
    rows: DataFrame, name: str, output_dir: str | None, sorted_by: tuple[str, ...] = ()
) -> TableStore:
    """Create a store under `output_dir` with one unconstrained table that has the schema of `rows`."""
    table = replace(plain_table(name, **dict(rows.dtypes)), sorted_by=sorted_by)
    return TableStore(rows.sparkSession, output_dir, {name: table})


def save_table(
    rows: DataFrame,
    name: str,
    output_dir: str | None = None,
    sorted_by: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite the table `name` under `output_dir` with `rows`, and return the published table."""
    return create_single_table_store(rows, name, output_dir, sorted_by).apply(
        name, overwrite(rows, audit=False)
    )


def _with_part(version: Version, part: Part, load: str | None) -> Version:
    if part.change.sections is not None:
        remaining = {
            part_name: [n for n in partitions if n not in part.change.sections]
            for part_name, partitions in version.sections.items()
        }
        remaining = {
            part_name: partitions
            for part_name, partitions in remaining.items()
            if partitions
        }
        version = replace(version, parts=list(remaining), sections=remaining)
    elif part.change.replaces:
        version = replace(version, linked=[], parts=[], sections={})
    rejects = {
        previous_load: part_name
        for previous_load, part_name in version.rejects.items()
        if load not in (None, previous_load)
    }
    return replace(
        version,
        parts=version.parts + ([part.name] if part.has_rows else []),
        sections=version.sections
        | ({part.name: part.sections} if part.sections else {}),
        rejects=rejects
        | (
            {"all earlier loads" if load is None else load: part.name}
            if part.has_rejects
            else {}
        ),
        highest_id=_max_id(version.highest_id, part.highest_id),
    )


def _max_id(*ids: int | None) -> int | None:
    return max((id for id in ids if id is not None), default=None)
