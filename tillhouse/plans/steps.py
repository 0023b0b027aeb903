"""Define pipeline steps that each update one table, and run them in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, NamedTuple, Protocol

from tillhouse.session import submit
from tillhouse.sources.store import Change, TableStore

log = logging.getLogger(__name__)


class Input(Protocol):
    def describe(self, names: Collection[str]) -> dict[str, Any]:
        """Return the JSON-serializable state of the named sources in this input."""


@dataclass(frozen=True)
class Step:
    """A pipeline step whose `build(store, input)` returns the change to `table`, or None for a no-op.

    `needs` lists the upstream steps whose output it reads. `follows` lists ordering-only dependencies, which it waits
    for only if they are already scheduled. `feeds` lists the input sources whose changes trigger it.
    """

    name: str
    table: str
    build: Callable[[Any, Any], Change | None]
    needs: tuple[str, ...] = ()
    feeds: tuple[str, ...] = ()
    follows: tuple[str, ...] = ()

    def idle(self) -> Step:
        """Return a no-op copy with the same dependencies, for a load that has no new data for this step."""
        return replace(self, build=lambda store, step_input: None)


# Called with a step and its load timestamps after its rows are written and audited. Raising aborts the publish.
PublishHook = Callable[[Step, Sequence[datetime]], None]


def select_steps(steps: Sequence[Step], goals: Collection[str] | None) -> list[Step]:
    """Return the steps in `goals` and their transitive dependencies, in the order of `steps`. None selects all."""
    selected = {step.name for step in steps} if goals is None else set(goals)
    if unknown := selected - {step.name for step in steps}:
        raise ValueError(f"no such steps: {sorted(unknown)}")
    for step in reversed(steps):
        if step.name in selected:
            selected.update(step.needs)
    return [step for step in steps if step.name in selected]


def get_finished_loads(store: TableStore, step: Step) -> list[datetime]:
    """Return the timestamps of the loads that the step has published, oldest first."""
    return [
        datetime.fromisoformat(load_ts)
        for load_ts in store.version(step.table).progress.get(step.name, [])
    ]


def require_unchanged(store: TableStore, step: Step, processed_input: Input) -> None:
    """Raise if an input has gained or changed data since the step processed it."""
    recorded_state = store.inputs(step.table, step.name)
    if changed := [
        name
        for name, state in processed_input.describe(step.feeds).items()
        if recorded_state.get(name) != state
    ]:
        raise ValueError(
            f"{step.name} cannot take {', '.join(changed)}, which came or changed after its turn; "
            "move what was added to a new, later delivery"
        )


class Load(NamedTuple):
    """The `steps` to run over one `input`, and the load timestamps (`times`) to mark as finished."""

    steps: Sequence[Step]
    input: Input
    times: Sequence[datetime]


def run_steps(
    store: TableStore, *loads: Load, before_publish: PublishHook | None = None
) -> None:
    """Build, write, audit and publish each step of each load, committing load times and input state with its rows.

    A step waits for its `needs` and `follows` dependencies, and for earlier steps on the same table. Independent steps
    run concurrently, so consecutive loads may overlap. If a step fails, its downstream steps are skipped and its error
    is raised once the remaining steps finish.
    """

    def run_step(step: Step, load: Load, upstream: list[Future]) -> None:
        for future in upstream:
            future.result()
        label = f"{step.name} for {load.times[-1]}"
        store.spark.sparkContext.setJobDescription(label)
        input_state = store.inputs(step.table, step.name) | load.input.describe(
            step.feeds
        )
        change = step.build(store, load.input)
        inputs = {step.name: {**input_state, **(change.bookmarks if change else {})}}
        staged_part = store.write(step.table, change) if change else None
        if before_publish:
            before_publish(step, load.times)
        finished_loads = [
            load_ts.isoformat()
            for load_ts in sorted({*get_finished_loads(store, step), *load.times})
        ]
        store.publish(
            step.table, staged_part, {step.name: finished_loads}, label, inputs=inputs
        )
        log.info(
            "published %s as version %d of %s",
            label,
            store.version(step.table).number,
            step.table,
        )

    futures: list[Future] = []
    latest_futures: dict[tuple[str, str], Future] = {}
    with ThreadPoolExecutor(
        1 + 2 * max((len(load.steps) for load in loads), default=0)
    ) as pool:
        for load in loads:
            for step in load.steps:
                dependencies = (*step.needs, *step.follows)
                upstream = [
                    future
                    for (name, table), future in latest_futures.items()
                    if name in dependencies or table == step.table
                ]
                futures.append(
                    submit(pool, store.spark, run_step, step, load, upstream)
                )
                latest_futures[step.name, step.table] = futures[-1]
    for future in futures:
        future.result()
