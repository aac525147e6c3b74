"""Manage a job's output folder: resumable stage tables and user-facing exports."""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from raresift.functions.keys import CHROMOSOMES
from raresift.operators.joins import balanced_join
from raresift.sources.store import (
    Partition,
    StoredTable,
    filter_partitions,
    count_rows_by_partition,
    create_partitions_df,
)
from raresift.sources.study import Study
from raresift.sources.tsv import union_by_name, write_tsv
from raresift.workspace import materialize

Writer = Callable[[DataFrame, str, Sequence[str]], None]
ProgressCallback = Callable[[Collection[Partition]], None]

SAMPLES_PER_COMMIT = 16

_COMMIT = "commit_no"


class Lookup(NamedTuple):
    """A lookup ``table`` whose join ``key`` is matched to the input expression ``wanted``."""

    table: DataFrame
    key: str
    wanted: Column


class Outputs:
    """A job's output folder, with one :class:`StoredTable` per name.

    The instance is falsy if no folder was given, in which case the job only returns its result.
    ``force`` recomputes completed work. A forced run on a subset of chromosomes or samples leaves
    the others in place. ``before_commit`` is called with a stage's partitions once they are
    written; it may report progress, or raise to abort the run.
    """

    def __init__(
        self,
        study: Study,
        out_dir: str | None,
        force: bool = False,
        before_commit: ProgressCallback | None = None,
    ) -> None:
        self._study = study
        self.folder = out_dir
        self._force = force
        self._before_commit = before_commit

    def __bool__(self) -> bool:
        return self.folder is not None

    @property
    def redoes_all(self) -> bool:
        """Whether this is a full refresh, i.e. a forced run on the whole study."""
        return self._force and not self._study.is_selection

    def table(self, name: str, by: Sequence[str] = ()) -> StoredTable:
        """Return the table in the subfolder ``name``."""
        return StoredTable(self._study.spark, f"{self.folder}/{name}", by)

    def save_stage(
        self,
        stage: StoredTable,
        inputs: DataFrame,
        build: Callable[..., DataFrame],
        made_with: object = None,
        after: StoredTable | None = None,
        beside: Sequence[DataFrame] = (),
        lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Save ``build(inputs, *beside)`` for pending partitions; return all partitions' rows.

        Work is committed per chromosome or, if the stage has no chromosomes, per batch of samples,
        so an interruption loses only in-flight work. ``inputs`` and the side inputs in ``beside``
        are partitioned that way once, and each commit reads only its own rows. ``build`` also
        receives each of the ``lookups`` as a trailing argument, filtered to that commit's keys.

        ``build`` must process partitions independently. ``made_with`` holds the parameters that
        affect the output: resuming with different values raises rather than mixing results.
        ``after`` is the upstream stage of ``inputs``; partitions changed there are recomputed.
        """
        unit = "chrom" if "chrom" in stage.by else stage.by[0]
        is_partitioned = bool(after and after.run and unit in after.by)
        if not is_partitioned and (self._force or not stage.run):
            inputs, is_partitioned = _materialize_by_unit(inputs, unit), True
        row_counts = count_rows_by_partition(inputs, stage.by)
        completed = stage.parts() - _find_stale_partitions(stage, after)
        if self._force:
            completed = set() if self.redoes_all else completed - row_counts.keys()
        if completed and stage.notes.get("made_with") != repr(made_with):
            raise ValueError(
                f"{stage.path} was made with {stage.notes.get('made_with')}. "
                "Force a complete run, or choose another output folder."
            )

        pending = row_counts.keys() - completed
        if not pending and completed == stage.parts() and stage.run:
            return stage.read(row_counts)

        def filter_by_unit(df: DataFrame, parts: Collection[Partition]) -> DataFrame:
            return filter_partitions(
                df, [unit], {(part[stage.by.index(unit)],) for part in parts}
            )

        if not is_partitioned:
            inputs = _materialize_by_unit(filter_by_unit(inputs, pending), unit)
        beside = [
            _materialize_by_unit(filter_by_unit(df, pending), unit) for df in beside
        ]
        commits = _group_into_commits(pending, stage.by, unit)
        assignments = {
            (part[stage.by.index(unit)], str(commit_no))
            for commit_no, parts in enumerate(commits)
            for part in parts
        }
        tagged_inputs = inputs.join(
            create_partitions_df(stage.spark, [unit, _COMMIT], assignments), unit
        )
        lookup_dfs = [
            _assign_lookup_to_commits(lookup, tagged_inputs) for lookup in lookups
        ]

        def build_commit(parts: Collection[Partition]) -> DataFrame:
            main_df, *side_dfs = (filter_by_unit(df, parts) for df in (inputs, *beside))
            commit_no = str(commits.index(parts))
            side_dfs += [
                df.filter(df[_COMMIT] == commit_no).drop(_COMMIT) for df in lookup_dfs
            ]
            return build(
                filter_partitions(main_df, stage.by, parts) if completed else main_df,
                *side_dfs,
            )

        notes = {"made_with": repr(made_with), "after_run": after.run if after else 0}
        stage.write_in_turn(
            commits,
            build_commit,
            keep=completed,
            notes=notes,
            before_commit=self._before_commit,
        )
        return stage.read(row_counts)

    def export_stage(
        self,
        stage: StoredTable,
        name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        write: Writer = write_tsv,
        by: Sequence[str] | None = None,
        add_placeholders: bool = False,
    ) -> None:
        """Incrementally export a stage to ``name``, rewriting only changed partitions.

        ``by`` is a prefix of the stage's partition columns, by default all. ``add_placeholders``
        adds an otherwise null row per partition, for writers that emit files for empty partitions.
        """
        target = self.table(name, by or stage.by)
        depth = len(target.by)
        exported_run = target.notes.get("after_run", 0)
        if exported_run == stage.run:
            if not self._force:
                return
            exported_run = 0
        stale = {part[:depth] for part in stage.parts(after_run=exported_run)}
        df = transform(
            stage.read({part for part in stage.parts() if part[:depth] in stale})
        )
        if add_placeholders:
            df = union_by_name(
                [df, create_partitions_df(stage.spark, target.by, stale)]
            )
        target.publish(
            partial(write, df, by=target.by),
            stale,
            keep={part[:depth] for part in stage.parts()},
            notes={"after_run": stage.run},
        )

    def export(
        self,
        df: DataFrame,
        name: str,
        by: Sequence[str] = (),
        write: Writer = write_tsv,
    ) -> None:
        """Write ``df`` as files in ``name``, replacing any previous export."""
        target = self.table(name, by)
        retained_parts = target.parts() if self._study.is_selection else ()
        target.publish(partial(write, df, by=by), keep=retained_parts)


def _find_stale_partitions(
    stage: StoredTable, source: StoredTable | None
) -> set[Partition]:
    """Return the ``stage`` partitions whose ``source`` input has since been rewritten."""
    if source is None:
        return set()

    def get_shared_key(part: Partition, by: Sequence[str]) -> Partition:
        return tuple(part[by.index(name)] for name in stage.by if name in source.by)

    rewritten = source.parts(after_run=stage.notes.get("after_run", 0))
    changed_keys = {get_shared_key(part, source.by) for part in rewritten}
    return {
        part for part in stage.parts() if get_shared_key(part, stage.by) in changed_keys
    }


def _materialize_by_unit(df: DataFrame, unit: str) -> DataFrame:
    # Spark reads empty-string partition values back as null.
    return materialize(df.hint("rebalance", unit), "stage-input", [unit]).fillna(
        "", [unit]
    )


def _assign_lookup_to_commits(lookup: Lookup, tagged_inputs: DataFrame) -> DataFrame:
    """Replicate each lookup row for every commit whose inputs reference its key."""
    keys = tagged_inputs.select(_COMMIT, lookup.wanted.alias(lookup.key)).distinct()
    return _materialize_by_unit(
        balanced_join(lookup.table, keys, [lookup.key]), _COMMIT
    )


def _group_into_commits(
    parts: Collection[Partition], by: Sequence[str], unit: str
) -> list[list[Partition]]:
    """Group partitions into one or more commits, by chromosome (minor contigs last) or batch."""
    parts_by_unit: dict[str, list[Partition]] = {}
    for part in sorted(parts):
        parts_by_unit.setdefault(part[by.index(unit)], []).append(part)
    if unit == "chrom":
        groups = [
            *zip(CHROMOSOMES),
            [name for name in parts_by_unit if name not in CHROMOSOMES],
        ]
    else:
        groups = batched(parts_by_unit, SAMPLES_PER_COMMIT)
    commits = (
        [part for name in group for part in parts_by_unit.get(name, ())]
        for group in groups
    )
    return [commit for commit in commits if commit] or [[]]
