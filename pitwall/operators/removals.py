"""Resolve which catalog rows a backlog inserts and removes, and at which `seq`.

Request outcomes are interdependent: a lap requires its car to exist, a car can only be deleted
while no lap references it, and deleting a car frees its name for an insert, which shifts every later id.
Once *the removed rows and their `seq`* are known, all other outcomes can be derived with joins, parents
before children, and those outcomes in turn determine the removals. The removals are therefore computed
by fixed-point iteration from an initial estimate. An outcome depends only on earlier requests, so
each pass is correct up to a later `seq` than the previous one, and a converged estimate is exact.

Only the first pass evaluates all unresolved requests. Later passes diff their estimate against the first
and recompute only the affected names, requests and rows. To keep that set small, a new row gets a
provisional `row_id` derived from the `seq` of the request that inserts it, which no other outcome can
shift. Final ids are assigned at the end, and earlier only for tables whose new rows a request references.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators import rules
from pitwall.operators.dependencies import (
    CHILD_TABLES,
    DELETE,
    PARENT_TABLES,
    TRANSFER,
    Dependencies,
    get_parent_references,
    conflict_group_sql,
)
from pitwall.operators.engines import build_candidate_versions
from pitwall.operators.names import resolve_name_claims
from pitwall.operators.roster import ROW_KEY
from pitwall.plans.heavy_hitters import skew_join
from pitwall.plans.joins import union_by_name
from pitwall.plans.numbering import assign_sequential_ids_by_series
from pitwall.plans.ordered import ordered_groups, previous_non_null, running_sum
from pitwall.plans.revisions import Narrow, StepResult, Run, symmetric_difference
from pitwall.schema import CATALOG, DRIVER, ENGINE, NATIONALITY, Table
from pitwall.session import run_concurrently
from pitwall.sources.scratch import IterationScratch, materialize, materialize_all

NEVER_REMOVED = 2**63 - 1

_REFERENCE_KEY = ["table_name", "id"]


class Resolution(NamedTuple):
    """The result of each name claim, as from `claim_names`, and the `seq` of each row removal.

    `engines` holds the new engines that the backlog later updates, with their insert `seq` in `born`.
    """

    served: DataFrame
    removals: DataFrame
    engines: DataFrame
    high_water: dict[str, int]


@dataclass(frozen=True)
class RemovalEstimate:
    removals: DataFrame
    engines: DataFrame

    def equals(self, other: RemovalEstimate) -> bool:
        return symmetric_difference(
            *(
                union_by_name([estimate.removals, estimate.engines])
                for estimate in (self, other)
            )
        ).isEmpty()


def resolve_removals(deps: Dependencies) -> Resolution:
    """Iterate until the estimate converges: one pass per step in the longest chain of dependent removals."""
    first_pass = last_pass = ResolutionPass(deps, _build_initial_estimate(deps))
    scratch = IterationScratch(deps.orders.sparkSession)
    while not last_pass.next_guess.equals(last_pass.guess):
        with scratch.next():
            last_pass = ResolutionPass(
                deps,
                RemovalEstimate(
                    *materialize_all(
                        last_pass.next_guess.removals, last_pass.next_guess.engines
                    )
                ),
                first_pass,
            )
    claim_results = materialize(
        union_by_name(
            [deps.settled_wants, last_pass.parents.rows, last_pass.children.rows]
        )
    )
    ids, high_water = _assign_final_ids(
        claim_results, {table.name: deps.high_water[table.name] for table in CATALOG}
    )

    def with_final_ids(df: DataFrame) -> DataFrame:
        with_ids = skew_join(df, ids.drop("seq"), ROW_KEY, identity=["seq"])
        return with_ids.withColumn("row_id", F.coalesce("id", "row_id")).drop(
            "id", "topic"
        )

    return Resolution(
        *materialize_all(
            *map(with_final_ids, (claim_results, last_pass.guess.removals))
        ),
        last_pass.guess.engines,
        high_water,
    )


def build_active_engine_versions(
    updates: DataFrame, engines: DataFrame, removals: DataFrame
) -> DataFrame:
    """Run `build_candidate_versions` for `engines` with a `row_id`, each active from `born` until its removal."""
    engine_lifetimes = with_removal_seq(
        engines.withColumn("table_name", F.lit(ENGINE.name)), removals
    )
    return build_candidate_versions(
        updates, engine_lifetimes, "source.born < seq AND seq < source.died"
    )


def with_removal_seq(df: DataFrame, removals: DataFrame) -> DataFrame:
    removal_seqs = removals.selectExpr(*ROW_KEY, "seq AS died")
    return df.join(removal_seqs, ROW_KEY, "left").withColumn(
        "died", F.expr(f"coalesce(died, {NEVER_REMOVED})")
    )


class ResolutionPass:
    """One iteration that derives `next_guess` from an estimate, incrementally if `first_pass` is given."""

    def __init__(
        self,
        deps: Dependencies,
        estimate: RemovalEstimate,
        first_pass: ResolutionPass | None = None,
    ):
        self._needs = deps
        self.guess = estimate
        self._first = first_pass
        self._run = Run(first_pass._run if first_pass else None)
        self._moved = (
            materialize(
                symmetric_difference(first_pass.guess.removals, estimate.removals)
            )
            if first_pass
            else None
        )
        self._fates: dict[str, DataFrame] = {}

        versions = self._versions_of_new_engines()
        if deps.awaited_tables:
            self.parents = self._serve_parents(versions)
            new_parents = self._named_births(self.parents, PARENT_TABLES)
            links, self.children = self._serve_children(new_parents)
            new_rows = new_parents + self._named_births(self.children, CHILD_TABLES)
            requests = self._resolve("orders", deps.orders, new_rows)
        else:
            # No request references a new id, so these steps are independent.
            new_parents = []
            steps = [self._serve_parents, self._serve_children]
            steps.append(partial(self._resolve, "orders", deps.orders))
            results = run_concurrently(
                deps.orders.sparkSession, lambda step: step([]), steps
            )
            self.parents, (links, self.children), requests = results
        removals = self._remove(self._follow_holds(links, requests))
        self.next_guess = RemovalEstimate(
            removals.rows, self._named_engines(versions, new_parents)
        )

    def _versions_of_new_engines(self) -> list[DataFrame]:
        if self._needs.new_engine_updates is None:
            return []
        engines = self.guess.engines.withColumn(
            "row_id", self._needs.provisional_id("born")
        )
        candidates = build_active_engine_versions(
            self._needs.new_engine_updates, engines, self.guess.removals
        )
        return [
            materialize(
                candidates.selectExpr(
                    "*", conflict_group_sql(name="NULL", source="id_source")
                )
            )
        ]

    def _serve_parents(self, versions: list[DataFrame]) -> StepResult:
        def compute(narrow: Narrow) -> DataFrame:
            removed_engines = self.guess.removals.filter(
                F.col("table_name") == ENGINE.name
            )
            removal_seqs = removed_engines.selectExpr(
                "row_id AS id_source", "seq AS died"
            )
            claims = skew_join(
                narrow(self._needs.parent_wants),
                removal_seqs,
                ["id_source"],
                identity=["seq"],
            )
            accepted = [
                candidates.filter(F.col("outcome") == rules.ACCEPTED)
                for candidates in versions
            ]
            return self._serve(
                union_by_name([claims.filter("died IS NULL OR seq < died"), *accepted]),
                PARENT_TABLES,
            )

        return self._run.step(
            "parents", compute, lambda: self._topics_reached(*versions)
        )

    def _serve_children(
        self, new_parents: list[DataFrame]
    ) -> tuple[StepResult, StepResult]:
        """Resolve foreign keys of child inserts, then name claims of the valid inserts and of registrations."""
        links = self._resolve("links", self._needs.links, new_parents)

        def compute(narrow: Narrow) -> DataFrame:
            dangling = links.rows.filter("NOT holds_good")
            return self._serve(
                narrow(self._needs.child_wants).join(dangling, "seq", "left_anti"),
                CHILD_TABLES,
            )

        return links, self._run.step(
            "children", compute, lambda: self._topics_reached(links.fresh)
        )

    def _topics_reached(self, *requests: DataFrame) -> DataFrame:
        changed_groups = self._moved.selectExpr(conflict_group_sql(source="row_id"))
        return union_by_name(df.select("topic") for df in (changed_groups, *requests))

    def _serve(self, claims: DataFrame, tables: Iterable[Table]) -> DataFrame:
        in_tables = F.col("table_name").isin([table.name for table in tables])
        requests = claims.select("table_name", "seq", "name", "flag", "topic")
        holders = self._needs.holders.filter(in_tables)
        removals = self.guess.removals.filter(in_tables)
        resolved = resolve_name_claims(
            requests, holders, removals, has_countries=NATIONALITY in tables
        )
        row_id = F.coalesce("stored_id", self._needs.provisional_id("added_at")).alias(
            "row_id"
        )
        return resolved.select(
            *requests.columns, row_id, F.expr("added_at <=> seq AS added")
        )

    def _named_births(
        self, claim_results: StepResult, tables: Iterable[Table]
    ) -> list[DataFrame]:
        """Return the final `id` and `seq` of referenced new rows, or an empty list if none can be referenced."""
        high_water = {
            t.name: self._needs.high_water[t.name]
            for t in tables
            if t.name in self._needs.awaited_tables
        }
        if not high_water:
            return []
        return [
            materialize(
                _assign_final_ids(claim_results.rows, high_water)[0].join(
                    self._needs.awaited, _REFERENCE_KEY, "left_semi"
                )
            )
        ]

    def _resolve(
        self, step: str, references: DataFrame, new_rows: list[DataFrame]
    ) -> StepResult:
        """Resolve each reference to a `row_id`, and set `holds_good` if all rows its request references exist.

        Lifetimes are looked up only for rows that the backlog inserts or removes.
        """
        removals = self.guess.removals
        stored_removals = removals.filter(
            F.col("row_id") <= self._needs.provisional_id("0")
        )
        removed_lifetimes = stored_removals.selectExpr(
            *ROW_KEY, "row_id AS id", "0L AS born", "seq AS died"
        )
        new_lifetimes = [
            with_removal_seq(df.withColumnRenamed("seq", "born"), removals)
            for df in new_rows
        ]
        lifetimes = self._fates[step] = (
            materialize(union_by_name([removed_lifetimes, *new_lifetimes]))
            if new_lifetimes
            else removed_lifetimes
        )

        def compute(narrow: Narrow) -> DataFrame:
            # Every delete of a row is a removal candidate, regardless of the row's estimated removal `seq`.
            exists_sql = f"if(born IS NULL, is_stored, born < seq AND (seq < died OR kind = '{DELETE}'))"
            resolved = skew_join(
                narrow(references), lifetimes, _REFERENCE_KEY, identity=["seq"]
            )
            resolved = resolved.withColumn(
                "row_id", F.expr(f"if({exists_sql}, coalesce(row_id, id), NULL)")
            )
            request_window = Window.partitionBy("seq")
            target_id = F.max(F.when(F.col("is_subject"), F.col("row_id"))).over(
                request_window
            )
            child_id = F.when(F.col("kind") == TRANSFER, target_id).otherwise(
                self._needs.provisional_id("seq")
            )
            all_resolved = F.bool_and(F.expr("id IS NULL OR row_id IS NOT NULL")).over(
                request_window
            )
            return resolved.drop("born", "died").withColumns(
                {"child": child_id, "holds_good": all_resolved}
            )

        def get_affected_keys() -> DataFrame:
            return references.join(
                self._changed_fates(step), _REFERENCE_KEY, "left_semi"
            ).select("seq")

        return self._run.step(step, compute, get_affected_keys)

    def _changed_fates(self, step: str) -> DataFrame:
        if not self._needs.awaited_tables:
            return self._moved.selectExpr(*ROW_KEY, "row_id AS id")
        return materialize(
            symmetric_difference(self._first._fates[step], self._fates[step])
        )

    def _follow_holds(self, links: StepResult, requests: StepResult) -> StepResult:
        """Build events for removal candidates and for each parent reference a `child` adds (`holds` 1) or drops (-1).

        A lap never drops its references. Removing a driver makes their parents removal candidates.
        """
        child_id = self._needs.provisional_id("seq").alias("child")

        def compute(narrow: Narrow) -> DataFrame:
            added = union_by_name(
                [self.children.rows.filter("added"), self._needs.sure_children]
            ).select(child_id)
            valid_requests, new_children = materialize_all(
                narrow(requests.rows.filter("holds_good")), narrow(added)
            )
            parents = self.parents.rows.select("*", child_id)
            if not self._needs.awaited_tables:
                # No new row can be removed in this case, so references to new rows can be ignored.
                parents = parents.filter(
                    F.col("row_id") <= self._needs.provisional_id("0")
                )
            new_links = union_by_name([parents, links.rows]).join(
                new_children, "child", "left_semi"
            )
            assignments = [
                narrow(union_by_name([self._needs.stored_links, *self._unlinkings()])),
                new_links,
                valid_requests,
            ]
            assignments = (
                union_by_name(assignments)
                .filter("is_subject IS NOT TRUE")
                .select("child", "seq", *ROW_KEY, "is_chance")
            )
            timeline = ordered_groups(
                materialize(assignments), ["table_name", "child"], ["seq"]
            )
            deltas_sql = "stack(2, row_id, 1, before.row_id, -1) AS (row_id, holds)"
            ref_deltas = timeline.add(before=previous_non_null(F.struct("row_id"))).rows
            ref_deltas = ref_deltas.selectExpr(
                "child", "table_name", "seq", "is_chance", deltas_sql
            )
            deletes = valid_requests.filter(F.col("kind") == DELETE)
            removal_candidates = deletes.selectExpr(
                "child", *ROW_KEY, "seq", "0 AS holds", "true AS is_chance"
            )
            return union_by_name(
                [ref_deltas.filter("row_id IS NOT NULL"), removal_candidates]
            )

        def get_affected_keys() -> DataFrame:
            recomputed = [
                result.fresh.select(child_id)
                for result in (self.parents, links, self.children)
            ]
            changed = [
                df.selectExpr("row_id AS child")
                for df in (self._moved, self._changed_fates("orders"))
            ]
            return union_by_name(
                [*recomputed, requests.fresh.select("child"), *changed]
            )

        return self._run.step("holds", compute, get_affected_keys)

    def _unlinkings(self) -> Iterable[DataFrame]:
        """Yield assignments that set all foreign keys of each removed row to null."""
        for table in CHILD_TABLES:
            removed = self.guess.removals.filter(F.col("table_name") == table.name)
            nulls = [f"bigint(NULL) AS {link.name}" for link in table.links]
            unlinked = get_parent_references(
                removed.selectExpr(f"row_id AS {table.id}", "seq", *nulls), table
            )
            yield unlinked.withColumn("is_chance", F.lit(table is DRIVER))

    def _remove(self, events: StepResult) -> StepResult:
        """Remove each row at its first candidate event with a reference count of zero."""

        def compute(narrow: Narrow) -> DataFrame:
            timeline = ordered_groups(
                materialize(narrow(events.rows)), ROW_KEY, ["seq", "holds"]
            )
            ref_counts = timeline.add(n_held=running_sum(F.col("holds"))).rows
            return _get_earliest_removals(
                ref_counts.filter("is_chance AND n_held = 0"), self._needs
            )

        return self._run.step(
            "removals",
            compute,
            lambda: union_by_name([events.stale, events.fresh]).select(*ROW_KEY),
        )

    def _named_engines(
        self, versions: list[DataFrame], new_parents: list[DataFrame]
    ) -> DataFrame:
        if not versions:
            return self.guess.engines
        ids = (
            new_parents[0]
            .filter(F.col("table_name") == ENGINE.name)
            .selectExpr("seq", f"id AS {ENGINE.id}")
        )
        engines = union_by_name(
            df.select(*self._needs.engines.columns)
            for df in (self._needs.engines, *versions)
        )
        return engines.join(ids, "seq").selectExpr(*ENGINE.columns, "seq AS born")


def _build_initial_estimate(deps: Dependencies) -> RemovalEstimate:
    """Assume that each initially unreferenced row is removed by its first delete request."""
    deletes = deps.orders.filter(f"kind = '{DELETE}' AND is_stored").withColumnRenamed(
        "id", "row_id"
    )
    removals = _get_earliest_removals(
        deletes.join(deps.stored_links, ROW_KEY, "left_anti"), deps
    )
    empty_engines = deps.engines.selectExpr(
        f"seq AS {ENGINE.id}", "* EXCEPT (seq)", "seq AS born"
    ).limit(0)
    return RemovalEstimate(materialize(removals), empty_engines)


def _get_earliest_removals(candidates: DataFrame, deps: Dependencies) -> DataFrame:
    """Return each row's earliest removal candidate, with the `name` and `flag` it frees if a request claims them."""
    return (
        candidates.groupBy(*ROW_KEY)
        .agg(F.min("seq").alias("seq"))
        .join(deps.names, ROW_KEY, "left")
    )


def _assign_final_ids(
    claim_results: DataFrame, high_water: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    added = claim_results.filter(
        F.col("added") & F.col("table_name").isin(list(high_water))
    ).select(*ROW_KEY, "seq")
    return assign_sequential_ids_by_series(
        added, "table_name", ["seq"], "id", high_water
    )
