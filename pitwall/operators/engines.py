"""Engine versioning. Stored engines are immutable, so old laps keep the engine they were set with.

A specification change inserts a new row instead, whose signature gains a version suffix such as
` MODIFIED Mar  5 2024  9:07AM`. These suffixes are also the only record of an engine's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.clock import format_timestamp
from pitwall.functions.conversion import from_value_sql
from pitwall.operators import rules
from pitwall.plans.graphs import find_roots
from pitwall.plans.joins import as_of_join
from pitwall.plans.numbering import assign_sequential_ids
from pitwall.schema import CATALOG_CHANGES, ENGINE
from pitwall.sources.database import Changes
from pitwall.sources.scratch import materialize

# Assigning any of these columns creates a version, even if the value stays the same.
SPECIFICATION = ("bhp", "engine_type", "displacement", "turbo")
# Separator between the old signature and the timestamp of the change.
VERSION_MARKER = " MODIFIED "

_VERSION_SUFFIX_PATTERN = (
    VERSION_MARKER + "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r" [ 1-3][0-9] [0-9]{4} [ 1][0-9]:[0-5][0-9][AP]M\z"
)


def version_engines(changes: DataFrame, engines: DataFrame, high_water: int) -> Changes:
    """Convert updates of stored engines into new rows, suffixing each signature with the time received.

    The report has the new rows with their `seq` and `id_source`, the engine they derive from.
    """
    candidates = materialize(build_candidate_versions(changes, engines))
    accepted = candidates.filter(F.col("outcome") == rules.ACCEPTED).drop("sent")
    inserted, new_high_water = assign_sequential_ids(
        accepted, ["seq"], ENGINE.id, high_water
    )
    new_ids = inserted.selectExpr("seq", f"{ENGINE.id} AS row_id")
    return Changes(
        report=inserted.select(
            "seq", ENGINE.id, "id_source", *(f.name for f in ENGINE.fields)
        ),
        append={ENGINE.name: inserted},
        high_water={ENGINE.name: new_high_water},
        receipts={CATALOG_CHANGES: candidates.join(new_ids, "seq", "left")},
        refused={CATALOG_CHANGES: rules.refused(candidates)},
    )


def build_candidate_versions(
    changes: DataFrame, engines: DataFrame, source_exists: str = "source IS NOT NULL"
) -> DataFrame:
    """Return one candidate per engine update: the version that it would insert, and its `outcome`.

    An update of an unknown engine, or of the signature alone, is skipped without a rule violation.
    `source_exists` is a SQL predicate on the update's `seq` and on `source`, its matching row in `engines`.
    """
    updates = rules.filter_requests(changes, "update", [ENGINE]).distinct()
    updates = updates.selectExpr(
        "seq", "struct(*) AS request", f"{ENGINE.id} AS id_source"
    )
    sources = engines.selectExpr(f"{ENGINE.id} AS id_source", "struct(*) AS source")

    values = {
        f.name: F.expr(
            f"if(array_contains(request.assigned, '{f.name}'), request.{f.name}, source.{f.name})"
        )
        for f in ENGINE.fields
    }
    values["engine_signature"] = F.concat_ws(
        "",
        F.rtrim(values["engine_signature"]),
        F.lit(VERSION_MARKER),
        format_timestamp("request.received_at"),
    )
    version = F.struct(*(value.alias(name) for name, value in values.items()))
    candidates = (
        updates.join(sources, "id_source", "left")
        .withColumns({"sent": version, "table_name": F.lit(ENGINE.name)})
        .selectExpr(
            "*",
            *(
                f"{from_value_sql(f, f'sent.{f.name}')} AS {f.name}"
                for f in ENGINE.fields
            ),
        )
    )
    skip_reason = f"""CASE WHEN ({source_exists}) IS NOT TRUE THEN '{rules.NO_MATCH}'
        WHEN arrays_overlap(request.assigned, array{SPECIFICATION}) IS NOT TRUE
        THEN '{rules.IGNORED}' END"""
    outcome_columns = {
        "outcome": F.expr(f"coalesce({skip_reason}, rule_name, '{rules.ACCEPTED}')"),
        "rule_name": F.expr(f"if({skip_reason} IS NULL, rule_name, NULL)"),
        "sent": F.col("request"),
    }
    validated = rules.with_first_violation(candidates, rules.build_checks([ENGINE]))
    return validated.withColumns(outcome_columns).drop("request", "source")


def version_history(engines: DataFrame, cars: DataFrame) -> DataFrame:
    """Return each engine with its parent, the root of its lineage, and its power gain over the root."""
    roots = engines.selectExpr("id_engine AS id_root", "bhp AS root_bhp")
    return (
        _build_lineage(engines)
        .join(cars.groupBy("id_engine").count(), "id_engine", "left")
        .join(roots, "id_root")
        .selectExpr(
            "id_engine",
            "id_parent",
            "id_root",
            "CAST(depth AS INT) AS depth",
            "CAST(bhp AS INT) - root_bhp AS bhp_gain",
            "coalesce(count, 0) AS n_cars",
        )
    )


def find_outdated_cars(engines: DataFrame, cars: DataFrame) -> DataFrame:
    """Return the cars whose engine is not the latest in its lineage, and the power that the latest would add.

    Cars do not pick up new engine versions automatically, so searches still match their old specification.
    """
    lineage = materialize(_build_lineage(engines))
    latest = lineage.groupBy("id_root").agg(
        F.max(F.struct("id_engine", "bhp")).alias("newest")
    )
    superseded = lineage.join(materialize(latest), "id_root").filter(
        "id_engine < newest.id_engine"
    )
    return cars.join(superseded, "id_engine").selectExpr(
        "id_car",
        "id_engine",
        "newest.id_engine AS id_newest",
        "CAST(newest.bhp AS INT) - bhp AS bhp_gain",
    )


def _build_lineage(engines: DataFrame) -> DataFrame:
    """Return each engine's `bhp`, `id_parent`, `id_root` and `depth`.

    The parent is the latest earlier engine whose signature equals this one's without its last version suffix.
    """
    has_version_suffix = F.col("engine_signature").rlike(_VERSION_SUFFIX_PATTERN)
    versions = engines.filter(has_version_suffix).select(
        "id_engine",
        F.regexp_replace("engine_signature", _VERSION_SUFFIX_PATTERN, "").alias(
            "engine_signature"
        ),
    )
    parent_candidates = engines.filter("engine_signature IS NOT NULL").selectExpr(
        "*", "id_engine AS id_parent"
    )
    parents = as_of_join(
        versions,
        parent_candidates,
        ["engine_signature"],
        "id_engine",
        "id_parent",
        "id_engine",
        inclusive=False,
    )
    lineage = materialize(
        engines.select("id_engine", "bhp").join(
            parents.drop("engine_signature"), "id_engine", "left"
        )
    )
    roots = find_roots(lineage.selectExpr("id_engine AS node", "id_parent AS parent"))
    return lineage.join(roots.toDF("id_engine", "id_root", "depth"), "id_engine")
