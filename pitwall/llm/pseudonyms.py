"""Replace PII with format-preserving pseudonyms using built-in Spark functions.

Each validated value is encoded as digits, permuted with a secret key, and rendered in its original
format, so card numbers still pass their checksum and dates remain valid. The mapping is deterministic
across documents and runs, is collision-free, and needs no lookup table or shuffle. Anyone with the key
can reverse it, and the key appears in query plans, so treat those as sensitive too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import let, matches, null_to_empty
from pitwall.llm.feistel import permute
from pitwall.llm.identifiers import (
    ALL_KINDS,
    WORD_CHARACTER,
    Card,
    Identifier,
    replace_matches,
)

# Matches every supported identifier, but few lines of ordinary prose.
_PII_PREFILTER_PATTERN = "[0-9@_]|A[KS]IA"
# Cycle walking: a pseudonym that would be misparsed, like 03/04 for a day-first date, is permuted again. At
# least one in five parses correctly, so this limit gives a failure rate below one in a trillion.
_MAX_CYCLE_WALK_STEPS = 128


def _pseudonymize_match(
    value: Column,
    preceding: Column,
    secret: str,
    kinds: Sequence[Identifier],
    backwards: bool,
) -> Column:
    """Return a match's `kind` and `pseudonym`. `kind` is null if the value is invalid or unchanged."""
    kind_cases = [
        F.when(
            value.rlike(rf"\A(?:{kind.pattern})\z"),
            F.when(kind.is_valid(value), kind.name),
        )
        for kind in kinds
    ]

    def cycle_walk(kind_name: Column) -> Column:
        def dispatch(build_expr: Callable[[Identifier], Column | None]) -> Column:
            exprs = ((kind.name, build_expr(kind)) for kind in kinds)
            return F.coalesce(
                *(
                    F.when(kind_name == name, expr)
                    for name, expr in exprs
                    if expr is not None
                ),
                F.lit(None),
            )

        def make_state(digits: Column, text: Column, is_final: Column) -> Column:
            return F.struct(
                digits.alias("digits"), text.alias("text"), is_final.alias("is_final")
            )

        def validate(digits: Column, text: Column) -> Column:
            is_misparsed = dispatch(
                lambda kind: kind.reads_back(value, text, preceding)
            ).eqNullSafe(False)
            return make_state(digits, text, ~is_misparsed)

        def render_and_validate(digits: Column) -> Column:
            return let(
                dispatch(lambda kind: kind.write(value, digits)),
                lambda text: validate(digits, text),
            )

        def step(state: Column, _: Column) -> Column:
            radices = dispatch(lambda kind: kind.radices(value))
            permuted = let(
                radices, lambda bases: permute(state["digits"], bases, key, backwards)
            )
            return F.when(state["is_final"], state).otherwise(
                let(permuted, render_and_validate)
            )

        def finish(state: Column) -> Column:
            return F.struct(
                F.when(state["text"] != value, kind_name).alias("kind"),
                state["text"].alias("pseudonym"),
            )

        key = F.concat(F.lit(sha256(secret.encode()).hexdigest()), kind_name)
        initial = make_state(
            dispatch(lambda kind: kind.digits(value)).cast("array<int>"),
            value,
            kind_name.isNull(),
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)), initial, step, finish
        )

    return let(F.coalesce(*kind_cases), cycle_walk)


def _rewrite(
    text: Column, secret: str, kinds: Sequence[Identifier], backwards: bool = False
) -> Column:
    """Return a struct of the rewritten `text` and the `kinds` of the replaced values, in order."""
    if not secret:
        raise ValueError("pseudonyms need a secret key")
    pattern = rf"(?<!{WORD_CHARACTER})(?:{'|'.join(kind.pattern for kind in kinds)})"

    def make_result(new_text: Column, replaced_kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), replaced_kinds.alias("kinds"))

    def rewrite_parts(parts: Column) -> Column:
        def replace(value: Column, index: Column) -> Column:
            return _pseudonymize_match(
                value, null_to_empty(F.get(parts, index - 1)), secret, kinds, backwards
            )

        def join_parts(results: Column) -> Column:
            return make_result(
                F.array_join(results["pseudonym"], ""), F.array_compact(results["kind"])
            )

        return let(F.transform(parts, replace), join_parts)

    def rewrite_line(line: Column) -> Column:
        def substitute(values: Column) -> Column:
            return make_result(
                replace_matches(line, pattern, values["text"]),
                F.flatten(values["kinds"]),
            )

        replacements = F.transform(
            matches(line, pattern), lambda match: let(Card().cut(match), rewrite_parts)
        )
        unchanged = make_result(line, F.array().cast("array<string>"))
        return F.when(
            line.rlike(_PII_PREFILTER_PATTERN), let(replacements, substitute)
        ).otherwise(unchanged)

    lines = F.transform(F.split(text, "\n"), rewrite_line)
    return let(
        lines,
        lambda results: make_result(
            F.array_join(results["text"], "\n"), F.flatten(results["kinds"])
        ),
    )


def pseudonymize_text(
    text: Column, secret: str, kinds: Sequence[Identifier] = ALL_KINDS
) -> Column:
    """Replace valid identifiers with pseudonyms. Nulls and all other text are left unchanged."""
    return _rewrite(text, secret, kinds)["text"]


def restore_text(
    text: Column, secret: str, kinds: Sequence[Identifier] = ALL_KINDS
) -> Column:
    """Reverse `pseudonymize_text`, given the same secret and kinds."""
    return _rewrite(text, secret, kinds, backwards=True)["text"]


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Sequence[Identifier] = ALL_KINDS
) -> DataFrame:
    """Return each row's doc_id, pseudonymized `text`, `n_replaced`, and comma-separated distinct `kinds`.

    Null text stays null with zero replacements. Null ids and duplicate rows pass through, and other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    rewritten = docs.select(
        "doc_id", F.inline_outer(F.array(_rewrite(F.col("text"), secret, kinds)))
    )
    return rewritten.select(
        "doc_id",
        "text",
        F.coalesce(F.array_size("kinds"), F.lit(0)).cast("bigint").alias("n_replaced"),
        F.concat_ws(",", F.sort_array(F.array_distinct("kinds"))).alias("kinds"),
    )
