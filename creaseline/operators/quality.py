"""The nine data quality checks that every build must pass before it is published."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.errors import QualityError
from creaseline.functions.rules import INNINGS_KEY
from creaseline.operators import checks
from creaseline.operators.hot_groups import skew_aware_join

logger = logging.getLogger(__name__)

# The base tables that the checks read.
CHECKED_TABLES = ("matches", "innings", "deliveries", "players", "teams")
# Optional precomputed ``batter_counts`` table. If present, it is read instead of the deliveries.
BATTER_COUNTS = "batter_counts"
# Checks that count violations and pass only when the count is zero.
FAULT_CHECKS = (
    "orphan_deliveries",
    "unresolved_batters",
    "unresolved_teams",
    "innings_totals",
    "win_margins",
)


class Expectation(NamedTuple):
    """The pass condition for a check's count: ``'above'`` or ``'exactly'`` a bound."""

    relation: str
    bound: int

    def is_met_by(self, observed: Column | int) -> Column | bool:
        """Compare a count, or a column of counts, with the bound."""
        return (
            observed > self.bound
            if self.relation == "above"
            else observed == self.bound
        )


@dataclass(frozen=True)
class Thresholds:
    """League-specific thresholds for the quality checks.

    ``rebranded_franchise`` is a franchise that has changed its name. If its names were not merged,
    its id would have no more than ``rebranded_floor`` matches.
    """

    franchises: int
    rebranded_franchise: str
    rebranded_floor: int = 0
    matches_floor: int = 0
    deliveries_floor: int = 0

    def without_floors(self) -> "Thresholds":
        """Return a copy with zero floors, for an archive subset that only needs to be non-empty."""
        return replace(self, rebranded_floor=0, matches_floor=0, deliveries_floor=0)

    def expectations(self) -> dict[str, Expectation]:
        """Return the expectation for each of the nine checks, in report order."""
        return {
            "matches_present": Expectation("above", self.matches_floor),
            "deliveries_present": Expectation("above", self.deliveries_floor),
            **dict.fromkeys(FAULT_CHECKS, Expectation("exactly", 0)),
            "franchise_count": Expectation("exactly", self.franchises),
            "franchise_merged": Expectation("above", self.rebranded_floor),
        }


def batter_counts(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries to balls and runs per striker and innings, which is all the checks need."""
    grouped = deliveries.groupBy(*INNINGS_KEY, "batter_id")
    return grouped.agg(F.count("*").alias("balls"), F.sum("runs_total").alias("runs"))


def _get_batter_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        tables[BATTER_COUNTS]
        if BATTER_COUNTS in tables
        else batter_counts(tables["deliveries"])
    )


def _count_delivery_checks(
    tables: Mapping[str, DataFrame], *group_cols: str
) -> DataFrame:
    """Compute four checks in one scan of the deliveries, pre-aggregating before each join."""
    registered = tables["players"].selectExpr(
        "player_id AS batter_id", "true AS is_registered"
    )
    return (
        skew_aware_join(
            _get_batter_counts(tables), registered, "batter_id", salt_by="match_id"
        )
        .groupBy(*INNINGS_KEY)
        .agg(
            F.sum("balls").alias("balls"),
            F.sum("runs").alias("runs"),
            F.expr("sum(if(is_registered, 0, balls)) AS unresolved"),
        )
        .join(
            tables["innings"].select(*INNINGS_KEY, "total_runs"),
            list(INNINGS_KEY),
            "left",
        )
        .join(
            tables["matches"].selectExpr("match_id", "true AS has_match"),
            "match_id",
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(balls) AS deliveries_present"),
            F.expr("sum(if(has_match, 0, balls)) AS orphan_deliveries"),
            F.expr("sum(unresolved) AS unresolved_batters"),
            F.expr("count_if(total_runs != runs) AS innings_totals"),
        )
    )


def _count_match_checks(
    tables: Mapping[str, DataFrame], rebranded_franchise: str, *group_cols: str
) -> DataFrame:
    return (
        checks.explode_match_teams(tables["matches"])
        .join(tables["teams"], F.expr("team = franchise_id"), "left")
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(side = 1) AS matches_present"),
            F.expr("count_if(side = 1 AND franchise_id IS NULL) AS unresolved_teams"),
            F.count_if(F.col("franchise_id") == rebranded_franchise).alias(
                "franchise_merged"
            ),
        )
    )


def _compute_check_counts(
    tables: Mapping[str, DataFrame], thresholds: Thresholds, *group_cols: str
) -> list[DataFrame]:
    invalid_margins = checks.win_margins(tables["matches"], tables["innings"])
    return [
        _count_delivery_checks(tables, *group_cols),
        _count_match_checks(tables, thresholds.rebranded_franchise, *group_cols),
        invalid_margins.groupBy(*group_cols).agg(F.expr("count(*) AS win_margins")),
    ]


def sum_check_counts(counts: Sequence[DataFrame], *group_cols: str) -> DataFrame:
    """Union DataFrames that each cover a subset of the checks, and sum every check column."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in group_cols
    )
    return combined.groupBy(*group_cols).agg(*sum_exprs)


def count_checks_by_match(
    tables: Mapping[str, DataFrame], thresholds: Thresholds
) -> DataFrame:
    """Return the match-level check counts for each ``match_id`` in the matches or deliveries."""
    return sum_check_counts(
        _compute_check_counts(tables, thresholds, "match_id"), "match_id"
    )


def unresolved_batters(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count deliveries per match for each batter whose ``player_id`` is missing from ``players``."""
    if BATTER_COUNTS in tables:
        source = tables[BATTER_COUNTS]
        ball_count = F.sum("balls")
    else:
        source = tables["deliveries"]
        ball_count = F.count("*")
    batters = source.groupBy(F.expr("batter_id AS player_id"), "match_id")
    batters = batters.agg(ball_count.alias("unresolved_batters"))
    registered = tables["players"].select("player_id")
    return skew_aware_join(
        batters, registered, "player_id", "left_anti", salt_by="match_id"
    )


def diff_faults(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``count_checks_by_match`` results, labelling violations 'mended', 'new' or 'remaining'."""
    faults_before, faults_after = (
        counts.unpivot("match_id", list(FAULT_CHECKS), "check_name", value_col).where(
            f"{value_col} > 0"
        )
        for value_col, counts in (("faults_before", before), ("faults_after", after))
    )
    status_expr = (
        "if(faults_after = 0, 'mended', if(faults_before = 0, 'new', 'remaining'))"
    )
    joined = faults_before.join(
        faults_after, ["match_id", "check_name"], "full"
    ).fillna(0)
    return joined.withColumn("status", F.expr(status_expr))


def build_quality_report(
    tables: Mapping[str, DataFrame], thresholds: Thresholds
) -> DataFrame:
    """Return one row per check with its ``observed`` count and whether it ``passed``."""
    return build_report_from_totals(
        _compute_check_counts(tables, thresholds), tables["teams"], thresholds
    )


def build_report_from_totals(
    totals: Sequence[DataFrame], teams: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build the quality report from single-row DataFrames of match-level check totals."""
    counts = [*totals, teams.selectExpr("count(*) AS franchise_count")]
    unpivoted = [df.unpivot([], None, "check_name", "observed") for df in counts]
    passed_exprs = [
        F.when(F.col("check_name") == name, expectation.is_met_by(F.col("observed")))
        for name, expectation in thresholds.expectations().items()
    ]
    return (
        reduce(DataFrame.unionByName, unpivoted)
        .fillna(0)
        .withColumn("passed", F.coalesce(*passed_exprs))
    )


def find_invalid_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``match_id, failed_checks`` for each match with at least one violation."""
    matches = tables["matches"]
    innings = tables["innings"]
    deliveries = tables["deliveries"]
    violations = {
        "innings_totals": checks.innings_totals(innings, deliveries),
        "orphan_deliveries": checks.orphan_deliveries(deliveries, matches),
        "unresolved_batters": unresolved_batters(tables),
        "unresolved_teams": checks.team_refs(matches, tables["teams"]).where(
            "side = 1"
        ),
        "win_margins": checks.win_margins(matches, innings),
    }
    labelled = [
        df.select("match_id", F.lit(name).alias("check"))
        for name, df in violations.items()
    ]
    failed_checks = F.array_join(F.sort_array(F.collect_set("check")), ",")
    return (
        reduce(DataFrame.union, labelled)
        .groupBy("match_id")
        .agg(failed_checks.alias("failed_checks"))
    )


class CheckResult(NamedTuple):
    """The result of one check, formatted as a PASS or FAIL line with observed and expected counts."""

    name: str
    observed: int
    passed: bool
    expected: Expectation

    def __str__(self) -> str:
        return (
            f"{'PASS' if self.passed else 'FAIL'} {self.name}: found {self.observed}, "
            f"expected {self.expected.relation} {self.expected.bound}"
        )


@dataclass(frozen=True)
class Validation:
    """The results of all nine checks. Every check is reported, even if an earlier one fails."""

    results: tuple[CheckResult, ...]

    @classmethod
    def of(cls, report: DataFrame, thresholds: Thresholds) -> "Validation":
        """Collect the nine rows of a ``build_quality_report`` result built with the same thresholds."""
        rows_by_check = {row.check_name: row for row in report.collect()}
        return cls(
            tuple(
                CheckResult(
                    name,
                    rows_by_check[name].observed,
                    rows_by_check[name].passed,
                    expectation,
                )
                for name, expectation in thresholds.expectations().items()
            )
        )

    @property
    def failed(self) -> list[str]:
        """The names of the checks that failed, sorted."""
        return sorted(result.name for result in self.results if not result.passed)

    def log(self) -> None:
        """Log passed checks at INFO level and failed checks at WARNING level."""
        for result in self.results:
            logger.log(logging.INFO if result.passed else logging.WARNING, "%s", result)

    def raise_on_failure(self) -> None:
        """Raise ``QualityError`` with the full report if any check failed."""
        if self.failed:
            raise QualityError(str(self))

    def __str__(self) -> str:
        return "\n".join(map(str, self.results))


def validate(tables: Mapping[str, DataFrame], thresholds: Thresholds) -> Validation:
    """Run the nine checks eagerly and return their results."""
    return Validation.of(build_quality_report(tables, thresholds), thresholds)
