"""Ingest match files: parse them once, stage the typed documents and separate rejected files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.errors import RejectedFilesError
from creaseline.operators import flatten, people, screening
from creaseline.runtime.scratch import materialize
from creaseline.sources.policies import Policies

# Warehouse table of rejected files, with their rejection reasons and raw bodies.
QUARANTINE = "quarantine"
MAX_FILES_IN_ERROR = 20


@dataclass(frozen=True)
class Intake:
    """Validated files, materialized so that any number of tables can be built without reparsing."""

    screened: DataFrame

    @property
    def documents(self) -> DataFrame:
        """The accepted, resolved documents."""
        return screening.accepted(self.screened)

    @property
    def rejects(self) -> DataFrame:
        """The rejected files, as rows for the quarantine table."""
        return screening.get_rejected_files(self.screened)

    def where(self, condition: Column | str) -> "Intake":
        """Filter the files. Each is validated independently, so a subset needs no revalidation."""
        return Intake(self.screened.where(condition))


def screen_for_intake(files: DataFrame, policies: Policies) -> DataFrame:
    """Validate the files, keeping the raw body only where the quarantine table needs it."""
    return screening.screen_files(files, policies).withColumn(
        "body", F.expr("if(status = 'accepted', NULL, body)")
    )


def raise_on_rejected_files(staged: DataFrame) -> None:
    """Raise ``RejectedFilesError`` listing the rejected ``.json`` files and reasons, if any."""
    rejected = staged.where("status NOT IN ('accepted', 'ignored')")
    ordered = rejected.select("file_name", "status", "reason").orderBy("file_name")
    lines = [
        f"{name}: {status} ({reason})"
        for name, status, reason in ordered.take(MAX_FILES_IN_ERROR)
    ]
    if lines:
        raise RejectedFilesError(
            "\n".join([f"Rejected files: {rejected.count()}", *lines])
        )


def _stage_files(screened: DataFrame, strict: bool) -> DataFrame:
    staged = materialize(screened, "screened")
    if strict:
        raise_on_rejected_files(staged)
    return staged


def take_in(files: DataFrame, policies: Policies, strict: bool = False) -> Intake:
    """Validate the files and stage them, with their parsed documents, in the shared directory.

    With ``strict``, a rejected ``.json`` file raises an error with its name and the reason. Innings
    summaries and name counts are computed in the same pass, so only the deliveries table has to
    reread the ball-by-ball data.
    """
    screened = screen_for_intake(files, policies)
    return Intake(
        _stage_files(flatten.with_summaries(people.with_name_counts(screened)), strict)
    )


def screen_dry_run(
    files: DataFrame, policies: Policies, strict: bool = False
) -> DataFrame:
    """Dry-run ``take_in``, staging only the validation results and the rejected files' bodies."""
    results = screen_for_intake(files, policies).select(
        *files.columns, "match_id", "status", "reason"
    )
    return _stage_files(results, strict)
