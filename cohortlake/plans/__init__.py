"""Jobs composed from the operators: cohort, ETL, publishing, end-to-end run."""

from cohortlake.plans.cohort import (
    attach_labels,
    build_cohort,
    label_lookup,
    select_cohort,
    shape_cohort,
)
from cohortlake.plans.end_to_end import RunConfig, run_end_to_end
from cohortlake.plans.etl import EtlResult, ObservedCohort, observed_cohort, run_etl
from cohortlake.plans.publishing import PublishCountMismatch, PublishResult, publish
from cohortlake.plans.spec import COHORT, PHD_ONLY, PREVIEW_COLUMNS, CohortSpec, Condition
from cohortlake.plans.stages import stage_counts

__all__ = [
    "COHORT",
    "PHD_ONLY",
    "PREVIEW_COLUMNS",
    "CohortSpec",
    "Condition",
    "EtlResult",
    "ObservedCohort",
    "PublishCountMismatch",
    "PublishResult",
    "RunConfig",
    "attach_labels",
    "build_cohort",
    "label_lookup",
    "observed_cohort",
    "publish",
    "run_end_to_end",
    "run_etl",
    "select_cohort",
    "shape_cohort",
    "stage_counts",
]
