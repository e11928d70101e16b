"""cohortlake: cohort tables on Spark.

Reads raw test-record deliveries, selects a cohort with configurable
predicates, turns coded values into readable labels, enriches rows from a
code lookup, writes Snappy Parquet, publishes the result as a replaceable
catalog table and validates it with counts, previews and distinct-value
checks.  Every step is a DataFrame transformation that Spark plans and runs;
only counts and previews reach the driver.
"""

from cohortlake.plans.spec import COHORT, PHD_ONLY, CohortSpec, Condition

__all__ = ["COHORT", "PHD_ONLY", "CohortSpec", "Condition"]
__version__ = "0.1.0"
