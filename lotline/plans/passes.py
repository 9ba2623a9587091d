"""Resumable geocoding in separately published passes, for backlogs too large to process safely in one batch."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators.eligibility import PENDING_COLUMNS
from lotline.operators.locations import (
    build_change_set,
    changed_permits,
    resolve_locations,
)
from lotline.operators.partitioning import union_all
from lotline.operators.rejects import permit_rejects, shape_rejects
from lotline.plans.lookups import Lookups
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import MapLayers


class ResumableRun:
    """A geocoding run identified by `run_at`. The constructor plans a new run or resumes an existing one.

    Planning persists the pending permits, their lookups and the id range of each pass.
    Each pass is then one upsert into the permit table. A single manifest publishes the upsert and
    marks the pass complete, so an interruption cannot lose or duplicate a pass. Passes follow the plan
    rather than what is still pending, so permits that cannot be geocoded do not block progress.

    The run starts from the published permit table if it exists, and planning does not modify its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_at: datetime,
        rules: EligibilityRules = DEFAULT_RULES,
        n_passes: int = 3,
    ):
        self._spark, self._run_at = spark, run_at
        self._outputs = Outputs(spark, output_dir)
        self._plan = Outputs(spark, f"{output_dir}/runs/{run_at:%Y%m%dT%H%M%S%f}")
        self._permits = self._outputs.permits()
        if self._permits.notes.get("run_at") != run_at.isoformat():
            with self._outputs.errors(run_at).logging_failure(), scratch_scope(spark):
                pending = MaterializedLookups(
                    self._outputs, input_dir, rules
                ).pending_permits()
                boundaries = self._make_plan(
                    pending, self._outputs.starting_layers(input_dir), n_passes
                )
                self._permits.create_if_missing(
                    lambda: self._outputs.starting_permits(input_dir)
                )
                self._permits.add_notes(
                    run_at=run_at.isoformat(), pass_borders=boundaries, passes={}
                )

    @property
    def remaining_passes(self) -> list[int]:
        """The 1-based numbers of the passes that have not been published yet."""
        metadata = self._permits.notes
        return [
            pass_no
            for pass_no in range(1, len(metadata["pass_borders"]) + 2)
            if str(pass_no) not in metadata["passes"]
        ]

    def stage(self, pass_no: int) -> str:
        """Geocode one pass's permits and write them to an unpublished part of the permit table."""
        boundaries = self._permits.notes["pass_borders"]
        pending = self._plan.table("pending").read()
        if pass_no > 1:
            pending = pending.filter(F.col("base_id") > boundaries[pass_no - 2])
        if pass_no <= len(boundaries):
            pending = pending.filter(F.col("base_id") <= boundaries[pass_no - 1])
        addresses, centroids = (
            self._plan.table(name).read() for name in ("addresses", "centroids")
        )
        with scratch_scope(self._spark):
            resolved = materialize(resolve_locations(pending, addresses, centroids))
            self._outputs.errors(self._run_at).record(permit_rejects(resolved))
            # Read the current rows so that a permit edited since planning keeps its edit and remains stale.
            current = self._permits.look_up(resolved)
            return self._permits.stage(
                changed_permits(
                    current.drop("updated"), build_change_set(resolved), self._run_at
                )
            )

    def publish(self, pass_no: int, part: str) -> None:
        """Atomically publish a staged pass and mark it complete."""
        self._permits.add_part(
            part, passes=self._permits.notes["passes"] | {str(pass_no): part}
        )

    def finish(self) -> DataFrame:
        """Run all remaining passes and return the published permit table."""
        for pass_no in self.remaining_passes:
            self.publish(pass_no, self.stage(pass_no))
        return self._permits.read()

    def saved_permits(self) -> DataFrame:
        """Return the rows written by published passes, with `pass_no`. Requires at least one published pass."""
        passes = self._permits.notes["passes"].items()
        return union_all(
            self._permits.read_part(part).withColumn("pass_no", F.lit(int(n)))
            for n, part in passes
        )

    def _make_plan(
        self, pending: DataFrame, layers: MapLayers, n_passes: int
    ) -> list[int]:
        """Persist the pass inputs and return the inclusive upper id bound of every pass except the last."""
        pending = self._plan.table("pending").replace(pending.select(*PENDING_COLUMNS))
        lookups = Lookups.for_permits(layers, pending)
        self._plan.table("addresses").replace(lookups.addresses)
        self._plan.table("centroids").replace(lookups.centroids)
        self._outputs.errors(self._run_at).record(shape_rejects(lookups.polygons))
        quantiles = [pass_no / n_passes for pass_no in range(1, n_passes + 1)]
        (upper_bounds,) = pending.agg(F.percentile_approx("base_id", quantiles)).first()
        return (upper_bounds or [0] * n_passes)[:-1]
