"""Remove duplicate and orphaned factors left by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcast.operators.published import counted_factors, check_factor_integrity
from barcast.runtime.workspace import materialize
from barcast.schemas import INSIGHT_FACTORS, INSIGHTS, LONG
from barcast.sources.locations import Folder, Source

ORPHAN_FACTORS = INSIGHT_FACTORS.extended("orphan_factors", copies=LONG)


def repair(source: Source, output: Folder) -> DataFrame:
    """Write the factors without duplicates or orphans and return each insight's pre-repair status.

    ``output`` may be the source itself. Orphans are saved first, so an interrupted run cannot lose them.
    """
    insights = source.read(INSIGHTS)
    factor_counts = materialize(
        counted_factors(source.read(INSIGHT_FACTORS), insights), "counted-factors"
    )
    output.table(ORPHAN_FACTORS).upsert(factor_counts.filter("orphan"))
    output.table(INSIGHT_FACTORS).overwrite(factor_counts.filter("NOT orphan"))
    return check_factor_integrity(factor_counts, insights)
