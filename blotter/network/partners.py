"""Exact distinct partner counts per officer, computed with bitmaps instead of enumerating pairs.

Officers are indexed and split into blocks of 64, so a crew is stored as one 64-bit bitmap per non-empty block.
An officer's partners are the union of their crews' bitmaps. Their largest crew is counted by its size and
never expanded per officer, so the cost of an incident stays linear even if it involves a third of all officers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, monotonically_increasing_id, struct

from blotter.network.crews import CREW, OFFICER
from blotter.operators.skew import SkewedGroups, join_saved
from blotter.sources.scratch import MaterializedFrame, save


def count_partners(seats: MaterializedFrame) -> DataFrame:
    """Count the distinct ``partners`` of each officer in the crew membership table ``seats``."""
    largest_crews = seats.rows.groupBy(OFFICER).agg(
        F.max(struct("size", CREW)).alias("main")
    )

    # Give officers with the same largest crew adjacent indexes, so that its bitmap spans few blocks.
    indexed = largest_crews.orderBy("main", OFFICER).withColumn(
        "number", monotonically_increasing_id()
    )
    with save(indexed) as officers:
        memberships = SkewedGroups(seats.rows, [OFFICER], seats.count).join(
            seats.rows, officers.rows, CREW
        )
        blocks = memberships.groupBy(CREW, expr("number div 64 AS block"))
        with save(
            blocks.agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        ) as crew_bitmaps:
            other_crews = memberships.filter(f"{CREW} <> main.{CREW}").select(
                OFFICER, CREW, "main"
            )
            partner_bitmaps = join_saved(
                other_crews, crew_bitmaps.rows, [CREW], OFFICER
            ).withColumn(CREW, col(f"main.{CREW}"))
            partner_bitmaps = partner_bitmaps.groupBy(OFFICER, CREW, "block").agg(
                bit_or("bits").alias("met")
            )
            joined = join_saved(
                partner_bitmaps, crew_bitmaps.rows, [CREW, "block"], OFFICER, "left"
            )
            extra_partners = joined.groupBy(OFFICER).agg(
                expr("sum(bit_count(met & ~coalesce(bits, 0))) AS further")
            )
            counts = officers.rows.join(extra_partners, OFFICER, "left")
            return save(
                counts.selectExpr(
                    OFFICER, "main.size - 1 + coalesce(further, 0) AS partners"
                )
            ).rows
